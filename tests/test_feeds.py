import datetime as dt
import os

import pytest
from pyspark.sql import functions as F


def test_newest_export_is_a_file_or_a_folder_of_parts(spark, tmp_path):
    from cohortlake.sources.files import newest_export
    (tmp_path / "day1").mkdir()
    for i, name in enumerate(["old.csv", "day1/part-0.csv", "day1/part-1.csv"]):
        (tmp_path / name).write_text("a\n1\n")
        os.utime(tmp_path / name, (1_700_000_000 + i, 1_700_000_000 + i))
    assert newest_export(spark, str(tmp_path), "*.csv").endswith("/day1")
    os.utime(tmp_path / "old.csv", (1_800_000_000, 1_800_000_000))
    assert newest_export(spark, str(tmp_path), "*.csv").endswith("/old.csv")


def test_landed_json_round_trip(spark, small, tmp_path):
    from cohortlake.sources.files import read_landed_reports
    from cohortlake.sources.tables import read_table
    raw = read_table(spark, small, "raw_ad_reports")
    raw.drop("_metadata_file_modified_at").write.mode("overwrite").json(str(tmp_path / "landed"))
    back = read_landed_reports(spark, str(tmp_path / "landed"))
    cols = [c for c in raw.columns if c != "_metadata_file_modified_at"]
    assert back.select(*cols).exceptAll(raw.select(*cols)).count() == 0
    assert raw.select(*cols).exceptAll(back.select(*cols)).count() == 0
    assert back.where(F.col("_metadata_file_modified_at").isNull()).count() == 0


def test_sharded_read_and_empty_tables(spark, small, tmp_path):
    from cohortlake.sources.files import create_empty_tables, read_sharded
    from cohortlake.sources.tables import read_table
    ranks = read_table(spark, small, "keyword_ranks")
    ranks.where(F.col("app_name") < "m").write.parquet(str(tmp_path / "keywords_a"))
    ranks.where(F.col("app_name") >= "m").drop("traffic_share").write.parquet(str(tmp_path / "keywords_b"))
    both = read_sharded(spark, str(tmp_path / "keywords_*"), "source")
    assert both.count() == ranks.where(F.col("app_name").isNotNull()).count()
    assert "traffic_share" in both.columns
    paths = create_empty_tables(spark, str(tmp_path), {"campaigns": "spend_date string, campaign_id bigint"}, "_backfill")
    assert spark.read.parquet(paths["campaigns"]).count() == 0


def _write_logs(events, root):
    first = events.where("event_date < '2024-07-01'").drop("model").withColumnRenamed("premium_status", "status")
    first.withColumn("event_time", F.date_format("event_time", "yyyy-MM-dd HH:mm:ss.SSSSSS")).withColumn("layout", F.lit(1)) \
        .write.partitionBy("app", "layout").parquet(root)
    events.where("event_date >= '2024-07-01'").withColumn("layout", F.lit(2)).write.mode("append").partitionBy("app", "layout").parquet(root)
