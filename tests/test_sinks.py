import os

import pytest
from pyspark.sql import functions as F

from cohortlake.sources.sinks import current_version, overwrite_parquet, version_label, write_version
from cohortlake.streaming import streams as S


def _values(spark, folder):
    return sorted(r.id for r in spark.read.parquet(current_version(spark, folder)).collect())


def test_stopped_write_leaves_the_previous_version_current(spark, tmp_path):
    table = str(tmp_path / "t")
    assert current_version(spark, table) is None
    write_version(spark, spark.range(3), table, "a")
    stopped = write_version(spark, spark.range(9), table, "b")
    os.remove(os.path.join(stopped, "_SUCCESS"))
    assert _values(spark, table) == [0, 1, 2]
    failing = spark.range(4).select(F.raise_error(F.lit("stop")).cast("long").alias("id"))
    with pytest.raises(Exception):
        write_version(spark, failing, table, "c")
    assert _values(spark, table) == [0, 1, 2]
    write_version(spark, spark.range(4), table, "d")
    assert _values(spark, table) == [0, 1, 2, 3]
    assert version_label(current_version(spark, table)) == "d"


def test_repeated_micro_batches_lose_and_repeat_nothing(spark, tmp_path):
    table = str(tmp_path / "t")

    def apply(batch_id, low, high):
        S._versioned_batch(spark, table, batch_id,
                           lambda prior: spark.range(low, high) if prior is None else prior.union(spark.range(low, high)))

    apply(0, 0, 2)
    apply(1, 2, 4)
    os.remove(os.path.join(current_version(spark, table), "_SUCCESS"))
    apply(1, 2, 4)
    apply(1, 2, 4)
    apply(2, 4, 5)
    assert _values(spark, table) == [0, 1, 2, 3, 4]


def test_dominant_date_is_written_by_several_tasks(spark, tmp_path):
    size = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    before = spark.conf.get(size)
    rows = spark.range(0, 200_000, 1, 8).select(
        F.when(F.col("id") % 100 == 0, F.lit("2025-01-02")).otherwise(F.lit("2025-01-01")).alias("day"),
        F.sha2(F.col("id").cast("string"), 256).alias("text"))
    try:
        spark.conf.set(size, "1m")
        overwrite_parquet(rows, str(tmp_path / "t"), partition_by=["day"])
    finally:
        spark.conf.set(size, before)
    files = [f for f in os.listdir(tmp_path / "t" / "day=2025-01-01") if f.endswith(".parquet")]
    assert len(files) > 2
    assert spark.read.parquet(str(tmp_path / "t")).count() == 200_000
