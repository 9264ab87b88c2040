"""Stream definitions; see the package docstring for the delivery guarantees."""

from __future__ import annotations

import datetime as dt
import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cohortlake.plans.ads import LEVEL_KEYS, dedup_reports
from cohortlake.plans.installs import empty_install_target, install_attributes, merge_installs
from cohortlake.plans.querylog import flatten_query_log
from cohortlake.plans.subscriptions import subscription_events
from cohortlake.session import work_dir
from cohortlake.sources.parts import merged_index, part_folders, read_parts
from cohortlake.sources.sinks import current_version, version_label, write_version
from cohortlake.sources.tables import table_path


def read_stream_table(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A Parquet table as a stream of appended files.

    ``path`` is a table folder, or a single Parquet file, which is streamed
    from its folder with a file-name filter.
    """
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.getFileStatus(hpath).isDirectory():
        return reader.parquet(path)
    return reader.option("pathGlobFilter", os.path.basename(path)).parquet(os.path.dirname(path))


def _trigger(writer, available_now: bool, interval: str):
    return writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval)


def subscription_events_stream(spark: SparkSession, billing_path: str, sink: str, checkpoint: str,
                               available_now: bool = True, interval: str = "5 minutes") -> StreamingQuery:
    """Append the subscription fact as billing deliveries arrive, partitioned by ``event_date``."""
    facts = subscription_events(read_stream_table(spark, billing_path))
    writer = (facts.writeStream.format("parquet").outputMode("append").partitionBy("event_date")
              .option("checkpointLocation", checkpoint))
    return _trigger(writer, available_now, interval).start(sink)


def query_log_stream(spark: SparkSession, audit_path: str, sink: str, checkpoint: str,
                     available_now: bool = True, interval: str = "30 minutes") -> StreamingQuery:
    """Keep the flat view of warehouse query jobs current from the audit log."""
    view = flatten_query_log(read_stream_table(spark, audit_path))
    writer = view.writeStream.format("parquet").outputMode("append").option("checkpointLocation", checkpoint)
    return _trigger(writer, available_now, interval).start(sink)


# --- keyed tables updated per micro-batch ------------------------------------------------------

def last_batch(spark: SparkSession, table_dir: str) -> tuple[int, str | None]:
    """The id and index folder of the last applied micro-batch (-1 and None before the first)."""
    path = current_version(spark, table_dir)
    return (int(version_label(path)), path) if path else (-1, None)


def read_versioned(spark: SparkSession, table_dir: str) -> DataFrame | None:
    """All rows of the table after the last applied micro-batch."""
    folders = part_folders(spark, table_dir)
    if not folders:
        return None
    schema = spark.read.parquet(next(iter(folders.values()))).schema
    return read_parts(spark, table_dir, schema, "part").drop("part")


def _versioned_batch(spark: SparkSession, table_dir: str, batch_id: int, update: Callable[[DataFrame | None], DataFrame]) -> None:
    """Write what ``update`` makes of the current version (None before the first) as the batch's, unless the batch is already in the table."""
    last, path = last_batch(spark, table_dir)
    if batch_id > last:
        write_version(spark, update(spark.read.parquet(path) if path else None), table_dir, str(batch_id))


def install_dimension_stream(spark: SparkSession, events_path: str, table_dir: str, checkpoint: str,
                             app: str = "photo_ios", available_now: bool = True,
                             interval: str = "10 minutes", max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Maintain the install dimension as events arrive, keeping first-known values.

    Each micro-batch is staged per device and merged into the stored
    dimension with the daily merge's rules; ``updated_at`` is the batch's
    processing time. Only the parts that hold the batch's devices are rewritten.
    """
    rows = read_stream_table(spark, events_path, max_files_per_trigger) \
        .where((F.col("app") == app) & F.col("device_vendor_id").isNotNull())

    def apply(batch: DataFrame, batch_id: int) -> None:
        now = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
        _versioned_batch(spark, table_dir, batch_id, lambda _: merged_index(
            spark, install_attributes(batch), ["device_vendor_id"], table_dir,
            lambda stored, stage: merge_installs(stored, stage, now), empty_install_target(spark).schema))

    writer = rows.writeStream.foreachBatch(apply).option("checkpointLocation", checkpoint)
    return _trigger(writer, available_now, interval).start()


def latest_report_stream(spark: SparkSession, reports_path: str, table_dir: str, checkpoint: str,
                         level: str = "keyword", available_now: bool = True, interval: str = "10 minutes",
                         max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Keep the last delivery of every report row in a stored table updated per micro-batch.

    The batch and the stored rows of its keys are reduced together with the
    latest-delivery order, so an older delivery arriving later never replaces a
    newer one, and applying a batch twice would change nothing. Parts without
    any of the batch's keys are left as they are.
    """
    reports = read_stream_table(spark, reports_path, max_files_per_trigger)

    def apply(batch: DataFrame, batch_id: int) -> None:
        _versioned_batch(spark, table_dir, batch_id, lambda _: merged_index(
            spark, dedup_reports(batch, level), ["feed", *LEVEL_KEYS[level]], table_dir,
            lambda stored, stage: dedup_reports(stored.unionByName(stage), level), batch.schema))

    writer = reports.writeStream.foreachBatch(apply).option("checkpointLocation", checkpoint)
    return _trigger(writer, available_now, interval).start()


# --- jobs: drain what is available and return the stored result ---------------------------------

def _run(query: StreamingQuery) -> None:
    query.awaitTermination()


def subscription_events_stream_job(spark: SparkSession, base: str) -> DataFrame:
    root = work_dir(spark, "subscription-stream")
    sink = os.path.join(root, "fact")
    billing = table_path(base, "billing_events")
    _run(subscription_events_stream(spark, billing, sink, os.path.join(root, "checkpoint")))
    return spark.read.parquet(sink).select(*subscription_events(spark.read.parquet(billing)).columns)


def query_log_view_job(spark: SparkSession, base: str) -> DataFrame:
    root = work_dir(spark, "query-log")
    sink = os.path.join(root, "view")
    _run(query_log_stream(spark, table_path(base, "audit_log"), sink, os.path.join(root, "checkpoint")))
    return spark.read.parquet(sink)


def device_install_stream_job(spark: SparkSession, base: str) -> DataFrame:
    root = work_dir(spark, "install-stream")
    table = os.path.join(root, "table")
    _run(install_dimension_stream(spark, table_path(base, "app_events"), table, os.path.join(root, "checkpoint")))
    return read_versioned(spark, table)


def ad_report_latest_stream_job(spark: SparkSession, base: str) -> DataFrame:
    root = work_dir(spark, "report-stream")
    table = os.path.join(root, "table")
    _run(latest_report_stream(spark, table_path(base, "ad_keyword_reports"), table, os.path.join(root, "checkpoint")))
    return read_versioned(spark, table)


def _latest_reports_sql() -> str:
    from cohortlake.plans.ads import _dedup_sql
    return _dedup_sql("ad_keyword_reports", LEVEL_KEYS["keyword"], "keyword")


# Independent DuckDB statement of the latest-delivery table after all input.
AD_REPORT_LATEST_STREAM_SQL = _latest_reports_sql()
