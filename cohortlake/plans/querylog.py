"""A flat view of warehouse query jobs from the audit log.

Each audit entry carries its job as JSON under ``jobInsertion.job`` or, for
later changes, ``jobChange.job``. The JSON is parsed once with a declared
schema and every field is read from the insertion, else the change. Entries of
``jobservice.*`` methods are left out. Missing paths and unreadable metadata
give NULL fields, never failures; bytes are reported in megabytes of
1,000,000 bytes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlake.sources.tables import read_table

_JOB = ("struct<jobConfig: struct<queryConfig: struct<query: string, statementType: string, priority: string, "
        "destinationTable: string>>, jobStats: struct<createTime: string, endTime: string, "
        "queryStats: struct<referencedTables: string, outputRowCount: string, totalProcessedBytes: string, "
        "totalBilledBytes: string>>>")
METADATA_SCHEMA = f"struct<jobInsertion: struct<job: {_JOB}>, jobChange: struct<job: {_JOB}>>"


def flatten_query_log(audit: DataFrame) -> DataFrame:
    """One row per non-``jobservice.`` audit entry with the job's statement, tables, rows, times and bytes."""
    p = F.col("protopayload_auditlog")
    method = p["methodName"]
    rows = audit.where(method.isNotNull() & ~method.startswith("jobservice."))
    meta = F.from_json(p["metadataJson"], METADATA_SCHEMA)
    rows = rows.withColumn("_m", meta)

    def field(path: str) -> F.Column:
        return F.coalesce(F.col(f"_m.jobInsertion.job.{path}"), F.col(f"_m.jobChange.job.{path}"))

    def megabytes(path: str) -> F.Column:
        return field(path).try_cast("double") / F.lit(1_000_000.0)

    return rows.select(
        p["authenticationInfo"]["principalEmail"].alias("user"),
        F.col("timestamp").alias("event_ts"),
        F.col("insertId").alias("insert_id"),
        F.col("resource")["type"].alias("resource_type"),
        method.alias("method"),
        p["metadataJson"].alias("meta_json"),
        field("jobConfig.queryConfig.query").alias("query"),
        field("jobConfig.queryConfig.statementType").alias("statement_type"),
        field("jobConfig.queryConfig.priority").alias("querytype"),
        field("jobConfig.queryConfig.destinationTable").alias("dest_table"),
        field("jobStats.queryStats.referencedTables").alias("ref_tables"),
        field("jobStats.queryStats.outputRowCount").try_cast("bigint").alias("output_row_count"),
        field("jobStats.createTime").try_cast("timestamp").alias("job_start_at"),
        field("jobStats.endTime").try_cast("timestamp").alias("job_end_at"),
        megabytes("jobStats.queryStats.totalProcessedBytes").alias("mb_processed"),
        megabytes("jobStats.queryStats.totalBilledBytes").alias("mb_billed"),
    )


def table_usage(view: DataFrame) -> DataFrame:
    """Per table and month: the queries that read it, their users and billed megabytes, and the last read.

    A query counts once for every table it names, in full for each.
    """
    tables = F.try_parse_json("ref_tables").try_cast("array<variant>")
    names = F.transform(F.filter(tables, lambda t: F.schema_of_variant(t) == "STRING"), lambda t: F.try_variant_get(t, "$", "string"))
    reads = view.select(F.explode(F.array_distinct(names)).alias("table_name"), F.to_date(F.date_trunc("month", "event_ts")).alias("month"),
                        "user", "mb_billed", "event_ts")
    # One row per user first: heavy tables combine within tasks and no read is copied to count users.
    per_user = reads.groupBy("table_name", "month", "user").agg(
        F.count("*").alias("queries"), F.sum("mb_billed").alias("mb_billed"), F.max("event_ts").alias("last_read_at"))
    return per_user.groupBy("table_name", "month").agg(
        F.sum("queries").alias("queries"), F.count("user").alias("users"), F.coalesce(F.sum("mb_billed"), F.lit(0.0)).alias("mb_billed"),
        F.max("last_read_at").alias("last_read_at"))


def warehouse_table_usage_job(spark: SparkSession, base: str) -> DataFrame:
    return table_usage(flatten_query_log(read_table(spark, base, "audit_log")))


def query_log_flatten_job(spark: SparkSession, base: str) -> DataFrame:
    """The view computed in batch over the whole audit log."""
    return flatten_query_log(read_table(spark, base, "audit_log"))


def _jf(path: str) -> str:
    return (f"coalesce(json_extract_string(j, '$.jobInsertion.job.{path}'), "
            f"json_extract_string(j, '$.jobChange.job.{path}'))")


def _jraw(path: str) -> str:
    return (f"coalesce(cast(json_extract(j, '$.jobInsertion.job.{path}') as varchar), "
            f"cast(json_extract(j, '$.jobChange.job.{path}') as varchar))")


# Independent DuckDB statement of the view.
QUERY_LOG_VIEW_SQL = f"""
with a as (
  select *, try(json(protopayload_auditlog.metadataJson)) as j from audit_log
  where protopayload_auditlog.methodName is not null
    and not starts_with(protopayload_auditlog.methodName, 'jobservice.')
)
select protopayload_auditlog.authenticationInfo.principalEmail as "user", "timestamp" as event_ts,
  insertId as insert_id, resource."type" as resource_type, protopayload_auditlog.methodName as method,
  protopayload_auditlog.metadataJson as meta_json,
  {_jf('jobConfig.queryConfig.query')} as query,
  {_jf('jobConfig.queryConfig.statementType')} as statement_type,
  {_jf('jobConfig.queryConfig.priority')} as querytype,
  {_jf('jobConfig.queryConfig.destinationTable')} as dest_table,
  {_jraw('jobStats.queryStats.referencedTables')} as ref_tables,
  try_cast({_jf('jobStats.queryStats.outputRowCount')} as bigint) as output_row_count,
  try_cast({_jf('jobStats.createTime')} as timestamptz) as job_start_at,
  try_cast({_jf('jobStats.endTime')} as timestamptz) as job_end_at,
  try_cast({_jf('jobStats.queryStats.totalProcessedBytes')} as double) / 1000000.0 as mb_processed,
  try_cast({_jf('jobStats.queryStats.totalBilledBytes')} as double) / 1000000.0 as mb_billed
from a
"""

WAREHOUSE_TABLE_USAGE_SQL = f"""
with v as ({QUERY_LOG_VIEW_SQL}),
r as (select distinct insert_id, "user", event_ts, mb_billed, json_extract_string(t, '$') as table_name
      from (select *, unnest(cast(ref_tables as json[])) as t from v where json_type(try(json(ref_tables))) = 'ARRAY')
      where json_type(t) = 'VARCHAR')
select table_name, cast(date_trunc('month', event_ts at time zone 'UTC') as date) as month, count(*) as queries,
  count(distinct "user") as users, coalesce(sum(mb_billed), 0) as mb_billed, max(event_ts) as last_read_at
from r group by 1, 2
"""
