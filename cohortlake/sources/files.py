"""File sources: newest-file loads, typed CSV, sharded CSV with varying headers, landed JSON reports.

File listings come from Spark's ``binaryFile`` source with only metadata
columns selected, so file contents are never read to find the newest file.
CSV shards written over time may reorder, add or drop columns; since a
multi-file CSV read matches columns by position, each row's values are looked
up by the header line of its own file. Landed
JSON reports are read with their declared schema and stamped with the file's
modification time, the order in which deliveries are reconciled.
"""

from __future__ import annotations

import datetime as dt
from urllib.parse import urlparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cohortlake.session import checkpoint_root


def list_files(spark: SparkSession, root: str, glob: str = "*") -> DataFrame:
    """Path, size and modification time of every file under ``root`` matching ``glob``."""
    return (spark.read.format("binaryFile").option("pathGlobFilter", glob).option("recursiveFileLookup", "true")
            .load(root).select("path", "modificationTime", "length"))


def newest_file(spark: SparkSession, root: str, glob: str = "*") -> str | None:
    """The most recently modified file; ties go to the greatest path."""
    row = list_files(spark, root, glob).agg(
        F.max(F.struct("modificationTime", "path")).alias("newest")).collect()[0]
    return row.newest.path if row.newest is not None else None


def newest_export(spark: SparkSession, root: str, glob: str = "*") -> str | None:
    """The newest export under ``root``: a folder of part files, or a single file directly in ``root``."""
    path = newest_file(spark, root, glob)
    if path is None:
        return None
    folder = path.rsplit("/", 1)[0]
    return path if urlparse(folder).path.rstrip("/") == urlparse(root).path.rstrip("/") else folder


def read_typed_csv(spark: SparkSession, paths: str | list[str], schema: StructType | str,
                   fail_fast: bool = True) -> DataFrame:
    """Read CSV with a declared schema, skipping one header row per file.

    ``FAILFAST`` makes a value that does not fit its declared type fail the
    whole load instead of loading partly or turning values into NULL.
    """
    return (spark.read.schema(schema)
            .option("header", True).option("mode", "FAILFAST" if fail_fast else "PERMISSIVE")
            .option("escape", '"').option("multiLine", True)
            .option("timestampNTZFormat", "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]")
            .csv(paths))


def write_csv(df: DataFrame, path: str) -> str:
    """Write ``df`` as CSV with a header row, quotes doubled inside quoted values."""
    (df.write.mode("overwrite").option("header", True).option("escape", '"')
     .option("timestampNTZFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSS").csv(path))
    return path


def csv_headers(spark: SparkSession, root: str, glob: str = "*.csv") -> DataFrame:
    """Per CSV file under ``root``: its header, which is the first line that is not blank."""
    lines = (spark.read.option("pathGlobFilter", glob).option("recursiveFileLookup", "true").text(root)
             .where((F.col("_metadata.file_block_start") == 0) & (F.trim("value") != ""))
             .select(F.col("_metadata.file_path").alias("path"), "value", F.monotonically_increasing_id().alias("row")))
    return lines.groupBy("path").agg(F.min_by("value", "row").alias("header"))


def stack_csv_shards(spark: SparkSession, root: str, known_columns: list[str], glob: str = "*.csv",
                     types: dict[str, str] | None = None) -> DataFrame:
    """All CSV shards under ``root`` as one table, columns matched by name, every row kept.

    Names are compared without regard to case, quotes or outer spaces. Columns
    come in the order of ``known_columns``, then all others by name, then the
    ``source_file`` (which replaces a column of that name); a column that a
    file lacks is NULL there. ``types`` casts columns.
    """
    checkpoint_root(spark)
    headers = csv_headers(spark, root, glob).checkpoint()
    width = headers.agg(F.max(F.size(F.split("header", ",")))).first()[0]
    if width is None:
        return spark.createDataFrame([], ", ".join(f"`{c}` string" for c in known_columns) + ", source_file string")
    places = [f"_c{i}" for i in range(width)]
    schema = ", ".join(f"{p} string" for p in places)
    layouts = (headers.select("path", F.from_csv("header", schema, {"escape": '"'}).alias("h"))
               .select("path", F.array(*[F.lower(F.trim(F.col("h")[p])) for p in places]).alias("names")))
    found = {r.name for r in layouts.select(F.explode("names").alias("name")).distinct().collect() if r.name}
    columns = [c for c in known_columns if c.lower() in found]
    columns += sorted(found - {c.lower() for c in known_columns} - {"source_file"})
    rows = (spark.read.schema(schema).option("header", True).option("escape", '"')
            .option("pathGlobFilter", glob).option("recursiveFileLookup", "true").csv(root)
            .select(F.array(*places).alias("fields"), F.col("_metadata.file_path").alias("path"),
                    F.col("_metadata.file_name").alias("source_file")))

    def value(column: str):
        found_at = F.array_position("names", F.lit(column.lower())).cast("int")
        text = F.get("fields", found_at - 1)
        return (text.try_cast(types[column]) if column in (types or {}) else text).alias(column)

    return rows.join(layouts, "path").select(*[value(c) for c in columns], "source_file")


# Declared shape of landed search-ad report files (one JSON object per line).
LANDED_REPORT_SCHEMA = (
    "level string, date date, orgId bigint, app struct<appName: string>, campaignId bigint, campaignName string, "
    "adgroupId bigint, adGroupName string, keywordId bigint, keyword string, modificationTime timestamp, "
    "localSpend struct<amount: string>, impressions bigint, taps bigint, installs bigint, "
    "countriesOrRegions array<string>")


def read_landed_reports(spark: SparkSession, root: str) -> DataFrame:
    """Landed JSON report files with the declared schema, stamped with each file's modification time.

    The file time becomes ``_metadata_file_modified_at``, the delivery order
    the dedup and reconciliation jobs use; malformed lines become NULL fields.
    """
    rows = (spark.read.schema(LANDED_REPORT_SCHEMA).option("mode", "PERMISSIVE").option("recursiveFileLookup", "true")
            .json(root))
    return rows.select(*[c for c in rows.columns], F.col("_metadata.file_modification_time")
                       .alias("_metadata_file_modified_at"))


def write_report_files(reports: DataFrame, root: str) -> str:
    """Write nested reports as JSON files, one folder per level and date, one object per line."""
    (reports.withColumn("report_level", F.col("level")).withColumn("report_date", F.col("date"))
     .write.partitionBy("report_level", "report_date").option("timestampFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX").json(root))
    return root


def read_report_files(spark: SparkSession, root: str, start: dt.date, end: dt.date) -> DataFrame:
    """Nested reports of a date range from the files of ``write_report_files``; other dates' folders aren't opened.

    Ids stay whole numbers and times keep their microseconds, since every field
    is read as its declared type. Fields that an object lacks are NULL; a line
    that isn't such an object fails the load.
    """
    rows = (spark.read.schema(f"{LANDED_REPORT_SCHEMA}, _metadata_file_modified_at timestamp, report_date date")
            .option("mode", "FAILFAST").json(root))
    return rows.where(F.col("report_date").between(F.lit(start), F.lit(end))).drop("report_date", "report_level")


def read_sharded(spark: SparkSession, pattern: str, shard_col: str = "shard") -> DataFrame:
    """Every Parquet shard matching a path pattern as one table, schemas merged by name.

    ``shard_col`` names the source file, like a wildcard table's suffix.
    """
    rows = spark.read.option("mergeSchema", "true").parquet(pattern)
    return rows.withColumn(shard_col, F.col("_metadata.file_name"))


def create_empty_tables(spark: SparkSession, root: str, schemas: dict[str, str], suffix: str = "") -> dict[str, str]:
    """Create (or recreate) empty typed Parquet tables, one per name, for backfills."""
    out = {}
    for name, schema in schemas.items():
        path = f"{root.rstrip('/')}/{name}{suffix}"
        spark.createDataFrame([], schema).write.mode("overwrite").parquet(path)
        out[name] = path
    return out
