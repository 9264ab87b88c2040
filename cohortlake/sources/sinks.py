"""Sinks: overwrite, partitioned and clustered writes, and versioned tables.

Parquet has no ``MERGE`` or ``CREATE OR REPLACE``. A job therefore writes its
result to a new version folder of the table. The current version is the newest
folder that holds Spark's ``_SUCCESS`` marker, so the end of the write is the
commit: a stopped write leaves the previous version current, and a table is
never rewritten from itself in place.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlake.session import checkpoint_root, work_dir


def overwrite_parquet(df: DataFrame, path: str, partition_by: list[str] | None = None,
                      sort_within: list[str] | None = None) -> str:
    """Replace ``path`` with ``df``.

    With ``partition_by``, rows are rebalanced by the partition columns first:
    a small date is written by one task, a large one is split over several;
    ``sort_within`` orders rows inside files so Parquet min/max statistics
    skip row groups for filters on those columns (clustering).
    """
    out = df
    if partition_by:
        out = out.hint("rebalance", *[F.col(c) for c in partition_by])
    if sort_within:
        out = out.sortWithinPartitions(*(partition_by or []), *sort_within)
    writer = out.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


def names_in(spark: SparkSession, path: str) -> list[str]:
    """Sorted names of the files and folders in folder ``path``; none where it doesn't exist."""
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return sorted(f.getPath().getName() for f in fs.listStatus(folder)) if fs.exists(folder) else []


def _version_names(spark: SparkSession, table_dir: str) -> list[str]:
    """Names of all version folders of a table, complete or not, oldest first."""
    return names_in(spark, os.path.join(table_dir, "versions"))


def current_version(spark: SparkSession, table_dir: str) -> str | None:
    """The newest completely written version folder, or None when there is none."""
    for name in reversed(_version_names(spark, table_dir)):
        path = os.path.join(table_dir, "versions", name)
        if path_exists(spark, os.path.join(path, "_SUCCESS")):
            return path
    return None


def version_label(path: str) -> str:
    """The label that ``write_version`` was given for this version folder."""
    return os.path.basename(path).split("-")[1]


def write_version(spark: SparkSession, df: DataFrame, table_dir: str, label: str = "", description: str = "",
                  partition_by: list[str] | None = None, sort_within: list[str] | None = None) -> str:
    """Write ``df`` as the table's next version and return its folder.

    Folder names are a running number, ``label`` (no hyphens) and a random
    part, so no write ever touches a folder that it or another run reads.
    ``description`` is kept as text under the same name in ``descriptions``.
    """
    names = _version_names(spark, table_dir)
    number = int(names[-1].split("-")[0]) + 1 if names else 0
    name = f"{number:010d}-{label}-{uuid.uuid4().hex[:8]}"
    if description:
        spark.createDataFrame([(description,)], "value string").coalesce(1) \
            .write.text(os.path.join(table_dir, "descriptions", name))
    return overwrite_parquet(df, os.path.join(table_dir, "versions", name), partition_by, sort_within)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists, asked through Hadoop's file system layer (local or remote stores)."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def publish_table(spark: SparkSession, df: DataFrame, name: str, partition_by: list[str] | None = None,
                  sort_within: list[str] | None = None, description: str = "", root: str | None = None) -> DataFrame:
    """Replace table ``name``: write a new version and return it read back.

    Tables live under ``root`` (default: the session's checkpoint root); the
    previous version stays until it is cleaned up, so readers of it are not
    cut off mid-read.
    """
    table_dir = os.path.join(root or os.path.join(checkpoint_root(spark), "cohortlake", "tables"), name)
    version = write_version(spark, df, table_dir, description=description, partition_by=partition_by,
                            sort_within=sort_within)
    return spark.read.schema(df.schema).parquet(version).select(*df.columns)


def saved(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to a new folder under the session's shared work folder and read back.

    This cuts the lineage: a lost executor costs the tasks it was running, not
    the steps before the write, and every later read sees the same rows.
    """
    path = work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def read_back(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path)
