"""Joins that spread hot keys over many tasks.

Event tables are joined to per-key facts (a device's install time) and then
aggregated by the same key. Spark's adaptive skew-join handling does not split
such a join, because splitting would break the partitioning the aggregate
relies on, so a key holding a large share of all rows (an automated test
device) would be joined and aggregated by a single task.

``salted_join`` splits hot keys explicitly: keys with more than ``threshold``
rows get a salt from a hash of row columns, their fact row is replicated once
per salt value, and the join runs on key and salt. The hot-key list is
broadcast; its size is bounded by ``total rows / threshold``. The aggregate
that follows combines partial results per salt before its own shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlake.session import checkpoint_root

HOT_KEY_ROWS_CONF = "cohortlake.hotKeyRows"
SALT_BUCKETS_CONF = "cohortlake.saltBuckets"
DEFAULT_HOT_KEY_ROWS = 2_000_000
DEFAULT_SALT_BUCKETS = 64


def hot_key_rows(spark: SparkSession) -> int:
    return int(spark.conf.get(HOT_KEY_ROWS_CONF, str(DEFAULT_HOT_KEY_ROWS)))


def salt_buckets(spark: SparkSession) -> int:
    return int(spark.conf.get(SALT_BUCKETS_CONF, str(DEFAULT_SALT_BUCKETS)))


def hot_keys(counts: DataFrame, keys: list[str], count_col: str = "_rows") -> DataFrame:
    """Keys whose row count exceeds the session's hot-key threshold."""
    threshold = hot_key_rows(counts.sparkSession)
    return counts.where(F.col(count_col) > threshold).select(*keys)


def materialize(df: DataFrame) -> DataFrame:
    """Write a per-key fact table once to the checkpoint folder and read it back.

    The fact table feeds both the hot-key list and the join; without this,
    each use would rescan the events it was aggregated from. A reliable
    checkpoint (in the shared ``spark.checkpoint.dir``) also cuts the lineage;
    measured locally it is faster than a Parquet round trip for these tables.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def salted_join(big: DataFrame, small: DataFrame, keys: list[str], hot: DataFrame,
                salt_cols: list[str], how: str = "inner") -> DataFrame:
    """Join ``big`` to ``small`` on ``keys``, spreading each key of ``hot`` over several tasks.

    ``small`` has one row per key. ``salt_cols`` are columns of ``big`` whose
    hash picks a row's salt; rows of cold keys all get salt 0.
    """
    buckets = salt_buckets(big.sparkSession)
    marker = F.broadcast(hot.select(*keys).distinct().withColumn("_hot", F.lit(True)))
    b = big.join(marker, keys, "left")
    salt = F.when(F.col("_hot"), F.pmod(F.xxhash64(*[F.col(c) for c in salt_cols]), F.lit(buckets))) \
        .otherwise(F.lit(0)).cast("int")
    b = b.withColumn("_salt", salt).drop("_hot")
    s = small.join(marker, keys, "left")
    spread = F.when(F.col("_hot"), F.sequence(F.lit(0), F.lit(buckets - 1))).otherwise(F.array(F.lit(0)))
    s = s.withColumn("_salt", F.explode(spread)).drop("_hot")
    return b.join(s, keys + ["_salt"], how).drop("_salt")
