"""Reading the raw input tables.

Every input is one Parquet dataset per table under a base folder
(``<base>/<name>.parquet``). Reads are lazy, so filters and column selections
written later reach the Parquet scan (pushed filters, pruned read schema).
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession


def table_path(base: str, name: str) -> str:
    return os.path.join(base, f"{name}.parquet")


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read input table ``name`` under folder ``base``."""
    return spark.read.parquet(table_path(base, name))
