"""Intermediate tables of the text operators, written where every executor can read them."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from cohortlake.sources.sinks import saved

__all__ = ["fresh_name", "numbered", "saved"]


def fresh_name(df: DataFrame, name: str) -> str:
    """``name``, or ``name`` with underscores appended until no column of ``df`` is called so."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def numbered(df: DataFrame, name: str) -> DataFrame:
    """``df`` with a unique row number in column ``name``; stable only once the result is written."""
    return df.withColumn(name, F.monotonically_increasing_id())
