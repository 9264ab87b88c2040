"""Value expressions: NULL-aware extremes, rounding casts and repeatable hashes."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def nonnull_greatest(*cols: Column) -> Column:
    """Largest non-NULL value; NULL only when every input is NULL (Spark's ``greatest``)."""
    return F.greatest(*cols)


def nonnull_least(*cols: Column) -> Column:
    """Smallest non-NULL value; NULL only when every input is NULL."""
    return F.least(*cols)


def greatest_strict(*cols: Column) -> Column:
    """``greatest`` that returns NULL when any input is NULL, as warehouse SQL does."""
    any_null = F.lit(False)
    for c in cols:
        any_null = any_null | c.isNull()
    return F.when(any_null, F.lit(None)).otherwise(F.greatest(*cols))


def least_strict(*cols: Column) -> Column:
    """``least`` that returns NULL when any input is NULL."""
    any_null = F.lit(False)
    for c in cols:
        any_null = any_null | c.isNull()
    return F.when(any_null, F.lit(None)).otherwise(F.least(*cols))


def round_to_long(col: Column) -> Column:
    """Round half away from zero, then cast; a plain cast would truncate."""
    return F.round(col).cast("bigint")


def hash_unit(*parts: Column) -> Column:
    """A repeatable number in [0, 1) from the md5 of the parts joined by '|'.

    The first 15 hex digits of the digest, read as an integer, over 16^15.
    Any engine with md5 computes the same value, so samples built on it can be
    checked independently.
    """
    text = F.concat_ws("|", *parts)
    digits = F.substring(F.md5(text), 1, 15)
    return F.conv(digits, 16, 10).cast("bigint").cast("double") / float(16 ** 15)
