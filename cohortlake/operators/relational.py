"""Reusable relational building blocks.

Top-1-per-key is written as a grouped ``max``/``min`` over a struct whose
leading fields are the ordering columns. Unlike ``row_number`` over a window,
this aggregates partially on the map side, so a key holding a large share of
all rows (or the group of NULL keys) never lands whole in one task. Struct
comparison is field by field with NULL lowest, which gives "NULL lowest"
tie-breaks for ``max`` and "NULLs first" for ``min``.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window


def _pick_one(df: DataFrame, keys: list[str], order: list[Column | str], pick) -> DataFrame:
    order_cols = [F.col(c) if isinstance(c, str) else c for c in order]
    rest = [c for c in df.columns if c not in keys]
    packed = F.struct(*[o.alias(f"_o{i}") for i, o in enumerate(order_cols)],
                      F.struct(*[F.col(c) for c in rest]).alias("_row"))
    picked = df.groupBy(*keys).agg(pick(packed).alias("_best"))
    return picked.select(*[F.col(k) for k in keys],
                         *[F.col(f"_best._row.{c}").alias(c) for c in rest]).select(*df.columns)


def latest_per_key(df: DataFrame, keys: list[str], order: list[Column | str]) -> DataFrame:
    """One row per key: the greatest by ``order`` (NULL lowest). NULL keys form one group."""
    return _pick_one(df, keys, order, F.max)


def earliest_per_key(df: DataFrame, keys: list[str], order: list[Column | str]) -> DataFrame:
    """One row per key: the smallest by ``order`` (NULLs first)."""
    return _pick_one(df, keys, order, F.min)


def full_join_prefer(preferred: DataFrame, fallback: DataFrame, keys: list[str],
                     values: list[str]) -> DataFrame:
    """Full outer join on ``keys``; each value takes the preferred side unless NULL.

    NULL keys never match, so such rows pass through alone.
    """
    p = preferred.select(*[F.col(k).alias(f"_pk_{k}") for k in keys], *[F.col(v).alias(f"_p_{v}") for v in values])
    f = fallback.select(*[F.col(k).alias(f"_fk_{k}") for k in keys], *[F.col(v).alias(f"_f_{v}") for v in values])
    cond = reduce(lambda a, b: a & b, [F.col(f"_pk_{k}") == F.col(f"_fk_{k}") for k in keys])
    joined = p.join(f, cond, "full")
    return joined.select(
        *[F.coalesce(F.col(f"_pk_{k}"), F.col(f"_fk_{k}")).alias(k) for k in keys],
        *[F.coalesce(F.col(f"_p_{v}"), F.col(f"_f_{v}")).alias(v) for v in values],
    )


def keep_group_max(df: DataFrame, keys: list[str], score: str) -> DataFrame:
    """Rows equal to their group's maximum ``score``, ties included.

    For bounded groups (a device's 31 days); the window sorts within a key.
    """
    w = Window.partitionBy(*keys)
    return df.withColumn("_max", F.max(score).over(w)).where(F.col(score) == F.col("_max")).drop("_max")


def union_all(frames: list[DataFrame], allow_missing: bool = False) -> DataFrame:
    """Stack frames by column name."""
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=allow_missing), frames)


def tag(df: DataFrame, name: str, value) -> DataFrame:
    return df.withColumn(name, F.lit(value))
