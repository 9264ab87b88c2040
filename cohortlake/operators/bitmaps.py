"""Sets of days as bits of whole numbers, which merge by OR.

A distinct count makes Spark repeat every row once per counted expression. A bitmap of
days is an ordinary aggregate instead: it combines within tasks, several of them share
one pass, and the parts of a hot key merge like any others.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, functions as F

_BITS = 64


def day_bits(day: Column, first: dt.date, last: dt.date) -> list[Column]:
    """Aggregates, one per 64 days from ``first`` to ``last``, with a bit for each ``day`` that occurs; null days set none."""
    offset = F.datediff(day, F.lit(first))
    bit = F.call_function("shiftleft", F.lit(1).cast("long"), F.pmod(offset, F.lit(_BITS)))
    return [F.bit_or(F.when(offset.between(start, start + _BITS - 1), bit)) for start in range(0, (last - first).days + 1, _BITS)]


def days_set(words: list[Column]) -> Column:
    """How many days ``day_bits`` found."""
    return sum((F.coalesce(F.bit_count(word), F.lit(0)) for word in words), F.lit(0)).cast("bigint")
