"""Column expressions whose Spark default means something other than the analytics need."""

from cohortlake.functions.dates import (
    add_days,
    add_hours,
    add_months,
    date_lit,
    month_index,
    months_between_boundaries,
    trunc_grain,
    ts_lit,
    utc_wall,
    week_start_sunday,
)
from cohortlake.functions.values import (
    greatest_strict,
    hash_unit,
    least_strict,
    nonnull_greatest,
    nonnull_least,
    round_to_long,
)

__all__ = [
    "add_days", "add_hours", "add_months", "date_lit", "month_index",
    "months_between_boundaries", "trunc_grain", "ts_lit", "utc_wall", "week_start_sunday",
    "greatest_strict", "hash_unit", "least_strict", "nonnull_greatest", "nonnull_least",
    "round_to_long",
]
