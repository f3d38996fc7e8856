"""Column expressions shared by the jobs. All are built-in Spark expressions,
so they stay inside whole-stage code generation."""

from cellscope.functions.numbers import (
    exact_mean,
    is_finite_decimal,
    mean_below,
    mean_tenths,
    merge_sums,
    parse_number,
    rounded_ratio,
    sum_readings,
)
from cellscope.functions.text import id_suffix, salted_key
from cellscope.functions.time import (
    HOUR_MS,
    date_label,
    hour_end_ms,
    hour_index,
    hour_label,
    key_instant_ms,
    last_full_hour,
    parse_instant_ms,
)
from cellscope.functions.geo import grid_distance

__all__ = [
    "HOUR_MS",
    "date_label",
    "exact_mean",
    "grid_distance",
    "hour_end_ms",
    "hour_index",
    "hour_label",
    "id_suffix",
    "is_finite_decimal",
    "key_instant_ms",
    "last_full_hour",
    "mean_below",
    "mean_tenths",
    "merge_sums",
    "parse_instant_ms",
    "parse_number",
    "rounded_ratio",
    "salted_key",
    "sum_readings",
]
