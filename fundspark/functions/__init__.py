"""Reusable column expressions and ordering helpers."""

from fundspark.functions.columns import (
    finite_or_null,
    normalise_month,
    not_nan,
    parse_date,
    round_half_up,
    safe_ratio,
    sentence_case,
    strip_text,
    text_to_double,
)
from fundspark.functions.ordering import (
    average_rank,
    exact_quantiles,
    global_row_number,
    running_total,
)

__all__ = [
    "average_rank",
    "exact_quantiles",
    "finite_or_null",
    "global_row_number",
    "normalise_month",
    "not_nan",
    "parse_date",
    "round_half_up",
    "running_total",
    "safe_ratio",
    "sentence_case",
    "strip_text",
    "text_to_double",
]
