"""Column expressions: null-safe ratios, clamps, flags, text parsing, arg-max."""

from bidlens.functions.columns import (
    best_by,
    best_of,
    best_of_named,
    flag,
    floor_at_zero,
    named_sum_and_presence,
    nan_to_null,
    parse_decimal_text,
    parse_timestamp_text,
    round3,
    safe_div,
    strip_outer_whitespace,
    whole_days,
    zero_to_cent,
)

__all__ = [
    "best_by",
    "best_of",
    "best_of_named",
    "flag",
    "floor_at_zero",
    "named_sum_and_presence",
    "nan_to_null",
    "parse_decimal_text",
    "parse_timestamp_text",
    "round3",
    "safe_div",
    "strip_outer_whitespace",
    "whole_days",
    "zero_to_cent",
]
