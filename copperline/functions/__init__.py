"""Scalar column expressions: parsing, typing, rounding and formatting."""

from copperline.functions.columns import (
    blank_to_null,
    clamp,
    display_date,
    exact_mean,
    in_year,
    is_decimal_text,
    month_start,
    months_between_whole,
    parse_flag,
    percent_text,
    rounded_ratio,
    share,
    to_coordinate,
    utc_date,
    utc_instant,
    utc_time,
    with_thousands,
    year_month_text,
)

__all__ = [
    "blank_to_null",
    "clamp",
    "display_date",
    "exact_mean",
    "in_year",
    "is_decimal_text",
    "month_start",
    "months_between_whole",
    "parse_flag",
    "percent_text",
    "rounded_ratio",
    "share",
    "to_coordinate",
    "utc_date",
    "utc_instant",
    "utc_time",
    "with_thousands",
    "year_month_text",
]
