"""Fact tables: the staged raw tables, one row per raw row, nothing dropped or merged."""

from __future__ import annotations

from pyspark.sql import DataFrame

from copperline.plans import staging


def fct_crimes(raw_crimes: DataFrame) -> DataFrame:
    """Every raw crime with its month as a date; NULL areas, NULL ids and repeats stay."""
    return staging.stg_crimes(raw_crimes).drop("context")


def fct_outcomes(raw_outcomes: DataFrame) -> DataFrame:
    """Every raw outcome with its month as a date; orphans stay."""
    return staging.stg_outcomes(raw_outcomes)


def fct_stop_and_search(raw_searches: DataFrame) -> DataFrame:
    """Every raw search: folder month as a date, instant split into UTC date and time, flags typed."""
    return staging.stg_stop_and_search(raw_searches)
