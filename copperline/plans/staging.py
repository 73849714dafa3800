"""Staging views: the raw tables typed, kept lazy so they fold into the plans that read them.

`stg_crimes` types the month and drops the load time; `stg_outcomes` types the month;
`stg_stop_and_search` types the folder month, splits the search instant into a UTC
date and time and types the three flags. The fact tables select from these.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from copperline.functions import month_start, parse_flag, utc_date, utc_instant, utc_time

def stg_crimes(raw_crimes: DataFrame) -> DataFrame:
    return raw_crimes.select(
        "id",
        "crime_id",
        month_start("month").alias("month"),
        "reported_by",
        "falls_within",
        "longitude",
        "latitude",
        "location",
        "lsoa_code",
        "lsoa_name",
        "crime_type",
        "last_outcome_category",
        "context",
    )


def stg_outcomes(raw_outcomes: DataFrame) -> DataFrame:
    return raw_outcomes.select(
        "id",
        "crime_id",
        month_start("month").alias("month"),
        "reported_by",
        "falls_within",
        "longitude",
        "latitude",
        "location",
        "lsoa_code",
        "lsoa_name",
        "outcome_type",
        "ingested_at",
    )


def stg_stop_and_search(raw_searches: DataFrame) -> DataFrame:
    """The session time zone must be UTC (see `copperline.warehouse.use_utc`)."""
    ts = utc_instant("date")
    return raw_searches.select(
        "id",
        month_start("month").alias("month"),
        utc_date(ts).alias("search_date"),
        utc_time(ts).alias("search_time"),
        "type",
        parse_flag("part_of_policing_operation", "part_of_policing_operation").alias(
            "part_of_policing_operation"
        ),
        "longitude",
        "latitude",
        "gender",
        "age_range",
        "self_defined_ethnicity",
        "officer_defined_ethnicity",
        "legislation",
        "object_of_search",
        "outcome",
        parse_flag("outcome_linked_to_object_of_search", "outcome_linked_to_object_of_search").alias(
            "outcome_linked_to_object_of_search"
        ),
        parse_flag("removal_of_more_than_outer_clothing", "removal_of_more_than_outer_clothing").alias(
            "removal_of_more_than_outer_clothing"
        ),
    )
