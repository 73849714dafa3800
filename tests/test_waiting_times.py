"""Waiting times for outcomes on cases worked out by hand; all crimes are made up."""

from datetime import date

from copperline.plans.outcomes import outcome_waiting_times

CRIMES = "crime_id string, falls_within string, crime_type string, month date"


def _month(k):
    return date(2025, k, 1)


def test_cases_still_waiting_count_until_the_last_outcome_month(spark):
    crimes = [
        ("a", "A", "Drugs", _month(1)), ("a", "A", "Drugs", _month(2)),  # repeated: the earliest month counts
        ("b", "A", "Drugs", _month(2)), ("c", "A", "Drugs", _month(3)), ("d", "A", "Drugs", _month(4)),
        ("late", "A", "Drugs", _month(6)), (None, "A", "Drugs", _month(1)), ("e", None, "Theft", _month(3)),
    ]
    outcomes = [("a", _month(3)), ("a", _month(4)), ("b", _month(1)), ("e", _month(3)), (None, _month(4))]
    table = outcome_waiting_times(
        spark.createDataFrame(crimes, CRIMES), spark.createDataFrame(outcomes, "crime_id string, month date")
    )
    # a waits 2 months, b's outcome came earlier (0); c is followed for 1 month, d for 0; "late" is left out.
    assert {tuple(r) for r in table.collect()} == {
        ("A", "Drugs", 0, 4, 1, 0.75), ("A", "Drugs", 1, 2, 0, 0.75), ("A", "Drugs", 2, 1, 1, 0.0),
        (None, "Theft", 0, 1, 1, 0.0),
    }
    nothing = spark.createDataFrame([], "crime_id string, month date")
    assert outcome_waiting_times(spark.createDataFrame(crimes, CRIMES), nothing).count() == 0
