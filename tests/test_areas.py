"""Hand-worked results on invented crimes, outcomes and searches, built by each test."""

from datetime import date
from decimal import Decimal

import pytest

from copperline.plans import areas, outcomes

CRIME = (
    "crime_id string, month date, falls_within string, crime_type string, longitude decimal(9,6), "
    "latitude decimal(9,6), lsoa_code string, last_outcome_category string"
)


def crimes_of(spark, rows):
    """Rows of (crime_id, month number, force, longitude, latitude, area, status)."""
    def number(text):
        return None if text is None else Decimal(text)

    data = [
        (cid, date(2026, m, 1), force, "Burglary", number(lon), number(lat), area, status)
        for cid, m, force, lon, lat, area, status in rows
    ]
    return spark.createDataFrame(data, CRIME)


@pytest.fixture()
def crimes(spark):
    return crimes_of(spark, [
        ("a", 1, "North", "-1.5", "52", "B", "Suspect charged"),
        ("b", 1, "North", "-1.5", "52", "A", "Under investigation"),
        ("b", 1, "North", "-1.5", "52", None, "Offender fined"),
        (None, 2, "North", "0", "0", "C", "Offender fined"),
        ("d", 2, None, "0", "0", None, None),
        ("e", 2, "Coast", "-1.5", "52", None, None),
        ("f", 3, "North", None, "52", None, None),
        ("g", 3, "North", "-2", "53", None, None),
    ])


def test_recovered_areas(crimes):
    got = areas.recover_missing_areas(crimes, structural_force="Coast").collect()
    # Areas A and B tie at the first point; 0, 0 and half a coordinate are no points.
    assert sorted((r.crime_id, r.recovered_code, r.evidence) for r in got if r.recovered_code) == [("b", "A", 1)]
    assert sorted((r.crime_id, r.evidence) for r in got if not r.recovered_code) == [("d", 0), ("f", 0), ("g", 0)]


def test_searches_beside_crimes(spark, crimes):
    rows = [("-1.5", "52", "Arrest"), ("-1.5", "52", "arrest"), (None, None, "Arrest"), ("0", "0", None)]
    searches = spark.createDataFrame(rows, "longitude string, latitude string, outcome string").selectExpr(
        "cast(longitude as decimal(9,6)) longitude", "cast(latitude as decimal(9,6)) latitude", "outcome"
    )
    got = {r.lsoa_code: tuple(r)[1:] for r in areas.search_rate_by_area(searches, crimes).collect()}
    assert got == {"A": (2, 1, 1, 2.0), "B": (0, 0, 1, 0.0), "C": (0, 0, 0, None), None: (2, 1, 5, 0.4)}


def test_hotspots_join_through_chains(spark):
    places = [
        # A chain whose steps are exactly as long as allowed, across 0 degrees.
        ("-0.003", "52.000", "A", 2), ("0", "52.002", "B", 3), ("0.003", "52.000", "A", 3),
        # One millionth too far from the chain.
        ("0.006001", "52.000", "C", 2),
        # Too few records to link anything.
        ("0.004500", "52.000", "D", 1),
    ]
    rows = [("x", 1, "North", lon, lat, area, None) for lon, lat, area, n in places for _ in range(n)]
    got = areas.hotspot_clusters(crimes_of(spark, rows), min_records=2).collect()
    assert sorted(tuple(r) for r in got) == [
        (Decimal("0"), Decimal("52.002"), 3, 8, 2),
        (Decimal("0.006001"), Decimal("52"), 1, 2, 1),
    ]
    assert areas.hotspot_clusters(crimes_of(spark, [])).collect() == []


def test_resolution_rate(crimes):
    got = {(r.falls_within, r.month.month): tuple(r)[2:] for r in outcomes.force_resolution_rate(crimes).collect()}
    assert got == {
        ("North", 1): (3, 2, 2 / 3), ("North", 2): (0, 0, 0.0), (None, 2): (1, 0, 0.0),
        ("Coast", 2): (1, 0, 0.0), ("North", 3): (2, 0, 0.0),
    }


def test_status_changes(spark, crimes):
    rows = [
        ("a", 3, "Charged"), ("a", 2, "Open"), ("a", 4, "Charged"), ("a", 4, "Charged"), ("a", 6, "Fined"),
        ("a", 6, "Charged"), ("z", 1, "Open"), (None, 1, "Open"), ("a", 5, None),
    ]
    updates = spark.createDataFrame(
        [(cid, date(2026, m, 1), status) for cid, m, status in rows], "crime_id string, month date, outcome_type string"
    )
    got = outcomes.outcome_status_changes(updates, crimes).orderBy("crime_id", "step").collect()
    assert [(r.crime_id, r.step, r.month.month, r.status, r.months_since_crime, r.months_held) for r in got] == [
        ("a", 1, 2, ["Open"], 1, 1),
        ("a", 2, 3, ["Charged"], 2, 3),
        ("a", 3, 6, ["Charged", "Fined"], 5, None),
        ("z", 1, 1, ["Open"], None, None),
    ]
