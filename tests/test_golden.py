"""Hand-worked results of the marts and the report on eleven invented crimes."""

from datetime import date
from decimal import Decimal

import pytest

from copperline.plans import marts, report
from copperline.schemas import FCT_CRIMES

ASB = "Anti-social behaviour"
PSNI = "Police Service of Northern Ireland"

# Eleven invented crimes: (id, crime_id, month, force, area, type, longitude, latitude).
CRIMES = [
    (1, "a1", "2025-01", "North", "A", "Burglary", "-1.0000", "52.0000"),
    (2, "a2", "2025-01", "North", "A", "Burglary", "-1.0001", "52.0001"),
    (3, "a3", "2025-02", "North", "A", "Burglary", "-1.0000", "52.0000"),
    (4, "a4", "2026-01", "North", "A", "Burglary", "-1.0000", "52.0000"),
    (5, None, "2026-01", "North", "A", ASB, "-1.0001", "52.0001"),
    (6, "a6", "2026-03", "North", "A", "Drugs", "-1.0004", "52.0004"),
    (7, None, "2025-01", "South", "B", ASB, "-2.0000", "53.0000"),
    (8, "b8", "2026-01", "South", "B", "Burglary", "-2.0000", "53.0000"),
    (9, "c9", "2026-02", "South", "C", "Drugs", "-3.0000", "54.0000"),
    (10, "n10", "2026-01", PSNI, None, "Burglary", "-6.0000", "54.5000"),
    (11, "m11", "2026-01", "South", None, "Burglary", "-2.5000", "53.5000"),
]


def _fct(spark, rows):
    data = [
        (
            i, cid, date(int(m[:4]), int(m[5:]), 1), force, force, Decimal(lon), Decimal(lat),
            "On or near Test Street", area, area, ctype, None,
        )
        for i, cid, m, force, area, ctype, lon, lat in rows
    ]
    return spark.createDataFrame(data, FCT_CRIMES)


@pytest.fixture()
def fct(spark):
    return _fct(spark, CRIMES)


def test_a1_a2_totals(fct):
    area_types = marts.crimes_by_area_force_month_type(fct)
    month_types = marts.crimes_by_month_type(area_types)
    assert area_types.count() == 10 and month_types.count() == 7
    assert sum(r["crimes"] for r in area_types.collect()) == 9
    assert sum(r["crimes"] for r in month_types.collect()) == 9


def test_a3_shares(fct):
    area_types = marts.crimes_by_area_force_month_type(fct)
    shares = marts.force_share_by_month_type(area_types, marts.crimes_by_month_type(area_types)).collect()
    assert len(shares) == 9
    jan = {r["falls_within"]: (r["total_crimes"], r["crime_proportion"]) for r in shares
           if r["month"] == date(2026, 1, 1) and r["crime_type"] == "Burglary"}
    assert jan == {"North": (4, 0.25), "South": (4, 0.5), PSNI: (4, 0.25)}
    asb = [r for r in shares if r["crime_type"] == ASB]
    assert len(asb) == 2 and all(r["total_crimes"] == 0 and r["crime_proportion"] == 0 for r in asb)
    others = [r for r in shares if r["crime_type"] != ASB and not (r["month"] == date(2026, 1, 1) and r["crime_type"] == "Burglary")]
    assert len(others) == 4 and all(r["crime_proportion"] == 1.0 for r in others)


def test_a4_rounding_and_null_area(fct):
    got = {(r["lsoa_code"], r["month"].isoformat()): (r["crimes"], r["longitude"], r["latitude"])
           for r in marts.crimes_by_area_month(fct).collect()}
    assert got == {
        ("A", "2025-01-01"): (2, -1.0001, 52.0001),
        ("A", "2025-02-01"): (1, -1.0, 52.0),
        ("A", "2026-01-01"): (1, -1.0001, 52.0001),
        ("A", "2026-03-01"): (1, -1.0004, 52.0004),
        ("B", "2025-01-01"): (0, -2.0, 53.0),
        ("B", "2026-01-01"): (1, -2.0, 53.0),
        ("C", "2026-02-01"): (1, -3.0, 54.0),
        (None, "2026-01-01"): (2, -4.25, 54.0),
    }


def test_a5_missing_is_not_zero(fct):
    month_vs_prior = marts.area_month_vs_prior_year(marts.crimes_by_area_month(fct))
    got = {(r["lsoa_code"], r["month"].isoformat()): (r["cy_crimes"], r["ly_crimes"], r["crime_change"], r["crime_change_pct"])
           for r in month_vs_prior.collect()}
    assert got == {
        ("A", "2026-01-01"): (1, 2, -1, -0.5),
        ("A", "2026-03-01"): (1, None, None, None),
        ("B", "2026-01-01"): (1, 0, 1, None),
        ("C", "2026-02-01"): (1, None, None, None),
    }


def test_a6_year_to_date(fct):
    ytd = marts.area_ytd_vs_prior_year(marts.area_month_vs_prior_year(marts.crimes_by_area_month(fct))).collect()
    got = {r["lsoa_code"]: (r["cy_crimes"], r["ly_crimes"], r["crime_change"], r["crime_change_pct"], r["longitude"], r["latitude"])
           for r in ytd}
    assert got == {
        "A": (2, 2, 0, 0.0, -1.0003, 52.0003),
        "B": (1, 0, 1, None, -2.0, 53.0),
        "C": (1, None, None, None, -3.0, 54.0),
    }
    assert {r["comparison_period"] for r in ytd} == {"2026-01 - 2026-03 vs 2025-01 - 2025-03"}


def test_report_and_coverage(fct):
    ytd = marts.area_ytd_vs_prior_year(marts.area_month_vs_prior_year(marts.crimes_by_area_month(fct)))
    assert report.change_map_rows(ytd).count() == 0
    assert report.report_headlines(report.change_map_rows(ytd)).count() == 0
    head = report.report_headlines(report.change_map_rows(ytd, min_baseline=1)).collect()
    assert [(r["areas_mapped"], r["areas_fewer"], r["areas_more"]) for r in head] == [(1, 0, 0)]
    cov = {r["category"]: r["crimes"] for r in report.coverage_split(fct, structural_force=PSNI).collect()}
    assert cov == {"Mapped": 9, "Northern Ireland (no LSOA geography)": 1, "Missing LSOA code": 1}


def test_latest_year_comes_from_unmapped_rows_too(spark):
    rows = CRIMES + [(12, "z12", "2027-01", "South", None, "Burglary", "-2.0000", "53.0000")]
    month_vs_prior = marts.area_month_vs_prior_year(marts.crimes_by_area_month(_fct(spark, rows)))
    assert month_vs_prior.count() == 0
    assert marts.area_ytd_vs_prior_year(month_vs_prior).count() == 0


def test_figures_text_thousands(spark):
    head = spark.createDataFrame([(1234567, 0, 1000, "p")], "areas_mapped long, areas_fewer long, areas_more long, comparison_period string")
    got = [(r["position"], r["label"], r["value"]) for r in report.report_figures_text(head).orderBy("position").collect()]
    assert got == [(1, "Neighbourhoods mapped", "1,234,567"), (2, "Recorded fewer crimes", "0"), (3, "Recorded more crimes", "1,000")]
