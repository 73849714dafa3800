"""Each declared check passes on clean rows and fails on corrupted ones; the build gates on them."""

from copperline import jobs
from copperline.operators import checks
from copperline.schemas import CRIME_TYPES


def test_each_check_can_fail(spark):
    # Invented rows: a repeated id, a NULL, an unknown crime type and a repeated key tuple.
    df = spark.createDataFrame(
        [(1, "Burglary", "a"), (1, "Burglary", "a"), (2, None, None), (3, "Violent crime", None), (4, "Drugs", None)],
        "id long, crime_type string, area string",
    )
    fail = lambda r: r.first()["failures"]
    assert fail(checks.unique(df, "id")) == 1
    assert fail(checks.unique(df, "area")) == 1
    assert fail(checks.not_null(df, "crime_type")) == 1
    assert fail(checks.accepted_values(df, "crime_type", CRIME_TYPES)) == 1
    assert fail(checks.unique_combination(df, ["crime_type", "area"])) == 1
    clean = df.where("id >= 4")
    assert all(fail(c) == 0 for c in (checks.unique(clean, "id"), checks.not_null(clean, "crime_type"),
                                      checks.accepted_values(clean, "crime_type", CRIME_TYPES),
                                      checks.unique_combination(clean, ["crime_type", "area"])))


def test_mart_checks_and_build_gating(spark, data_root):
    folder = f"{data_root}/sf0.01"
    report = {(r["model"], r["check_name"], r["columns"]): (r["failures"], r["passed"])
              for r in jobs.mart_checks(spark, folder).collect()}
    assert len(report) == 18
    # The published data carries crime types outside the accepted list.
    assert report[("crimes_by_area_force_month_type", "accepted_values", "crime_type")][1] is False
    assert report[("fct_crimes", "unique", "id")] == (0, True)
    status = {r["model"]: (r["status"], r["failed_checks"]) for r in jobs.build_marts(spark, folder).collect()}
    assert status["crimes_by_area_force_month_type"] == ("built", 1)
    assert status["crimes_by_month_type"] == ("skipped", None)
    assert status["force_share_by_month_type"] == ("skipped", None)
    assert status["area_ytd_vs_prior_year"] == ("built", 0)
