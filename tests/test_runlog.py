"""Run-log decisions on an invented history."""

from datetime import date, datetime

from copperline.plans import runlog
from copperline.schemas import RUN_LOG


def _log(spark, rows):
    return spark.createDataFrame(
        [(i, datetime(*d), s, e, datetime(*c)) for i, d, s, e, c in rows], RUN_LOG
    )


# An invented run history: a failure, a manual re-run of an older date, a download failure.
HISTORY = [
    (1, (2026, 4, 25), "success", None, (2026, 4, 29)),
    (2, (2026, 5, 27), "failure", "2026-05: bad", (2026, 5, 31)),
    (3, (2026, 3, 27), "success", None, (2026, 5, 31, 1)),  # a manual re-run of an older date
    (4, (2026, 6, 26), "failure", "download failed", (2026, 6, 29)),
]


def test_latest_success_is_highest_id(spark):
    got = runlog.latest_success(_log(spark, HISTORY)).collect()
    assert [r["id"] for r in got] == [3]
    assert runlog.latest_success(_log(spark, HISTORY[1:2])).count() == 0


def test_needs_refresh_on_any_different_date(spark):
    log = _log(spark, HISTORY)
    decide = lambda d: runlog.needs_refresh(log, d).first()
    assert decide(date(2026, 3, 27))["needs_refresh"] is False
    assert decide(date(2026, 4, 25))["needs_refresh"] is True  # older than nothing, just different
    assert decide(date(2026, 6, 26))["needs_refresh"] is True  # failures never count
    empty = runlog.needs_refresh(_log(spark, HISTORY[1:2]), date(2026, 6, 26)).first()
    assert empty["last_success_date"] is None and empty["needs_refresh"] is True


def test_run_log_row(spark):
    log = _log(spark, HISTORY)
    verdicts = spark.createDataFrame(
        [(date(2026, 7, 24), "2026-03", False, 1, 0, ["missing_header_name"]),
         (date(2026, 7, 24), "2024-11", False, 0, 3, ["bad_latitude", "bad_longitude"]),
         (date(2026, 7, 24), "2026-06", True, 0, 0, [])],
        "snapshot date, source_month string, ok boolean, bad_files long, bad_lines long, reasons array<string>",
    )
    row = runlog.run_log_row(log, verdicts, date(2026, 7, 24), datetime(2026, 7, 25, 3)).collect()
    assert len(row) == 1
    r = row[0]
    assert (r["id"], r["status"], r["crime_last_updated"]) == (5, "failure", datetime(2026, 7, 24))
    assert r["error_message"] == "2026-03: missing_header_name; 2024-11: bad_latitude, bad_longitude"
    ok = runlog.run_log_row(log, verdicts.where("ok"), date(2026, 7, 24)).first()
    assert (ok["status"], ok["error_message"]) == ("success", None)
    assert runlog.run_log_row(log, verdicts, date(2026, 3, 27)).count() == 0
