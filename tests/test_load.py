"""Load rules on small invented archives: whole-month replacement, failures, windows, typing."""

from datetime import date

import pytest
from pyspark.errors import PySparkException
from py4j.protocol import Py4JJavaError

from copperline.plans import ingest
from copperline.plans.models import CrimeModels
from copperline.sources.tables import read_archive
from copperline.warehouse import Warehouse
from tests.archive_builder import STREET, ArchiveBuilder, crime, outcome, search

OLD = date(2026, 6, 26)
NEW = date(2026, 7, 24)


def _models(spark, builder, scratch):
    folder = builder.write(spark, f"{scratch}/in")
    return CrimeModels(spark, read_archive(spark, folder), Warehouse(spark, f"{scratch}/wh"))


def _by_month(df, col="crime_id"):
    out = {}
    for r in df.collect():
        out.setdefault(r["source_month"], []).append(r[col])
    return {k: sorted(v, key=str) for k, v in out.items()}


def test_later_snapshot_replaces_month_whole(spark, scratch):
    b = ArchiveBuilder()
    b.folder(OLD, "2026-01")
    b.file(OLD, "2026-01", "street", lines=[crime("2026-01", crime_id="old-1"), crime("2026-01", crime_id="old-2")])
    b.file(OLD, "2026-01", "outcomes", lines=[outcome("2026-01", crime_id="old-1")])
    b.folder(NEW, "2026-01")
    b.file(NEW, "2026-01", "street", lines=[crime("2026-01", crime_id="new-1")])
    m = _models(spark, b, scratch)
    assert _by_month(m.raw_crimes) == {"2026-01": ["new-1"]}
    # The new snapshot's folder has no outcomes file, which empties that month's outcomes.
    assert m.raw_outcomes.count() == 0


def test_failed_month_keeps_earlier_rows_in_every_table(spark, scratch):
    b = ArchiveBuilder()
    for snap, tag in ((OLD, "old"), (NEW, "new")):
        for month in ("2026-01", "2026-02"):
            b.folder(snap, month)
            b.file(snap, month, "street", lines=[crime(month, crime_id=f"{tag}-{month}")])
            b.file(snap, month, "outcomes", lines=[outcome(month, crime_id=f"{tag}-{month}")])
            b.file(snap, month, "stop_and_search", lines=[search(f"{month}-10T10:00:00+00:00", outcome=tag)])
    # In the new snapshot, 2026-02 has a line with a non-numeric longitude.
    b.file(NEW, "2026-02", "street", force="otherside-police", lines=[crime("2026-02", crime_id="bad", longitude="abc")])
    m = _models(spark, b, scratch)
    assert _by_month(m.raw_crimes) == {"2026-01": ["new-2026-01"], "2026-02": ["old-2026-02"]}
    assert _by_month(m.raw_outcomes) == {"2026-01": ["new-2026-01"], "2026-02": ["old-2026-02"]}
    assert _by_month(m.raw_searches, "outcome") == {"2026-01": ["new"], "2026-02": ["old"]}
    v = {(r["snapshot"], r["source_month"]): (r["ok"], r["bad_lines"], list(r["reasons"])) for r in m.verdicts.collect()}
    assert v[(NEW, "2026-02")] == (False, 1, ["bad_longitude"])


def test_missing_header_name_fails_month_but_order_and_extras_do_not(spark, scratch):
    b = ArchiveBuilder()
    b.folder(NEW, "2026-01")
    reordered = "Month,Crime ID,Reported by,Falls within,Latitude,Longitude,Location,LSOA code,LSOA name,Crime type,Last outcome category,Context,Notes"
    b.file(NEW, "2026-01", "street", header=reordered, lines=[crime("2026-01", crime_id="kept")])
    b.folder(NEW, "2026-02")
    b.file(NEW, "2026-02", "street", header=STREET.replace("Crime type,", ""), lines=[crime("2026-02")])
    m = _models(spark, b, scratch)
    assert _by_month(m.raw_crimes) == {"2026-01": ["kept"]}
    checks = {r["file_id"]: r for r in ingest.header_check(m.members).collect()}
    assert len(checks) == 2
    first, second = checks[2], checks[4]
    assert (list(first["missing"]), list(first["extra"]), first["reordered"]) == ([], ["Notes"], False)
    assert (list(second["missing"]), second["reordered"]) == (["Crime type"], False)


def test_blank_is_null_but_spaces_and_text_stay(spark, scratch):
    b = ArchiveBuilder()
    b.folder(NEW, "2026-01")
    b.file(NEW, "2026-01", "street", lines=[crime("2026-01", location="", lsoa_name=" ", context="NA", crime_id="")])
    r = _models(spark, b, scratch).raw_crimes.collect()[0]
    assert (r["location"], r["lsoa_name"], r["context"], r["crime_id"]) == (None, " ", "NA", None)


def test_reload_window_is_38_months(spark, scratch):
    b = ArchiveBuilder()
    for month in ("2023-05", "2023-06", "2026-07"):
        b.folder(NEW, month)
        b.file(NEW, month, "street", lines=[crime(month)])
    m = _models(spark, b, scratch)
    window = {r["source_month"]: r["in_window"] for r in ingest.trailing_months(m.archive.files).collect()}
    assert window == {"2023-05": False, "2023-06": True, "2026-07": True}
    assert sorted(_by_month(m.raw_crimes)) == ["2023-06", "2026-07"]


def test_absent_folder_keeps_old_rows(spark, scratch):
    b = ArchiveBuilder()
    b.folder(OLD, "2023-05")
    b.file(OLD, "2023-05", "street", lines=[crime("2023-05", crime_id="history")])
    b.folder(NEW, "2026-07")
    b.file(NEW, "2026-07", "street", lines=[crime("2026-07", crime_id="fresh")])
    m = _models(spark, b, scratch)
    assert _by_month(m.raw_crimes) == {"2023-05": ["history"], "2026-07": ["fresh"]}


def test_search_month_from_folder_and_utc_split(spark, scratch):
    b = ArchiveBuilder()
    b.folder(NEW, "2025-06")
    b.file(NEW, "2025-06", "stop_and_search", lines=[
        search("2025-06-01T00:30:00+01:00", part_of_policing_operation="True", outcome_linked_to_object_of_search="",
               removal_of_more_than_outer_clothing="false"),
        search(None, part_of_policing_operation=" YES ", outcome_linked_to_object_of_search="off",
               removal_of_more_than_outer_clothing=None),
    ])
    m = _models(spark, b, scratch)
    rows = sorted(m.fct_stop_and_search.collect(), key=lambda r: r["search_time"] or "")
    assert [(r["month"], r["search_date"], r["search_time"]) for r in rows] == [
        (date(2025, 6, 1), None, None), (date(2025, 6, 1), date(2025, 5, 31), "23:30:00")]
    assert [(r["part_of_policing_operation"], r["outcome_linked_to_object_of_search"], r["removal_of_more_than_outer_clothing"]) for r in rows] == [
        (True, False, None), (True, None, False)]


def test_unknown_flag_fails_the_job(spark, scratch):
    b = ArchiveBuilder()
    b.folder(NEW, "2025-06")
    b.file(NEW, "2025-06", "stop_and_search", lines=[search(part_of_policing_operation="maybe")])
    m = _models(spark, b, scratch)
    with pytest.raises((PySparkException, Py4JJavaError)):
        m.fct_stop_and_search.collect()


def test_file_named_both_street_and_search_is_a_search(spark, scratch):
    b = ArchiveBuilder()
    b.files.append((1, NEW, 0, "2026-01/2026-01-street-team-stop-and-search.csv", 10, "x"))
    b.files.append((2, NEW, 0, "2026-01/readme.txt", 10, "x"))
    b.files.append((3, NEW, 0, "2026-01/sub/2026-01-a-street.csv", 10, "x"))
    m = _models(spark, b, scratch)
    got = [(r["file_id"], r["dataset"], r["force_slug"]) for r in ingest.archive_manifest(m.archive.files).collect()]
    assert got == [(1, "stop_and_search", "street-team")]


def test_reload_gives_identical_rows_and_unique_ids(spark, scratch):
    b = ArchiveBuilder()
    b.folder(NEW, "2026-01")
    same = crime("2026-01", crime_id="dup")
    b.file(NEW, "2026-01", "street", lines=[same, same, crime("2026-01", crime_id=None)])
    first = _models(spark, b, scratch).raw_crimes.drop("ingested_at")
    again = CrimeModels(spark, read_archive(spark, f"{scratch}/in"), Warehouse(spark, f"{scratch}/wh2")).raw_crimes.drop("ingested_at")
    assert sorted(first.collect()) == sorted(again.collect())
    ids = [r["id"] for r in first.collect()]
    assert len(ids) == 3 and len(set(ids)) == 3
