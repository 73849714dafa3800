"""The stateful monthly refresh agrees with the declarative replay and is safe to rerun."""

from datetime import date

import pytest
from pyspark.sql import functions as F

from copperline.plans import ingest, refresh
from copperline.plans.models import CrimeModels
from copperline.sources.tables import read_archive
from copperline.warehouse import Warehouse
from tests.archive_builder import ArchiveBuilder, crime, outcome, search

OLD = date(2026, 6, 26)
NEW = date(2026, 7, 24)


def _archive(spark, scratch):
    b = ArchiveBuilder()
    for snap, tag in ((OLD, "old"), (NEW, "new")):
        for month in ("2026-01", "2026-02", "2026-03"):
            b.folder(snap, month)
            b.file(snap, month, "street", lines=[crime(month, crime_id=f"{tag}-{month}")])
            if not (snap == NEW and month == "2026-03"):
                b.file(snap, month, "outcomes", lines=[outcome(month, crime_id=f"{tag}-{month}")])
            b.file(snap, month, "stop_and_search", lines=[search(f"{month}-10T10:00:00+00:00")])
    b.file(NEW, "2026-02", "street", force="otherside-police", lines=[crime("2026-02", crime_type="")])
    folder = b.write(spark, f"{scratch}/in")
    return read_archive(spark, folder)


def _holdings(store):
    return {r["source_month"]: (r["from_snapshot"], r["street_rows"], r["outcome_rows"], r["search_rows"])
            for r in refresh.month_holdings(store).collect()}


def test_refresh_matches_replay_and_skips_repeats(spark, scratch):
    archive = _archive(spark, scratch)
    store = refresh.RawStore(spark, Warehouse(spark, f"{scratch}/store"))
    results = refresh.replay(spark, archive, store)
    assert [(r.run_id, r.status) for r in results] == [(1, "success"), (2, "failure")]
    # The newest success loaded the older date, so repeating it changes nothing.
    assert refresh.refresh(spark, archive, store, OLD).status == "skipped"
    expected = {
        "2026-01": (NEW, 1, 1, 1),
        "2026-02": (OLD, 1, 1, 1),
        "2026-03": (NEW, 1, 0, 1),
    }
    assert _holdings(store) == expected
    batch = CrimeModels(spark, archive, Warehouse(spark, f"{scratch}/batch"))
    kept = {r["source_month"]: r["snapshot"] for r in batch.kept.collect()}
    assert kept == {m: v[0] for m, v in expected.items()}
    crimes = sorted(r["crime_id"] for r in store.table("street").collect())
    assert crimes == sorted(r["crime_id"] for r in batch.raw_crimes.collect())
    log = store.run_log().orderBy("id").collect()
    assert [(r["id"], r["status"]) for r in log] == [(1, "success"), (2, "failure")]
    assert log[1]["error_message"].startswith("2026-02: ")


def test_rerun_after_stop_before_logging_changes_nothing(spark, scratch):
    archive = _archive(spark, scratch)
    store = refresh.RawStore(spark, Warehouse(spark, f"{scratch}/store"))
    refresh.refresh(spark, archive, store, OLD)
    # A stopped rerun of the older date: run 2's rows are written, but no version or log row follows.
    files = store.warehouse.read(f"runs/{OLD}/files")
    for ds in refresh.RAW_TABLES:
        store.write_run(ingest.loaded_rows(archive, files, ds, F.current_timestamp()), ds, refresh.load_key(2, OLD))
    before = _holdings(store)
    assert before == {m: (OLD, 1, 1, 1) for m in ("2026-01", "2026-02", "2026-03")}
    refresh.refresh(spark, archive, store, NEW)
    assert _holdings(store) == {"2026-01": (NEW, 1, 1, 1), "2026-02": (OLD, 1, 1, 1), "2026-03": (NEW, 1, 0, 1)}
    assert store.table("street").count() == 3


def test_rerun_of_same_date_after_stop(spark, scratch):
    archive = _archive(spark, scratch)
    store = refresh.RawStore(spark, Warehouse(spark, f"{scratch}/store"))
    refresh.refresh(spark, archive, store, OLD)
    # A stopped run of the newer date: rows written under its key, nothing else.
    members = ingest.classify_members(archive.files).where(F.col("snapshot") == F.lit(NEW))
    verdicts = ingest.month_verdicts(archive, members, as_of=NEW).where(F.col("snapshot") == F.lit(NEW))
    files = ingest.kept_files(members, verdicts.where("ok").select("snapshot", "source_month"))
    for ds in refresh.RAW_TABLES:
        store.write_run(ingest.loaded_rows(archive, files, ds, F.current_timestamp()), ds, refresh.load_key(2, NEW))
    refresh.refresh(spark, archive, store, NEW)
    assert _holdings(store) == {"2026-01": (NEW, 1, 1, 1), "2026-02": (OLD, 1, 1, 1), "2026-03": (NEW, 1, 0, 1)}
    assert store.table("stop_and_search").count() == 3


def test_marts_from_refreshed_store_match_replay(spark, data_root, scratch):
    folder = f"{data_root}/sf0.001"
    archive = read_archive(spark, folder)
    store = refresh.RawStore(spark, Warehouse(spark, f"{scratch}/store"))
    refresh.replay(spark, archive, store)
    built = CrimeModels.from_store(spark, archive, store, Warehouse(spark, f"{scratch}/marts"))
    replayed = CrimeModels(spark, archive, Warehouse(spark, f"{scratch}/replay"))
    rows = lambda df: sorted(tuple(r) for r in df.fillna(0).fillna("").collect())
    assert rows(built.area_ytd) == rows(replayed.area_ytd)
    assert rows(built.area_force_month_type) == rows(replayed.area_force_month_type)


def test_registered_refresh_matches_replay_on_tables(spark, data_root):
    from copperline import jobs

    folder = f"{data_root}/sf0.01"
    got = {r["source_month"]: (r["from_snapshot"], r["street_rows"], r["outcome_rows"], r["search_rows"])
           for r in jobs.monthly_refresh(spark, folder).collect()}
    m = jobs.models(spark, folder)
    kept = {r["source_month"]: r["snapshot"] for r in m.kept.collect()}
    counts = {}
    for ds, i in (("street", 0), ("outcomes", 1), ("stop_and_search", 2)):
        for r in m.raw(ds).groupBy("source_month").count().collect():
            counts.setdefault(r["source_month"], [0, 0, 0])[i] = r["count"]
    want = {month: (kept[month], *c) for month, c in counts.items()}
    assert got == want


def test_store_reads_only_current_partitions(spark, scratch):
    archive = _archive(spark, scratch)
    store = refresh.RawStore(spark, Warehouse(spark, f"{scratch}/store"))
    refresh.replay(spark, archive, store)
    plan = store.table("street")._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [" in plan and "concat_ws" in plan
    # Two loads were written for 2026-01 and 2026-03; only the newer one is read.
    files = store.table("street").select(F.input_file_name().alias("f")).distinct().collect()
    assert len(files) == 3 and all(str(refresh.load_key(2, NEW)) in r["f"] or "2026-02" in r["f"] for r in files)


def test_run_after_one_stopped_before_its_log_row_wins(spark, scratch):
    from copperline.plans import runlog

    archive = _archive(spark, scratch)
    store = refresh.RawStore(spark, Warehouse(spark, f"{scratch}/store"))
    history = store.run_log()

    def stop(*args, **kwargs):
        raise KeyboardInterrupt

    kept = runlog.run_log_row
    runlog.run_log_row = stop
    try:
        with pytest.raises(KeyboardInterrupt):
            refresh.refresh(spark, archive, store, NEW, history)
    finally:
        runlog.run_log_row = kept
    assert _holdings(store)["2026-01"][0] == NEW
    assert refresh.refresh(spark, archive, store, OLD, history).run_id == 2
    assert {m: h[0] for m, h in _holdings(store).items()} == {m: OLD for m in ("2026-01", "2026-02", "2026-03")}


def test_each_raw_table_is_built_alone(spark, scratch):
    warehouse = Warehouse(spark, f"{scratch}/alone")
    assert CrimeModels(spark, _archive(spark, scratch), warehouse).fct_stop_and_search.count() > 0
    assert warehouse.exists("raw_stop_and_search") and not warehouse.exists("raw_crimes")
