"""Versions of crime records over several loads, worked out by hand; all crimes are made up."""

from datetime import date

from copperline import jobs
from copperline.plans import refresh
from copperline.plans.record_history import CHANGES, RecordHistory
from copperline.sources.tables import read_archive
from copperline.warehouse import Warehouse
from tests.archive_builder import ArchiveBuilder, crime

DATES = [date(2026, 1, 20), date(2026, 2, 20), date(2026, 3, 20), date(2026, 4, 20)]


def test_versions_follow_every_load(spark, scratch):
    moved = lambda status, **kw: crime("2025-11", crime_id="moved", last_outcome_category=status, **kw)
    gone, other = crime("2025-11", crime_id="gone"), crime("2025-12", crime_id="moved", crime_type="Drugs")
    loads = [
        {"2025-11": [moved("Open"), moved("Open"), gone, crime("2025-11", crime_id=None)]},
        # Another folder adds a second row of the same crime, and repeated rows change nothing.
        {"2025-11": [moved("Open"), gone, gone], "2025-12": [other]},
        {"2025-11": [moved("Closed")]},
        {"2025-11": [moved("Closed"), gone]},
    ]
    archive = ArchiveBuilder()
    for snapshot, folders in zip(DATES, loads):
        for month, lines in folders.items():
            archive.folder(snapshot, month)
            archive.file(snapshot, month, "street", lines=lines)
    archive = read_archive(spark, archive.write(spark, f"{scratch}/in"))
    store = refresh.RawStore(spark, Warehouse(spark, f"{scratch}/store"))
    history = RecordHistory(store)
    history.update()
    assert history.table().count() == 0
    for snapshot in DATES:
        refresh.refresh(spark, archive, store, snapshot)
        if snapshot != DATES[1]:  # two loads are followed at once
            history.update()
    kind, code = crime("2025-11")["crime_type"], crime("2025-11")["lsoa_code"]
    status = crime("2025-11")["last_outcome_category"]
    statuses = lambda *found: sorted({s for s in found if s})
    both = sorted(["Drugs", kind])
    want = [
        ("gone", 1, DATES[0], DATES[2], [kind], statuses(status), [code]),
        ("gone", 2, DATES[3], None, [kind], statuses(status), [code]),
        ("moved", 1, DATES[0], DATES[1], [kind], ["Open"], [code]),
        ("moved", 2, DATES[1], DATES[2], both, statuses("Open", status), [code]),
        ("moved", 3, DATES[2], None, both, statuses("Closed", status), [code]),
    ]
    rows = lambda: [tuple(r) for r in history.table().orderBy("crime_id", "version").collect()]
    assert rows() == want
    written = store.warehouse.read(CHANGES).count()
    history.update()
    RecordHistory(store).update()
    assert rows() == want and store.warehouse.read(CHANGES).count() == written


def test_open_versions_are_the_crimes_held(spark, data_root):
    folder = f"{data_root}/sf0.001"
    history = jobs.crime_record_history(spark, folder)
    held = jobs.load_crimes_from_zips(spark, folder).where("crime_id is not null").select("crime_id").distinct()
    still = history.where("valid_to is null").select("crime_id")
    assert still.exceptAll(held).isEmpty() and held.exceptAll(still).isEmpty()
    assert history.where("version > 1").count() > 0
    assert history.groupBy("crime_id", "version").count().where("count > 1").isEmpty()
