"""Marts kept up by month: the same rows as a full build, and only touched months written again."""

from datetime import date

from copperline import jobs
from copperline.plans import marts_by_month, refresh
from copperline.plans.marts_by_month import MonthlyMarts
from copperline.plans.models import CrimeModels
from copperline.sources.tables import read_archive
from copperline.warehouse import Warehouse
from tests.archive_builder import ArchiveBuilder, crime

DATES = [date(2026, 1, 20), date(2026, 2, 20), date(2026, 3, 20), date(2026, 4, 20)]


def same_as_full_build(spark, store, marts, folder):
    full = CrimeModels.from_store(spark, None, store, Warehouse(spark, folder))
    built = dict(zip(marts_by_month.SCHEMAS, (
        full.area_force_month_type, full.month_type, full.force_share, full.area_month, full.area_month_vs_prior
    )))
    for model, want in built.items():
        got = marts.table(model)
        assert [(f.name, f.dataType) for f in got.schema] == [(f.name, f.dataType) for f in want.schema]
        assert got.exceptAll(want).isEmpty() and want.exceptAll(got).isEmpty(), model


def test_only_touched_months_are_redone(spark, scratch):
    months = lambda *names, **kw: {name: [crime(name, crime_id=f"{name}-{k}", **kw) for k in range(2)] for name in names}
    loads = [
        months("2024-11", "2024-12", "2025-11", "2025-12"),
        # A late crime of November stands in the folder of December.
        {"2024-12": [crime("2024-12"), crime("2024-11", crime_id="late")]},
        # The folder of November 2025 loses its crimes.
        {"2025-11": []},
        months("2026-01", lsoa_code="E01000002"),
    ]
    archive = ArchiveBuilder()
    for snapshot, folders in zip(DATES, loads):
        for month, lines in folders.items():
            archive.folder(snapshot, month)
            archive.file(snapshot, month, "street", lines=lines)
    archive = read_archive(spark, archive.write(spark, f"{scratch}/in"))
    store = refresh.RawStore(spark, Warehouse(spark, f"{scratch}/store"))
    marts = MonthlyMarts(store, Warehouse(spark, f"{scratch}/marts"))
    touched = lambda: {(r.model, f"{r.month:%Y-%m}"): r.last_touched for r in marts.summary().collect()}
    of = lambda seen, model: {month: when for (name, month), when in seen.items() if name == model}
    seen = []
    for snapshot in DATES:
        refresh.refresh(spark, archive, store, snapshot)
        marts.update()
        seen.append(touched())
        marts.update()  # nothing new, so nothing changes
        assert touched() == seen[-1]
        same_as_full_build(spark, store, marts, f"{scratch}/full-{snapshot}")
    first, second, third, fourth = seen
    assert set(first.values()) == {None} and len(of(first, "crimes_by_area_month")) == 4
    assert of(second, "crimes_by_area_month") == {
        "2024-11": DATES[1], "2024-12": DATES[1], "2025-11": None, "2025-12": None
    }
    assert of(second, "area_month_vs_prior_year") == {"2025-11": DATES[1], "2025-12": DATES[1]}
    assert of(third, "crimes_by_month_type") == {"2024-11": DATES[1], "2024-12": DATES[1], "2025-12": None}
    assert of(third, "area_month_vs_prior_year") == {"2025-12": DATES[1]}
    assert of(fourth, "area_month_vs_prior_year") == {"2026-01": DATES[3]}


def test_given_publications_end_as_a_full_build(spark, data_root, scratch):
    folder = f"{data_root}/sf0.001"
    store, runs = jobs.published(spark, folder)
    marts = MonthlyMarts(store, Warehouse(spark, f"{scratch}/marts"))
    marts.update(first_load=min(refresh.load_key(r.run_id, r.publication_date) for r in runs if r.run_id))
    same_as_full_build(spark, store, marts, f"{scratch}/full")
    dates = {r.last_touched for r in marts.summary().collect()}
    assert None in dates and len(dates) > 1
