"""Jobs return the same rows whatever the member ids of an archive are; ids may be any long.

All rows here are made up for the tests.
"""

import io
import zipfile
from datetime import date, datetime

import pytest

from copperline import jobs
from copperline.plans import refresh
from copperline.schemas import RUN_LOG
from copperline.sources.tables import read_archive
from copperline.warehouse import Warehouse
from tests import compare
from tests.archive_builder import STREET, ArchiveBuilder, crime, outcome, search

OLD, NEW, ZIPPED = date(2026, 1, 20), date(2026, 2, 20), date(2026, 3, 20)
HUGE = 1 << 40
# Values that each load chooses anew.
OPEN_COLUMNS = {"id", "ingested_at"}

NAMES = [
    "refresh_build_report",
    "approx_area_month_quantiles",
    "area_month_vs_prior_year",
    "approx_hotspot_points",
    "approx_distinct_ids_by_force_month",
    "area_type_share_ytd",
    "area_changes_beyond_chance",
    "area_ytd_vs_prior_year",
    "area_biggest_changes",
    "build_marts",
    "category_breakdown_by_force",
    "change_map_rows",
    "category_breakdown_national",
    "area_rolling_three_months",
    "coverage_split",
    "crime_outcome_coverage",
    "crime_forecast",
    "crime_record_history",
    "crime_trend",
    "crimes_by_month_type",
    "crimes_by_area_force_month_type",
    "crimes_by_area_month",
    "cumulative_searches",
    "duplicate_crime_ids",
]


def _archive(renamed=lambda file_id: file_id) -> ArchiveBuilder:
    archive = ArchiveBuilder()
    for snapshot, months in ((OLD, ["2025-01", "2025-02"]), (NEW, ["2025-02", "2026-01", "2026-02"])):
        for month in months:
            ids = [f"{month}-{i}" for i in range(25 + len(months))]
            archive.folder(snapshot, month)
            archive.file(snapshot, month, "street", lines=[crime(month, crime_id=i) for i in ids + ids[:2]])
            archive.file(snapshot, month, "outcomes", lines=[outcome(month, crime_id=i) for i in ids[:9]])
            archive.file(snapshot, month, "stop_and_search", lines=[search(f"{month}-10T10:00:00+00:00")] * 3)
    archive.files = [(renamed(file_id), *rest) for file_id, *rest in archive.files]
    archive.rows = {ds: [(renamed(r[0]), *r[1:]) for r in rows] for ds, rows in archive.rows.items()}
    return archive


def _mixed(file_id: int) -> int:
    """Ids above 32 bits, below zero and small ones, all in one archive."""
    return (file_id * HUGE, -file_id * HUGE, file_id)[file_id % 3]


@pytest.fixture(scope="module")
def folders(spark, tmp_path_factory):
    packed = io.BytesIO()
    with zipfile.ZipFile(packed, "w") as z:
        lines = [f"z{i},2026-02,Testshire Police,Testshire Police,-1.5,52.5,Road,E01000001,Area,Drugs,," for i in range(30)]
        z.writestr("2026-02/2026-02-testshire-police-street.csv", "\n".join([STREET, *lines]))
    zips = spark.createDataFrame([(0, ZIPPED, 0, packed.getvalue())], "zip_id long, snapshot date, volume int, content binary")
    made = []
    for name, renamed in (("plain", lambda file_id: file_id), ("mixed", _mixed)):
        made.append(_archive(renamed).write(spark, str(tmp_path_factory.mktemp(name))))
        zips.write.parquet(f"{made[-1]}/snapshot_zips.parquet")
    return made


@pytest.mark.parametrize("name", NAMES)
def test_same_rows_for_any_member_ids(spark, folders, name):
    plain, mixed = (compare.rows_of_spark(getattr(jobs, name)(spark, folder), OPEN_COLUMNS) for folder in folders)
    assert plain and compare.diff(mixed, plain) is None


def test_row_ids_stay_unique_over_loads(spark, folders, scratch):
    store = refresh.RawStore(spark, Warehouse(spark, f"{scratch}/store"))
    refresh.replay(spark, read_archive(spark, folders[1]), store)
    for dataset in refresh.RAW_TABLES:
        ids = [r["id"] for r in store.table(dataset).select("id").collect()]
        assert len(ids) > 3 and len(set(ids)) == len(ids)


def test_run_ids_of_any_size(spark, folders, scratch):
    store = refresh.RawStore(spark, Warehouse(spark, f"{scratch}/store"))
    then = datetime(2025, 12, 1)
    history = spark.createDataFrame([(1 << 50, then, "success", None, then)], RUN_LOG)
    runs = refresh.replay(spark, read_archive(spark, folders[0]), store, history)
    assert [r.run_id for r in runs] == [(1 << 50) + 1, (1 << 50) + 2]
    assert runs[0].load_id < runs[1].load_id < 1 << 62
    assert {r["source_month"]: r["snapshot"] for r in store.versions().collect()}["2025-02"] == NEW
