"""Physical plans: no Python in the marts, broadcast file lists, pruned partitions."""

import pytest

from copperline import jobs
from copperline.functions import in_year
from copperline.plans import ingest, marts

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "MapInPandas", "FlatMapGroupsInPandas")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def folder(data_root):
    return f"{data_root}/sf0.01"


@pytest.mark.parametrize(
    "name",
    ["fct_crimes", "crimes_by_area_force_month_type", "crimes_by_area_month", "area_month_vs_prior_year",
     "area_ytd_vs_prior_year", "change_map_rows", "outcome_overlap", "duplicate_crime_ids", "crime_forecast"],
)
def test_no_python_in_plans(spark, folder, name):
    plan = _plan(getattr(jobs, name)(spark, folder))
    assert not any(node in plan for node in PYTHON_NODES)


def test_line_scan_joins_broadcast_file_list(spark, folder):
    m = jobs.models(spark, folder)
    files = m.loaded_files
    plan = _plan(ingest.loaded_rows(m.archive, files, "street", id_range=m.loaded_span))
    assert "BroadcastHashJoin" in plan
    assert "SortMergeJoin" not in plan
    assert "GreaterThanOrEqual(file_id," in plan and "LessThanOrEqual(file_id," in plan


def test_latest_year_prunes_month_partitions(spark, folder):
    fct = jobs.fct_crimes(spark, folder)
    plan = _plan(fct.where(in_year("month", 2026)))
    assert "PartitionFilters: [isnotnull(month" in plan and "2026-01-01" in plan


def test_results_do_not_depend_on_partitioning(spark, folder):
    fct = jobs.fct_crimes(spark, folder)
    base = sorted(marts.crimes_by_area_month(fct).collect(), key=lambda r: (str(r["lsoa_code"]), r["month"]))
    spark.conf.set("spark.sql.shuffle.partitions", "1")
    try:
        one = sorted(marts.crimes_by_area_month(fct.repartition(3)).collect(), key=lambda r: (str(r["lsoa_code"]), r["month"]))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert base == one
