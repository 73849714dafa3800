"""Command line: `python -m copperline <command> <data_dir> [publication_date]`.

Commands:
  build     build facts and marts with their checks; exit 1 when a check fails
  check     run the data-quality checks on facts and marts; exit 1 when one fails
  refresh   run the monthly refresh for a publication date into the warehouse folder
            given by `copperline.warehouse.dir`; exit 1 on failure. The archive is a
            folder of archive tables (date defaults to its newest snapshot), a snapshot
            zip, or a folder of extracted month folders (date required for both)
  report    print the report's headline figures

`build`, `check` and `report` also take the folder that `refresh` filled: they then read its
raw tables, with all months loaded so far, and no archive.
"""

from __future__ import annotations

import os
import sys
from datetime import date

from pyspark.sql import SparkSession

from copperline import jobs
from copperline.operators.checks import ChecksFailed
from copperline.plans import quality, refresh, report
from copperline.plans.models import CrimeModels
from copperline.sources.csv_archive import read_csv_archive
from copperline.sources.tables import read_archive, read_run_log
from copperline.warehouse import WAREHOUSE_CONF, Warehouse, shared_dir


def models_of(spark: SparkSession, folder: str) -> CrimeModels:
    """Models over a refreshed store, or else over a folder of archive tables."""
    store = refresh.RawStore(spark, Warehouse(spark, folder))
    if store.warehouse.exists(refresh.VERSIONS):
        return CrimeModels.from_store(spark, None, store, Warehouse.fresh(spark))
    return jobs.models(spark, folder, fresh=True)


def main(argv: list[str]) -> int:
    if len(argv) < 2 or argv[0] not in ("build", "check", "refresh", "report"):
        print(__doc__)
        return 2
    command, data_dir = argv[0], argv[1]
    spark = SparkSession.builder.appName(f"copperline-{command}").getOrCreate()
    if command in ("build", "check"):
        status = (quality.build_marts if command == "build" else quality.mart_checks)(models_of(spark, data_dir))
        status.show(truncate=False)
        try:
            quality.raise_if_failed(status)
        except ChecksFailed as failed:
            print(failed, file=sys.stderr)
            return 1
        return 0
    if command == "refresh":
        given = date.fromisoformat(argv[2]) if len(argv) > 2 else None
        history = archive = None
        zipped = data_dir.endswith(".zip")
        if not zipped and (os.path.exists(os.path.join(data_dir, "archive_files.parquet")) or "://" in data_dir):
            archive = read_archive(spark, data_dir)
            given = given or jobs.newest_publication(spark, data_dir)
            history = read_run_log(spark, data_dir)
        elif not zipped:
            archive = read_csv_archive(spark, data_dir, given)
        if given is None:
            print("a publication date is needed for this archive", file=sys.stderr)
            return 2
        root = spark.conf.get(WAREHOUSE_CONF, None) or f"{shared_dir(spark)}/copperline/store"
        store = refresh.RawStore(spark, Warehouse(spark, root))
        if zipped:
            result = refresh.refresh_from_zip(spark, data_dir, store, given)
        else:
            result = refresh.refresh(spark, archive, store, given, history=history)
        print(f"{result.publication_date}: {result.status} (run {result.run_id})")
        return 1 if result.status == "failure" else 0
    headlines = report.report_headlines(report.change_map_rows(models_of(spark, data_dir).area_ytd))
    report.report_figures_text(headlines).show(truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main(sys.argv[1:]))
