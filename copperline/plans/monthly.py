"""The whole monthly job: load what was published, build and check the marts, draw up the report."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from copperline.plans import quality, refresh, report, runlog
from copperline.plans.models import CrimeModels
from copperline.sources.tables import fingerprint, read_archive, read_run_log, read_zips
from copperline.warehouse import Warehouse, use_utc


@dataclass
class MonthlyReport:
    """Each model's build status, the report's map data and its headline figures."""

    status: DataFrame
    map_rows: DataFrame
    headlines: DataFrame

    def raise_if_failed(self) -> None:
        """Fail the run when a check failed; call it once the report is out."""
        quality.raise_if_failed(self.status)


def report_from_store(spark: SparkSession, store: refresh.RawStore, min_baseline: int = report.MIN_BASELINE) -> MonthlyReport:
    """Build facts and marts from the store's raw tables, check them, and draw up the report.

    Failed checks withhold the map data only when the year-to-date comparison could not be built.
    """
    models = CrimeModels.from_store(spark, None, store, Warehouse.fresh(spark))
    status = quality.build_marts(models)
    built = {row["model"] for row in status.where(F.col("status") == "built").collect()}
    map_rows = report.change_map_rows(models.area_ytd, min_baseline)
    if quality.YEAR_TO_DATE not in built:
        map_rows = map_rows.where(F.lit(False))
    return MonthlyReport(status, map_rows, report.report_headlines(map_rows))


_PUBLISHED: dict[tuple, tuple[refresh.RawStore, list[refresh.RunResult]]] = {}


def published(spark: SparkSession, data_dir: str) -> tuple[refresh.RawStore, list[refresh.RunResult]]:
    """The store that `monthly_refresh` leaves, refreshed from the published zips, and the zips' runs.

    Their log goes on from the given run log and the row of its newest refresh. This is
    done once per session and set of input files.
    """
    key = (spark.sparkContext.applicationId, data_dir, fingerprint(spark, data_dir))
    if key not in _PUBLISHED:
        use_utc(spark)
        store = refresh.RawStore(spark, Warehouse.fresh(spark, "refresh"))
        loads = refresh.replay(spark, read_archive(spark, data_dir), store)
        history = read_run_log(spark, data_dir)
        last = history.agg(F.coalesce(F.max("id"), F.lit(0))).first()[0]
        if loads and runlog.needs_refresh(history, loads[-1].publication_date).first()["needs_refresh"]:
            newest = store.run_log().where(F.col("id") == F.lit(loads[-1].run_id))
            history = history.unionByName(newest.withColumn("id", F.lit(last + 1).cast("long")))
        store = refresh.RawStore(spark, store.warehouse, log_table="published_run_log")
        _PUBLISHED[key] = store, refresh.refresh_from_publications(spark, read_zips(spark, data_dir), store, history)
    return _PUBLISHED[key]
