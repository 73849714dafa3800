"""The model build: raw tables, facts and marts written to a warehouse in dependency order.

`CrimeModels` replays the loads of an archive's snapshots in publication order and
materialises each model the first time it is asked for. Each table is rebuilt in
full and read back, which cuts the lineage of the plans built on top of it: the
area-month counts are read three times by the monthly comparison and that twice by
the year-to-date one, so both are written once.
"""

from __future__ import annotations

from datetime import date, datetime, timezone
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from copperline.plans import facts, ingest, marts
from copperline.schemas import FCT_CRIMES, RAW_SCHEMAS
from copperline.sources.tables import Archive
from copperline.warehouse import Warehouse, use_utc

# Member files above which the file list is shuffled instead of broadcast to the line scans.
BROADCAST_FILES = 2_000_000

RAW_TABLE_NAMES = {
    "street": "raw_crimes",
    "outcomes": "raw_outcomes",
    "stop_and_search": "raw_stop_and_search",
}


class CrimeModels:
    """Lazily built, materialised models of one archive."""

    def __init__(
        self,
        spark: SparkSession,
        archive: Archive | None,
        warehouse: Warehouse,
        as_of: date | None = None,
        raw_tables: dict[str, DataFrame] | None = None,
    ):
        self.spark = spark
        self.archive = archive
        self.warehouse = warehouse
        self.as_of = as_of
        self._raw = dict(raw_tables or {})
        # One load time for every row this build loads.
        self.load_time = datetime.now(timezone.utc)
        use_utc(spark)

    # ---- ingestion -------------------------------------------------------------
    @cached_property
    def members(self) -> DataFrame:
        """Classified archive members with headers (grows with files, not rows)."""
        return self.warehouse.write(ingest.classify_members(self.archive.files), "members")

    @cached_property
    def verdicts(self) -> DataFrame:
        return self.warehouse.write(
            ingest.month_verdicts(self.archive, self.members, self.as_of), "month_verdicts"
        )

    @cached_property
    def kept(self) -> DataFrame:
        return ingest.kept_months(self.verdicts)

    @cached_property
    def _loaded(self) -> tuple[DataFrame, tuple[int, int] | None]:
        files = ingest.kept_files(self.members, self.kept)
        written = self.warehouse.write(files, "loaded_files")
        # One row per member file: bounded by the archive's file count, checked here once.
        n, span = ingest.file_span(written)
        return (F.broadcast(written) if n <= BROADCAST_FILES else written), span

    @property
    def loaded_files(self) -> DataFrame:
        """Members whose lines the raw tables hold: each month's kept snapshot."""
        return self._loaded[0]

    @property
    def loaded_span(self) -> tuple[int, int] | None:
        """Smallest and largest member id of `loaded_files`, None when it is empty."""
        return self._loaded[1]

    def raw(self, dataset: str) -> DataFrame:
        """A raw table; each is built alone, when it is first asked for."""
        if dataset not in self._raw:
            rows = ingest.loaded_rows(
                self.archive, self.loaded_files, dataset, F.lit(self.load_time).cast("timestamp"), self.loaded_span
            )
            self._raw[dataset] = self.warehouse.write(
                rows, RAW_TABLE_NAMES[dataset], partition_by=["source_month"], schema=RAW_SCHEMAS[dataset]
            )
        return self._raw[dataset]

    @classmethod
    def from_store(cls, spark: SparkSession, archive: Archive | None, store, warehouse: Warehouse) -> "CrimeModels":
        """Models over the current raw tables of a refreshed `RawStore`.

        Facts and marts need no archive; only month verdicts and file lists do.
        """
        raw = {ds: store.table(ds) for ds in RAW_TABLE_NAMES}
        return cls(spark, archive, warehouse, raw_tables=raw)

    @property
    def raw_crimes(self) -> DataFrame:
        return self.raw("street")

    @property
    def raw_outcomes(self) -> DataFrame:
        return self.raw("outcomes")

    @property
    def raw_searches(self) -> DataFrame:
        return self.raw("stop_and_search")

    # ---- facts -----------------------------------------------------------------
    @cached_property
    def fct_crimes(self) -> DataFrame:
        return self.warehouse.write(
            facts.fct_crimes(self.raw_crimes), "fct_crimes", partition_by=["month"], schema=FCT_CRIMES
        )

    @cached_property
    def fct_outcomes(self) -> DataFrame:
        return self.warehouse.write(facts.fct_outcomes(self.raw_outcomes), "fct_outcomes")

    @cached_property
    def fct_stop_and_search(self) -> DataFrame:
        return self.warehouse.write(
            facts.fct_stop_and_search(self.raw_searches), "fct_stop_and_search"
        )

    # ---- marts -----------------------------------------------------------------
    @cached_property
    def area_force_month_type(self) -> DataFrame:
        return self.warehouse.write(
            marts.crimes_by_area_force_month_type(self.fct_crimes), "crimes_by_area_force_month_type"
        )

    @cached_property
    def month_type(self) -> DataFrame:
        return self.warehouse.write(marts.crimes_by_month_type(self.area_force_month_type), "crimes_by_month_type")

    @cached_property
    def force_share(self) -> DataFrame:
        return self.warehouse.write(
            marts.force_share_by_month_type(self.area_force_month_type, self.month_type), "force_share_by_month_type"
        )

    @cached_property
    def area_month(self) -> DataFrame:
        return self.warehouse.write(marts.crimes_by_area_month(self.fct_crimes), "crimes_by_area_month")

    @cached_property
    def area_month_vs_prior(self) -> DataFrame:
        return self.warehouse.write(marts.area_month_vs_prior_year(self.area_month), "area_month_vs_prior_year")

    @cached_property
    def area_ytd(self) -> DataFrame:
        return self.warehouse.write(marts.area_ytd_vs_prior_year(self.area_month_vs_prior), "area_ytd_vs_prior_year")
