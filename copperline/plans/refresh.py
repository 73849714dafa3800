"""The monthly refresh: decide, validate whole months, replace them in three raw tables, log.

The raw tables live in a `RawStore`. Each is partitioned by folder month and by the
run that loaded it (`source_month`, `load_id`); a month's current version is named
by the append-only `month_versions` table. A run:

1. skips when the run log's newest success already loaded this publication date;
2. judges each folder month of its 38-month window (headers and line rules, all
   three datasets together);
3. writes the passing months' lines of every dataset under its own load key
   (run id and publication date), with dynamic partition overwrite, so a rerun of
   the same date after a crash rewrites the same partitions instead of adding to
   them, while a stopped run of another date can never share a key with it;
4. only then appends one version row per passing month, which switches all three
   tables to the new rows at once; failed months keep their current version;
5. appends its run-log row last, so a stop before it is repaired by running again.

A month of a passing run with no file for a dataset gets a version with no rows in
that table, which empties it; an absent folder keeps its current version. Old
versions stay on storage and are never read again.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date, datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from copperline.plans import ingest, runlog
from copperline.schemas import RAW_SCHEMAS, RUN_LOG
from copperline.sources.tables import Archive
from copperline.sources.zip_archive import DamagedArchive, read_volumes, zip_files
from copperline.warehouse import Warehouse, use_utc

RAW_TABLES = {
    "street": "raw_crimes",
    "outcomes": "raw_outcomes",
    "stop_and_search": "raw_stop_and_search",
}

# Member files above which a run's file list is shuffled instead of broadcast.
BROADCAST_FILES = 2_000_000

# Room for a publication date, as yyyymmdd, below the run id in a load key.
LOAD_KEY_STEP = 100_000_000
# Larger run ids leave no room for the date in a long; their loads are numbered by themselves.
MAX_KEYED_RUN = 90_000_000_000

VERSIONS = "month_versions"
RUN_LOG_TABLE = "run_log"


def load_key(run_id: int, publication_date: date) -> int:
    """Partition key of one run's rows; grows with the run id."""
    return run_id * LOAD_KEY_STEP + publication_date.year * 10_000 + publication_date.month * 100 + publication_date.day


@dataclass
class RunResult:
    publication_date: date
    run_id: int | None
    status: str  # 'skipped', 'success' or 'failure'
    load_id: int | None = None  # the key of the rows it wrote


class RawStore:
    """Raw tables with versioned month partitions, their version index and the run log.

    `log_table` names the log to read and append to, for a store whose runs go on under
    another history than the one its tables were first filled with.
    """

    def __init__(self, spark: SparkSession, warehouse: Warehouse, log_table: str = RUN_LOG_TABLE):
        self.spark = spark
        self.warehouse = warehouse
        self.log_table = log_table

    def run_log(self, initial: DataFrame | None = None) -> DataFrame:
        if self.warehouse.exists(self.log_table):
            return self.warehouse.read(self.log_table, RUN_LOG)
        if initial is not None:
            return initial
        return self.spark.createDataFrame([], RUN_LOG)

    def next_run_id(self, log: DataFrame) -> int:
        """Above every logged run, and above runs that switched months but stopped before their log row."""
        logged = log.agg(F.coalesce(F.max("id"), F.lit(0))).first()[0]
        loaded = self.versions().agg(F.coalesce(F.max("load_id"), F.lit(0))).first()[0]
        return 1 + max(int(logged), int(loaded) // LOAD_KEY_STEP)

    def next_load_key(self, run_id: int, publication_date: date) -> int:
        """The key of a run's rows, above those of all loads that switched months before it."""
        if run_id > MAX_KEYED_RUN:
            loaded = self.versions().agg(F.coalesce(F.max("load_id"), F.lit(0))).first()[0]
            run_id = 1 + int(loaded) // LOAD_KEY_STEP
        return load_key(run_id, publication_date)

    def append_log(self, row: DataFrame, log: DataFrame) -> None:
        """Add a run's row; the first one brings the history before it along."""
        rows = row if self.warehouse.exists(self.log_table) else log.unionByName(row)
        self.warehouse.append(rows.coalesce(1), self.log_table)

    def file_numbers(self) -> tuple[int, int]:
        """The smallest and largest file number in the row ids of all loads so far; (0, 0) before the first."""
        if not self.warehouse.exists(VERSIONS):
            return 0, 0
        return ingest.used_numbers(self.spark, self.warehouse.path("runs/*/files"))

    def next_file_id(self) -> int:
        """Above every file number that a run has used, for members that bring no ids."""
        return 1 + self.file_numbers()[1]

    def versions(self, upto: int | None = None) -> DataFrame:
        """The current version per month: the newest load that replaced it.

        With `upto`, the versions that were current after the load with that key.
        """
        if not self.warehouse.exists(VERSIONS):
            return self.spark.createDataFrame([], "source_month string, load_id long, snapshot date")
        v = self.warehouse.read(VERSIONS)
        v = v if upto is None else v.where(F.col("load_id") <= upto)
        return v.groupBy("source_month").agg(
            F.max("load_id").alias("load_id"), F.max_by("snapshot", "load_id").alias("snapshot")
        )

    def current_keys(self) -> list[str]:
        """`month/load` keys of the current versions (one per month, so a short list)."""
        return [f"{r['source_month']}/{r['load_id']}" for r in self.versions().collect()]

    def table(self, dataset: str, current: list[str] | None = None) -> DataFrame:
        """A raw table as readers see it: every month at its current version.

        The version list has one row per month, so it becomes a literal partition
        filter and only current partitions are listed and read.
        """
        name = RAW_TABLES[dataset]
        schema = RAW_SCHEMAS[dataset]
        columns = [f.name for f in schema.fields]
        current = self.current_keys() if current is None else current
        if not current or not self.warehouse.exists(name):
            return self.spark.createDataFrame([], schema)
        stored = StructType(schema.fields + [StructField("load_id", LongType())])
        df = self.spark.read.schema(stored).parquet(self.warehouse.path(name))
        key = F.concat_ws("/", F.col("source_month"), F.col("load_id").cast("string"))
        return df.where(key.isin(current)).select(*columns)

    def write_run(self, rows: DataFrame, dataset: str, load_id: int) -> None:
        (
            rows.withColumn("load_id", F.lit(load_id).cast("long"))
            .sortWithinPartitions("source_month")
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("source_month", "load_id")
            .parquet(self.warehouse.path(RAW_TABLES[dataset]))
        )


def refresh(
    spark: SparkSession,
    archive: Archive,
    store: RawStore,
    publication_date: date,
    history: DataFrame | None = None,
    run_time: datetime | None = None,
) -> RunResult:
    """Load the snapshot published on `publication_date` into `store`."""
    use_utc(spark)
    run_time = run_time or datetime.now(timezone.utc)
    log = store.run_log(history)
    if not runlog.needs_refresh(log, publication_date).first()["needs_refresh"]:
        return RunResult(publication_date, None, "skipped")

    members = ingest.classify_members(archive.files).where(F.col("snapshot") == F.lit(publication_date))
    runs = store.warehouse
    archive = ingest.lines_of(archive, members)
    verdicts = runs.write(
        ingest.month_verdicts(archive, members, as_of=publication_date).where(
            F.col("snapshot") == F.lit(publication_date)
        ),
        f"runs/{publication_date}/verdicts",
    )
    run_id = store.next_run_id(log)
    passing = verdicts.where("ok").select("snapshot", "source_month")
    files = ingest.kept_files(members, passing, store.file_numbers()[0])
    files = runs.write(files, f"runs/{publication_date}/files")
    load_time = F.lit(run_time).cast("timestamp")
    key = store.next_load_key(run_id, publication_date)
    n_files, span = ingest.file_span(files)
    files = F.broadcast(files) if n_files <= BROADCAST_FILES else files
    for dataset in RAW_TABLES:
        rows = ingest.loaded_rows(archive, files, dataset, load_time, span)
        store.write_run(rows, dataset, key)
    # Switch the passing months to this run's rows in all three tables at once.
    (
        passing.select("source_month", F.lit(key).cast("long").alias("load_id"), "snapshot")
        .coalesce(1)
        .write.mode("append")
        .parquet(runs.path(VERSIONS))
    )
    row = runlog.run_log_row(log, verdicts, publication_date, datetime.now(timezone.utc), max_id=run_id - 1, needed=True)
    store.append_log(row, log)
    failed = verdicts.where(~F.col("ok")).limit(1).count() > 0
    return RunResult(publication_date, run_id, "failure" if failed else "success", key)


def refresh_from_volumes(
    spark: SparkSession,
    volumes: DataFrame,
    store: RawStore,
    publication_date: date,
    history: DataFrame | None = None,
) -> RunResult:
    """Load the archive that zip volumes (volume, content) form.

    One that cannot be unpacked whole is logged as a failure and changes no table. Any other
    error ends the job.
    """
    use_utc(spark)
    log = store.run_log(history)
    if not runlog.needs_refresh(log, publication_date).first()["needs_refresh"]:
        return RunResult(publication_date, None, "skipped")
    try:
        archive = read_volumes(volumes, publication_date, store.next_file_id())
    except DamagedArchive as damage:
        run_id = store.next_run_id(log)
        message = f"zip extraction failed: {damage}"
        store.append_log(runlog.log_row(spark, run_id, publication_date, message, datetime.now(timezone.utc)), log)
        return RunResult(publication_date, run_id, "failure")
    return refresh(spark, archive, store, publication_date, history)


def refresh_from_zip(spark: SparkSession, path: str, store: RawStore, publication_date: date) -> RunResult:
    """Load the snapshot in the zip file, or in all volumes that `path` matches."""
    return refresh_from_volumes(spark, zip_files(spark, path), store, publication_date)


def refresh_from_publications(
    spark: SparkSession, zips: DataFrame, store: RawStore, history: DataFrame | None = None
) -> list[RunResult]:
    """Load every publication of `zips` (snapshot, volume, content) by date; a failed one stops none after it."""
    dates = sorted(row["snapshot"] for row in zips.select("snapshot").distinct().collect())
    return [refresh_from_volumes(spark, zips.where(F.col("snapshot") == d), store, d, history) for d in dates]


def published_rows(store: RawStore, dataset: str) -> DataFrame:
    """A raw table's rows with the publication date that each came from, without ids and load times."""
    versions = store.versions().select("source_month", F.col("snapshot").alias("from_snapshot"))
    rows = store.table(dataset).drop("id", "ingested_at").join(F.broadcast(versions), "source_month")
    return rows.select("source_month", "from_snapshot", *(c for c in rows.columns if c not in ("source_month", "from_snapshot")))


def month_holdings(store: RawStore) -> DataFrame:
    """Per folder month holding rows in any raw table: rows per table and the snapshot kept."""
    counts = []
    current = store.current_keys()
    for dataset, col in (("street", "street_rows"), ("outcomes", "outcome_rows"), ("stop_and_search", "search_rows")):
        per = store.table(dataset, current).groupBy("source_month").agg(F.count(F.lit(1)).alias("n"))
        counts.append(per.withColumn("which", F.lit(col)))
    union = counts[0].unionByName(counts[1]).unionByName(counts[2])
    totals = union.groupBy("source_month").agg(
        *[
            F.sum(F.when(F.col("which") == c, F.col("n")).otherwise(0)).cast("long").alias(c)
            for c in ("street_rows", "outcome_rows", "search_rows")
        ]
    )
    versions = store.versions().select("source_month", F.col("snapshot").alias("from_snapshot"))
    return totals.join(versions, "source_month").select(
        "source_month", "from_snapshot", "street_rows", "outcome_rows", "search_rows"
    )


def replay(
    spark: SparkSession,
    archive: Archive,
    store: RawStore,
    history: DataFrame | None = None,
) -> list[RunResult]:
    """Refresh every snapshot of `archive` in publication order."""
    snapshots = sorted(r["snapshot"] for r in archive.files.select("snapshot").distinct().collect())
    return [refresh(spark, archive, store, s, history) for s in snapshots]
