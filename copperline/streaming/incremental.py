"""Streaming archive load: members and their lines arrive as files; months are replaced whole.

Four file streams feed the load: the member list and the three tables of data lines.
Each table is one Parquet file, or a folder to which files are added. Every micro-batch is staged under
its batch id with overwrite, so a batch replayed after a restart from the checkpoint
replaces its own earlier output instead of adding to it.

Members arrive in publication order. A snapshot is decided once members of a later
snapshot have been staged, or when the stream ends: its window months are judged
like a batch refresh (headers and line rules over all three datasets) and the
passing months replace the current rows through the versioned `RawStore`, so a
month never keeps rows of its earlier version and a replayed decision rewrites the
same partitions.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from copperline.operators.joins import broadcast_if_bounded
from copperline.plans import ingest
from copperline.plans.refresh import RawStore, load_key
from copperline.schemas import ARCHIVE_FILES, ROW_TABLE_SCHEMAS
from copperline.sources.tables import ROW_TABLE_NAMES, Archive
from copperline.warehouse import Warehouse, use_utc

STAGED = "staged"
DECIDED = "decided_snapshots"


class IncrementalLoad:
    """Stream the archive tables of a folder into versioned raw tables."""

    def __init__(self, spark: SparkSession, folder: str, warehouse: Warehouse, checkpoints: str):
        self.spark = spark
        self.folder = folder.rstrip("/")
        self.warehouse = warehouse
        self.checkpoints = checkpoints.rstrip("/")
        self.store = RawStore(spark, warehouse)
        use_utc(spark)

    # ---- staging ------------------------------------------------------------------
    def _stage(self, name: str):
        def write(batch: DataFrame, batch_id: int) -> None:
            batch.write.mode("overwrite").parquet(self.warehouse.path(f"{STAGED}/{name}/batch={batch_id}"))

        return write

    def _staged(self, name: str, schema) -> DataFrame:
        path = f"{STAGED}/{name}"
        if not self.warehouse.exists(path):
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(self.warehouse.path(path))

    def staged_archive(self) -> Archive:
        return Archive(
            files=self._staged("archive_files", ARCHIVE_FILES),
            street=self._staged(ROW_TABLE_NAMES["street"], ROW_TABLE_SCHEMAS["street"]),
            outcomes=self._staged(ROW_TABLE_NAMES["outcomes"], ROW_TABLE_SCHEMAS["outcomes"]),
            searches=self._staged(ROW_TABLE_NAMES["stop_and_search"], ROW_TABLE_SCHEMAS["stop_and_search"]),
        )

    # ---- decisions ----------------------------------------------------------------
    def decided(self) -> set[date]:
        if not self.warehouse.exists(DECIDED):
            return set()
        return {r["snapshot"] for r in self.warehouse.read(DECIDED).collect()}

    def _lowest_file_no(self) -> int:
        """The smallest file number in the row ids of the snapshots decided so far, or 0."""
        if not self.warehouse.exists(DECIDED):
            return 0
        return ingest.used_numbers(self.spark, self.warehouse.path("decisions/*/files"))[0]

    def decide(self, snapshot: date, order: int) -> None:
        """Judge and load the window months of one fully arrived snapshot."""
        archive = self.staged_archive()
        members = ingest.classify_members(archive.files).where(F.col("snapshot") == F.lit(snapshot))
        verdicts = ingest.month_verdicts(archive, members, as_of=snapshot).where(
            F.col("snapshot") == F.lit(snapshot)
        )
        passing = self.warehouse.write(
            verdicts.where("ok").select("snapshot", "source_month"), f"decisions/{snapshot}/passing"
        )
        files = ingest.kept_files(members, passing, self._lowest_file_no())
        files = self.warehouse.write(files, f"decisions/{snapshot}/files")
        key = load_key(order, snapshot)
        _, span = ingest.file_span(files)
        files = broadcast_if_bounded(files)
        for dataset in ("street", "outcomes", "stop_and_search"):
            rows = ingest.loaded_rows(archive, files, dataset, F.current_timestamp(), span)
            self.store.write_run(rows, dataset, key)
        (
            passing.select("source_month", F.lit(key).cast("long").alias("load_id"), "snapshot")
            .coalesce(1)
            .write.mode("append")
            .parquet(self.warehouse.path("month_versions"))
        )
        self.spark.createDataFrame([(snapshot,)], "snapshot date").write.mode("append").parquet(
            self.warehouse.path(DECIDED)
        )

    def decide_closed(self, end_of_stream: bool = False) -> None:
        """Decide every staged snapshot older than the newest one (all of them at the end)."""
        staged = sorted(
            r["snapshot"] for r in self._staged("archive_files", ARCHIVE_FILES).select("snapshot").distinct().collect()
        )
        done = self.decided()
        closed = staged if end_of_stream else staged[:-1]
        for order, snapshot in enumerate(staged, start=1):
            if snapshot in closed and snapshot not in done:
                self.decide(snapshot, order)

    # ---- streams ------------------------------------------------------------------
    def _stream(self, name: str, schema, files_per_batch: int) -> DataFrame:
        # A file stream takes a single file only where a pattern names it.
        return (
            self.spark.readStream.schema(schema)
            .option("maxFilesPerTrigger", files_per_batch)
            .parquet(f"{self.folder}/{name}{{.parquet,}}")
        )

    def run_available(self, member_files_per_batch: int = 1, line_files_per_batch: int = 16) -> None:
        """Process everything that has arrived so far, then close the stream.

        Lines are staged before members, so a member's lines are present when the
        member's snapshot is decided.
        """
        for ds in ("street", "outcomes", "stop_and_search"):
            name = ROW_TABLE_NAMES[ds]
            (
                self._stream(name, ROW_TABLE_SCHEMAS[ds], line_files_per_batch)
                .writeStream.foreachBatch(self._stage(name))
                .option("checkpointLocation", f"{self.checkpoints}/{name}")
                .trigger(availableNow=True)
                .start()
                .awaitTermination()
            )

        stage_members = self._stage("archive_files")

        def members_batch(batch: DataFrame, batch_id: int) -> None:
            stage_members(batch, batch_id)
            self.decide_closed()

        (
            self._stream("archive_files", ARCHIVE_FILES, member_files_per_batch)
            .writeStream.foreachBatch(members_batch)
            .option("checkpointLocation", f"{self.checkpoints}/archive_files")
            .trigger(availableNow=True)
            .start()
            .awaitTermination()
        )

    def finish(self) -> None:
        """End of stream: every staged snapshot is complete."""
        self.decide_closed(end_of_stream=True)

    def raw_crimes(self) -> DataFrame:
        """The loaded crimes, without the per-load id and time."""
        return self.store.table("street").drop("id", "ingested_at")
