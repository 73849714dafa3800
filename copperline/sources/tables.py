"""Readers for a published archive held as tables.

An archive arrives as a member list (`archive_files`: one row per file or folder
entry of each snapshot volume) and one table of data lines per dataset, whose
fields are already bound to columns by header name (`street_rows`, `outcome_rows`,
`search_rows`). The run history is `run_log`. All are Parquet; readers pass
explicit schemas so nothing is inferred.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from copperline.schemas import ARCHIVE_FILES, ROW_TABLE_SCHEMAS, RUN_LOG

ROW_TABLE_NAMES = {
    "street": "street_rows",
    "outcomes": "outcome_rows",
    "stop_and_search": "search_rows",
}


@dataclass(frozen=True)
class Archive:
    """The member list and the data lines of one or more published snapshots."""

    files: DataFrame
    street: DataFrame
    outcomes: DataFrame
    searches: DataFrame

    def rows(self, dataset: str) -> DataFrame:
        return {"street": self.street, "outcomes": self.outcomes, "stop_and_search": self.searches}[
            dataset
        ]


def _read(spark: SparkSession, folder: str, name: str, schema) -> DataFrame:
    return spark.read.schema(schema).parquet(f"{folder.rstrip('/')}/{name}.parquet")


def read_archive(spark: SparkSession, folder: str) -> Archive:
    """Read the archive tables stored as `<folder>/<table>.parquet`."""
    return Archive(
        files=_read(spark, folder, "archive_files", ARCHIVE_FILES),
        street=_read(spark, folder, ROW_TABLE_NAMES["street"], ROW_TABLE_SCHEMAS["street"]),
        outcomes=_read(spark, folder, ROW_TABLE_NAMES["outcomes"], ROW_TABLE_SCHEMAS["outcomes"]),
        searches=_read(
            spark, folder, ROW_TABLE_NAMES["stop_and_search"], ROW_TABLE_SCHEMAS["stop_and_search"]
        ),
    )


def read_run_log(spark: SparkSession, folder: str) -> DataFrame:
    """Read the load-run history stored as `<folder>/run_log.parquet`."""
    return _read(spark, folder, "run_log", RUN_LOG)


def read_zips(spark: SparkSession, folder: str) -> DataFrame:
    """Read the published zip volumes stored as `<folder>/snapshot_zips.parquet`."""
    return spark.read.parquet(f"{folder.rstrip('/')}/snapshot_zips.parquet").select("snapshot", "volume", "content")


def fingerprint(spark: SparkSession, folder: str) -> tuple:
    """(name, size, modification time) of every input table under `folder`.

    Lets a caller reuse tables built from the same inputs and rebuild when any input
    file changes.
    """
    jvm = spark._jvm
    out = []
    for name in ["archive_files", *ROW_TABLE_NAMES.values(), "run_log", "snapshot_zips"]:
        path = jvm.org.apache.hadoop.fs.Path(f"{folder.rstrip('/')}/{name}.parquet")
        fs = path.getFileSystem(spark._jsc.hadoopConfiguration())
        if not fs.exists(path):
            out.append((name, None, None))
            continue
        summary = fs.getContentSummary(path)
        status = fs.getFileStatus(path)
        out.append((name, summary.getLength(), status.getModificationTime()))
    return tuple(out)
