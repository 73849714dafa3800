"""Archive tables from a folder of extracted member CSV files.

The folder holds `YYYY-MM/<name>.csv` members of one snapshot. Files are read with
Spark's CSV reader into positional string columns; `multiLine` keeps every file in
one task and in line order (quoted commas, doubled quotes and quoted newlines are
one field each). A file's line number is its row's offset from the file's first
row, taken from `monotonically_increasing_id`, so no data row is shuffled: only the
per-file minimum (one row per file) is aggregated and joined back. The first line
of each file is its header, and each dataset column takes the field at the
position of its header name in that file, so column order and extra columns do not
matter and a missing name leaves the column NULL.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from copperline.operators.joins import broadcast_if_bounded, scalar
from copperline.plans.ingest import classify_members
from copperline.schemas import HEADERS, field_names
from copperline.sources.tables import Archive
from copperline.warehouse import Warehouse


def _read_lines(spark: SparkSession, root: str) -> DataFrame:
    """Every record of every member; lines with fewer fields than the widest end in NULLs."""
    files = f"{root.rstrip('/')}/*/*.csv"
    # No line has more fields than commas and one, and a header is a single line.
    commas = F.length(F.regexp_replace("value", "[^,]", ""))
    width = (scalar(spark.read.text(files), F.max(commas)) or 0) + 1
    schema = StructType([StructField(f"_c{i}", StringType()) for i in range(width)])
    raw = (
        spark.read.schema(schema)
        .option("header", False)
        .option("multiLine", True)
        .option("escape", '"')
        .option("mode", "PERMISSIVE")
        .option("encoding", "UTF-8")
        .option("maxColumns", width + 1)
        .csv(files)
    )
    return raw.select(
        F.col("_metadata.file_path").alias("file_path"),
        F.col("_metadata.file_size").alias("size_bytes"),
        F.monotonically_increasing_id().alias("seq"),
        F.array(*[F.col(f"_c{i}") for i in range(width)]).alias("fields"),
    )


def read_csv_archive(spark: SparkSession, root: str, snapshot: date, first_file_id: int = 1) -> Archive:
    """The member list and data lines of the snapshot extracted under `root`."""
    # Numbers come from the order of rows, so the files are parsed once and kept.
    lines = Warehouse.fresh(spark, "csv").write(_read_lines(spark, root), "lines")
    # The files themselves make the member list: one without any line is a member too.
    found = spark.read.format("binaryFile").load(f"{root.rstrip('/')}/*/*.csv").select(
        F.col("_metadata.file_path").alias("file_path"), F.col("length").alias("size_bytes")
    )
    per_file = found.join(lines.groupBy("file_path").agg(F.min("seq").alias("first_seq")), "file_path", "left")
    # Member paths relative to the root: the last two path segments, `YYYY-MM/name.csv`.
    files = per_file.select(
        "file_path", "first_seq", F.regexp_extract("file_path", r"([^/]+/[^/]+)$", 1).alias("path"), "size_bytes"
    )
    folders = files.select(F.regexp_extract("path", r"^([^/]+/)", 1).alias("path")).distinct().select(
        F.lit(None).cast("string").alias("file_path"),
        F.lit(None).cast("long").alias("first_seq"),
        "path",
        F.lit(0).cast("long").alias("size_bytes"),
    )
    entries = number_members(files.unionByName(folders), first_file_id)
    numbered = lines.join(entries.select("file_path", "first_seq", "file_id"), "file_path").select(
        "file_id", (F.col("seq") - F.col("first_seq") + 1).cast("int").alias("line_no"), "fields"
    )
    return bind_by_header(entries, numbered, snapshot, F.lit(0))


def number_members(entries: DataFrame, first_file_id: int = 1) -> DataFrame:
    """Member ids in path order; folders sort before their files.

    One row per member reaches the numbering window, and the result is broadcast
    after its size is checked.
    """
    numbered = entries.withColumn(
        "file_id", (F.row_number().over(Window.orderBy("path")) + F.lit(first_file_id - 1)).cast("long")
    )
    return broadcast_if_bounded(numbered)


def bind_by_header(entries: DataFrame, numbered: DataFrame, snapshot: date, volume) -> Archive:
    """Archive tables from member entries (file_id, path, size_bytes, file_path) and their
    numbered lines (file_id, line_no, fields): line 1 is the header, and each column takes
    the field at the position of its header name in that file."""
    headers = numbered.where(F.col("line_no") == 1).select("file_id", F.col("fields").alias("names"))
    members = entries.join(headers, "file_id", "left").select(
        "file_id",
        F.lit(snapshot).cast("date").alias("snapshot"),
        volume.cast("int").alias("volume"),
        "path",
        F.col("size_bytes").cast("long").alias("size_bytes"),
        F.when(~F.col("path").endswith("/"), F.array_join("names", ",")).alias("header"),
    )
    kinds = classify_members(members).select("file_id", "dataset")
    data = numbered.where(F.col("line_no") > 1).join(
        broadcast_if_bounded(headers.join(kinds, "file_id")), "file_id"
    )
    tables = {}
    for ds, header in HEADERS.items():
        # A name's position in the file's own header picks the field; absent names give NULL.
        bound = data.where(F.col("dataset") == ds).select(
            "file_id",
            "line_no",
            *[
                F.try_element_at(
                    "fields", F.nullif(F.array_position("names", F.lit(name)), F.lit(0)).cast("int")
                ).alias(col)
                for name, col in header
            ],
        )
        tables[ds] = bound.select("file_id", "line_no", *field_names(ds))
    return Archive(
        files=members,
        street=tables["street"],
        outcomes=tables["outcomes"],
        searches=tables["stop_and_search"],
    )
