"""Archive tables from published zip volumes.

The volumes of one publication form one archive. Each is unpacked by a task of its own into a
table with one row per member, written once to shared storage; Spark then cuts the members'
texts into records and fields. If any volume cannot be unpacked whole, the archive is damaged
and nothing of it may be loaded.

Quoted fields may hold commas, line breaks and doubled quotes; lines end in LF, CR or both.
Empty lines are no records. The lines then go through the same binding by header name as those
of an extracted folder. A volume is one binary value, so it can hold up to 2 GB.
"""

from __future__ import annotations

import io
import zipfile
import zlib
from collections.abc import Iterator
from datetime import date

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from copperline.sources.csv_archive import bind_by_header, number_members
from copperline.sources.tables import Archive
from copperline.warehouse import Warehouse

# Bytes of members' text that one task cuts into records.
TASK_BYTES = 32 << 20

_QUOTED = r'"(?:[^"]++|"")*+"'
_RECORD_FIELD = rf"(?:{_QUOTED}(?=[,\r\n]|\z)|[^,\r\n]*+)"
# Possessive repeats keep the matcher from recursing, however long a field or record is.
RECORD = rf"(?=[^\r\n]){_RECORD_FIELD}(?:,{_RECORD_FIELD})*+"
FIELD = rf",({_QUOTED}(?=,|\z)|[^,]*+)"

MEMBERS = "volume int, path string, size_bytes long, content binary, damage string"


class DamagedArchive(Exception):
    """A volume of the archive cannot be unpacked whole."""


def _members(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = [field.split()[0] for field in MEMBERS.split(", ")]
    kinds = [pa.int32(), pa.string(), pa.int64(), pa.binary(), pa.string()]

    def row(*values) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([v], kind) for v, kind in zip(values, kinds)], names=names)

    for batch in batches:
        for volume, content in zip(batch["volume"].to_pylist(), batch["content"]):
            try:
                with zipfile.ZipFile(io.BytesIO(content.as_py() or b"")) as packed:
                    for info in packed.infolist():
                        data = None if info.is_dir() else packed.read(info)
                        yield row(volume, info.filename, info.file_size, data, None)
            except (zipfile.BadZipFile, zlib.error, EOFError, NotImplementedError, RuntimeError) as error:
                yield row(volume, None, None, None, f"volume {volume}: {error}")


def _plain(field: Column) -> Column:
    """A field without its quotes; NULL when empty, as Spark's CSV reader has it."""
    inner = F.replace(F.substr(field, F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"'))
    quoted = field.startswith('"') & field.endswith('"') & (F.length(field) > 1)
    return F.nullif(F.when(quoted, inner).otherwise(field), F.lit(""))


def records(text: Column) -> Column:
    """The CSV records of a text, in order, empty lines left out."""
    return F.regexp_extract_all(text, F.lit(RECORD), F.lit(0))


def fields(record: Column) -> Column:
    return F.transform(F.regexp_extract_all(F.concat(F.lit(","), record), F.lit(FIELD), F.lit(1)), _plain)


def read_volumes(volumes: DataFrame, snapshot: date, first_file_id: int = 1) -> Archive:
    """The archive that `volumes` (volume, content) form; raises DamagedArchive if one is damaged."""
    spark = volumes.sparkSession
    built = Warehouse.fresh(spark, "zip")
    packed = volumes.select("volume", "content").repartition(max(1, volumes.count()))
    # Members go by a number of their own: volumes may repeat a path, or each other's number.
    unpacked = packed.mapInArrow(_members, MEMBERS).withColumn("member", F.monotonically_increasing_id())
    members = built.write(unpacked, "members")
    damage = members.agg(F.min("damage"), F.sum("size_bytes")).first()
    if damage[0] is not None:
        raise DamagedArchive(damage[0])
    entries = built.write(number_members(members.select("member", "volume", "path", "size_bytes"), first_file_id), "entries")
    texts = members.where("content is not null").select("member", F.col("content").cast("string").alias("text"))
    texts = texts.repartition(1 + (damage[1] or 0) // TASK_BYTES, "member")
    cut = texts.select("member", F.posexplode(records(F.col("text"))).alias("place", "record"))
    lines = cut.join(entries.select("member", "file_id"), "member").select(
        "file_id", (F.col("place") + 1).cast("int").alias("line_no"), fields(F.col("record")).alias("fields")
    )
    return bind_by_header(entries, built.write(lines, "lines"), snapshot, F.col("volume"))


def zip_files(spark: SparkSession, path: str) -> DataFrame:
    """The zip file at `path`, or all that match it, as volumes numbered in order of their names."""
    files = spark.read.format("binaryFile").load(path)
    names = sorted(row["path"] for row in files.select("path").collect())
    number = F.array_position(F.array(*map(F.lit, names)), F.col("path")) - 1
    return files.select(number.cast("int").alias("volume"), "content")


def read_zip_archive(spark: SparkSession, path: str, snapshot: date, first_file_id: int = 1) -> Archive:
    """The archive in the zip file or files at `path`."""
    return read_volumes(zip_files(spark, path), snapshot, first_file_id)
