"""WARC archives of crawled pages: writing, finding repeated payloads, rewriting and reading.

Tasks write archive files of bounded size under a shared folder and return an index: one row
per record with its file, place and headers. Only names that a finished task returned are
read later, so a lost or repeated task leaves unused files and no wrong records.

Repeated payloads are found in the index alone: its rows meet by payload digest and length,
and every later copy learns which response it repeats. The archives are then rewritten from
their own bytes, range by range; payloads are never shuffled. A copy becomes a `revisit`
record without payload, and all records get fresh headers.

Each record is a gzip member of its own, so it can be read at its place in the file.
"""

from __future__ import annotations

import base64
import hashlib
import uuid
import zlib
from collections.abc import Iterator
from datetime import datetime, timezone
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from copperline.llm.skew import with_lookup
from copperline.llm.storage import written
from copperline.warehouse import Warehouse

ARCHIVE_BYTES = 256 << 20
RANGE_BYTES = 1 << 20
TASK_BYTES = 32 << 20
READ_BYTES = 1 << 20
REPEATS = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
END = b"\r\n\r\n"

INDEX = (
    "page_id long, url string, record_type string, payload_bytes long, payload_digest string, "
    "refers_to long, archive string, place long, size long"
)
INDEX_NAMES = [field.split()[0] for field in INDEX.split(", ")]


def payload_digest(payload: bytes) -> str:
    """SHA-1 in base 32, as WARC headers carry it after `sha1:`."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def record_id(page_id: int) -> str:
    return f"<urn:page:{page_id}>"


def _page_of(identifier: str | None) -> int | None:
    return int(identifier.strip("<>").rpartition(":")[2]) if identifier else None


def _member(headers: dict[str, str], block: bytes) -> bytes:
    lines = ["WARC/1.1", *(f"{name}: {value}" for name, value in headers.items())]
    head = "\r\n".join([*lines, f"Content-Length: {len(block)}"]).encode()
    packer = zlib.compressobj(wbits=31)
    return packer.compress(head + END + block + END) + packer.flush()


def page_record(row: dict, payload: bytes | None, time: str) -> bytes:
    """A response with its payload, or the revisit of an earlier one without."""
    url = row["url"] or f"urn:page:{row['page_id']}"
    headers = {
        "WARC-Type": row["record_type"],
        "WARC-Record-ID": record_id(row["page_id"]),
        "WARC-Date": time,
        "WARC-Target-URI": quote(url, safe="/:?#[]@!$&'()*+,;=%~"),
        "WARC-Payload-Digest": f"sha1:{row['payload_digest']}",
        "Content-Type": "application/http;msgtype=response",
    }
    if row["record_type"] == "revisit":
        headers["WARC-Profile"] = REPEATS
        if row["refers_to"] is not None:
            headers["WARC-Refers-To"] = record_id(row["refers_to"])
    # A revisit keeps the response's own headers, and with them the length of its payload.
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=UTF-8\r\nContent-Length: {row['payload_bytes']}"
    return _member(headers, http.encode() + END + (payload or b""))


def _headers(lines: bytes) -> dict[str, str]:
    pairs = (line.partition(": ") for line in lines.decode().split("\r\n")[1:])
    return {name.lower(): value for name, _, value in pairs}


def parse_record(data: bytes) -> tuple[dict, bytes] | None:
    """The index fields that a page's record states, and its payload; None for other records."""
    head, _, block = data.partition(END)
    warc = _headers(head)
    block = block[: int(warc["content-length"])]
    if warc["warc-type"] not in ("response", "revisit"):
        return None
    http, _, payload = block.partition(END)
    digest = warc["warc-payload-digest"].removeprefix("sha1:")
    if warc["warc-type"] == "response" and payload_digest(payload) != digest:
        raise ValueError(f"damaged payload in record {warc['warc-record-id']}")
    fields = {
        "page_id": _page_of(warc["warc-record-id"]),
        "url": warc["warc-target-uri"],
        "record_type": warc["warc-type"],
        "payload_bytes": int(_headers(http)["content-length"]),
        "payload_digest": digest,
        "refers_to": _page_of(warc.get("warc-refers-to")),
    }
    return fields, payload


class ArchiveWriter:
    """Writes records to new files of at most ARCHIVE_BYTES (or a single record) in a folder."""

    def __init__(self, folder: str, time: str):
        self.folder, self.time, self.file = folder, time, None
        self.files, self.path = FileSystem.from_uri(folder)

    def add(self, record: bytes) -> dict:
        if self.file and self.place + len(record) > ARCHIVE_BYTES:
            self.close()
        if not self.file:
            name = f"{uuid.uuid4().hex}.warc.gz"
            self.files.create_dir(self.path, recursive=True)
            self.file = self.files.open_output_stream(f"{self.path}/{name}", compression=None)
            self.archive = f"{self.folder}/{name}"
            about = {"WARC-Type": "warcinfo", "WARC-Record-ID": f"<urn:uuid:{uuid.uuid4()}>", "WARC-Date": self.time}
            info = _member(about | {"Content-Type": "application/warc-fields"}, b"format: WARC File Format 1.1\r\n")
            self.file.write(info)
            self.place = len(info)
        self.file.write(record)
        self.place += len(record)
        return {"archive": self.archive, "place": self.place - len(record), "size": len(record)}

    def close(self) -> None:
        if self.file:
            self.file.close()
            self.file = None


def _index_rows(rows: list[dict]) -> pa.RecordBatch:
    kinds = {"page_id": pa.int64(), "payload_bytes": pa.int64(), "refers_to": pa.int64(), "place": pa.int64(), "size": pa.int64()}
    arrays = [pa.array([row.get(name) for row in rows], kinds.get(name, pa.string())) for name in INDEX_NAMES]
    return pa.RecordBatch.from_arrays(arrays, names=INDEX_NAMES)


def _new_folder(df: DataFrame) -> str:
    folder = Warehouse.fresh(df.sparkSession, "warc").root
    return folder if "://" in folder or folder.startswith("file:") else f"file://{folder}"


def _now() -> str:
    return datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")


def write_pages(pages: DataFrame) -> DataFrame:
    """Write every page (page_id, url, html) as a response record; returns the index.

    The payload is the html in UTF-8; a null one is empty, a null url names the page itself.
    Rows without page_id are left out; rows that share one are records of their own.
    """
    folder, time = _new_folder(pages), _now()

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        archive = ArchiveWriter(folder, time)
        for batch in batches:
            rows = []
            for page_id, url, html in zip(*(column.to_pylist() for column in batch.columns)):
                payload = html or b""
                row = {"page_id": page_id, "url": url, "record_type": "response", "payload_bytes": len(payload)}
                row["payload_digest"] = payload_digest(payload)
                rows.append(row | archive.add(page_record(row, payload, time)))
            yield _index_rows(rows)
        archive.close()

    given = pages.where("page_id is not null").select(
        F.col("page_id").cast("long"), F.col("url").cast("string"), F.col("html").cast("string").cast("binary")
    )
    return written(given.mapInArrow(write, INDEX), "warc-index")


def resolve_revisits(index: DataFrame, least_bytes: int = 0) -> DataFrame:
    """The index with `record_type` and `refers_to` as they should be.

    Of equal payloads of `least_bytes` and more, the response with the smallest page_id (the
    first in its archive, when rows share one) stays; the others revisit it. Revisits that
    an archive already holds are joined to their original too; without one they stay as they are.
    """
    keys = ["payload_digest", "payload_bytes"]
    response = F.when(F.col("record_type") == "response", F.struct("page_id", "archive", "place"))
    equal = index.where(F.col("payload_bytes") >= least_bytes).groupBy(*keys)
    firsts = equal.agg(F.min(response).alias("first"), F.count("*").alias("met")).where("met > 1")
    joined = with_lookup(index, written(firsts, "warc-originals"), keys, "met")
    repeats = F.col("first").isNotNull() & (F.struct("page_id", "archive", "place") != F.col("first"))
    return joined.select(
        *(c for c in INDEX_NAMES if c not in ("record_type", "refers_to")),
        F.when(repeats, "revisit").otherwise(F.col("record_type")).alias("record_type"),
        F.when(repeats, F.col("first.page_id")).otherwise(F.col("refers_to")).alias("refers_to"),
    )


def rewrite_archives(resolved: DataFrame) -> DataFrame:
    """Write new archives in which repeated payloads are left out; returns their index.

    Each task reads ranges of the old archives, record by record in file order.
    """
    folder, time = _new_folder(resolved), _now()

    def rewrite(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        archive, source, opened = ArchiveWriter(folder, time), None, None
        for batch in batches:
            rows = []
            for row in batch.to_pylist():
                payload = None
                if row["record_type"] == "response":
                    if row["archive"] != opened:
                        files, path = FileSystem.from_uri(row["archive"])
                        source, opened = files.open_input_file(path), row["archive"]
                    source.seek(row["place"])
                    _, payload = parse_record(zlib.decompress(source.read(row["size"]), wbits=31))
                rows.append(row | archive.add(page_record(row, payload, time)))
            yield _index_rows(rows)
        archive.close()

    # The index is small beside the payloads that it stands for: their bytes set the number of tasks.
    tasks = 1 + (resolved.agg(F.sum("size")).first()[0] or 0) // TASK_BYTES
    part = F.floor(F.col("place") / RANGE_BYTES)
    ranges = resolved.repartition(tasks, "archive", part).sortWithinPartitions("archive", "place")
    return written(ranges.select(*INDEX_NAMES).mapInArrow(rewrite, INDEX), "warc-index")


def records(stream) -> Iterator[bytes]:
    """The records of an open archive, one after the other, unpacked."""
    left = b""
    while left or (left := stream.read(READ_BYTES)):
        unpacker, parts = zlib.decompressobj(wbits=31), []
        while not unpacker.eof:
            left = left or stream.read(READ_BYTES)
            if not left:
                raise ValueError("the archive ends within a record")
            parts.append(unpacker.decompress(left))
            left = unpacker.unused_data
        yield b"".join(parts)


def read_archives(archives: DataFrame) -> DataFrame:
    """page_id, payload_bytes, payload_digest, record_type, refers_to and url of every page record.

    `archives` names the files, each once, in its column `archive`. Payloads are compared with
    their digests; a damaged one or a file cut short fails the job.
    """
    names = ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url"]

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for archive in batch["archive"].to_pylist():
                files, path = FileSystem.from_uri(archive)
                rows = []
                with files.open_input_stream(path, compression=None) as stream:
                    for found in map(parse_record, records(stream)):
                        if found:
                            rows.append(found[0])
                        if len(rows) == 10_000:
                            yield _index_rows(rows).select(names)
                            rows = []
                yield _index_rows(rows).select(names)

    kinds = "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long, url string"
    names_only = archives.select("archive")
    return names_only.repartition(max(1, names_only.count())).mapInArrow(read, kinds)
