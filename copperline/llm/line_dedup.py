"""Removal of repeated runs of lines across a corpus, by winnowing.

A fingerprint is the hash of consecutive lines that together hold at least GRAM_BYTES
bytes. Of all fingerprints that fit into a stretch of RUN_BYTES bytes the smallest is
selected, so any two places that share a run of that length share a selected fingerprint.
From each selected fingerprint the run is also extended line by line to both sides, over
less than RUN_BYTES bytes, and every extended run has a key of its own. Each key's places
are joined with its first place (by document number, then line), and the lines of the
later places are removed. So a run is found wherever its first place is, also when parts of
it stand earlier still among other lines.

Lines are compared without regard to A-Z case; blank lines are skipped over and stay. Runs
shorter than GRAM_BYTES are never removed, runs from RUN_BYTES on always are. The first
place of a run stays, also within one document. Null and empty texts stay as they are. Rows that repeat both number and text count
as one document and share its fate. Other columns are passed through; n_chars, if there, is
set anew for shortened texts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from copperline.llm.storage import extended, written
from copperline.llm.words import slices, word_hashes

GRAM_BYTES = 60
RUN_BYTES = 120
PLACE = ["doc_id", "_text_key"]


def _line_ends(data: bytes) -> tuple[list[int], list[int]]:
    """Where each line that is not empty starts, and where the next line starts."""
    starts, ends, at = [], [], 0
    for line in data.split(b"\n"):
        if line:
            starts.append(at)
            ends.append(min(at + len(line) + 1, len(data)))
        at += len(line) + 1
    return starts, ends


def _chain(hashes: list[int], total: int = 7) -> list[int]:
    """Hashes of the first one, two, ... items: equal as far as two sequences agree."""
    out = []
    for h in hashes:
        total = (total * 0x9E3779B97F4A7C15 + h) & (2**64 - 1)
        out.append(total - 2**63)
    return out


def select_fingerprints(lines: list[int], sizes: list[int]) -> list[tuple[int, int, int]]:
    """(fingerprint, first line, line after the last) of the selected runs of one text."""
    filled = np.concatenate([[0], np.cumsum(sizes)])
    ends = np.searchsorted(filled, filled[:-1] + GRAM_BYTES)
    whole = int(np.searchsorted(ends, len(lines), side="right"))
    reach = np.searchsorted(filled, filled[:-1] + RUN_BYTES).tolist()
    ends = ends.tolist()
    grams = [_chain(lines[start : ends[start]])[-1] for start in range(whole)]
    chosen = {}
    for start in range(whole):
        stop = start + 1
        while stop < whole and ends[stop] <= reach[start]:
            stop += 1
        best = min(range(start, stop), key=grams.__getitem__)
        chosen[best] = (grams[best], best, ends[best])
    return [chosen[k] for k in sorted(chosen)]


def extended_runs(lines: list[int], sizes: list[int]) -> list[tuple[int, int, int, int]]:
    """(key, fingerprint's line, first line, line after the last) of all runs to compare.

    Lines of RUN_BYTES and more are always selected themselves, so extension ends at them.
    """
    runs = []
    for gram, start, stop in select_fingerprints(lines, sizes):
        runs.append((gram, start, start, stop))
        low, high, room = start, stop, RUN_BYTES
        while low and room > 0 and sizes[low - 1] < RUN_BYTES:
            low -= 1
            room -= sizes[low]
        room = RUN_BYTES
        while high < len(lines) and room > 0 and sizes[high] < RUN_BYTES:
            room -= sizes[high]
            high += 1
        before = _chain(lines[low:start][::-1], ~gram)
        runs += [(key, start, start - n, stop) for n, key in enumerate(before, 1)]
        after = _chain(lines[stop:high], gram)
        runs += [(key, start, start, stop + n) for n, key in enumerate(after, 1)]
    return runs


def _places(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A row for each run to compare."""
    for batch in slices(batches):
        hashes, bounds = word_hashes(batch["text"], separators=b"\n")
        texts = batch["text"].cast(pa.binary())
        rows = []
        for k, (doc_id, text_key) in enumerate(zip(*(batch[c].to_pylist() for c in PLACE))):
            lines = hashes[bounds[k] : bounds[k + 1]].tolist()
            if not lines:
                continue
            # A text's last line counts as many bytes as the same line elsewhere.
            starts, ends = _line_ends(texts[k].as_py() + b"\n")
            runs = extended_runs(lines, [b - a for a, b in zip(starts, ends)])
            rows += [(key, doc_id, text_key, *run) for key, *run in runs]
        columns = zip(*rows) if rows else [[]] * len(PLACES)
        yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names=PLACES)


PLACES = ["key", *PLACE, "at", "start", "stop"]


def repeated_runs(documents: DataFrame) -> DataFrame:
    """doc_id, _text_key (xxhash64 of the text) and the runs of lines that stand earlier elsewhere."""
    texts = documents.where("text is not null and doc_id is not null")
    texts = texts.select("doc_id", F.xxhash64("text").alias("_text_key"), "text")
    places = texts.mapInArrow(_places, ", ".join(f"{c} long" for c in PLACES))
    places = written(places, "line-places")
    first = places.groupBy("key").agg(F.min(F.struct(*PLACE, "at")).alias("first"), F.count("*").alias("n"))
    first = written(first.where("n > 1").drop("n"), "first-places")
    later = places.join(first, "key").where(F.struct(*PLACE, "at") != F.col("first"))
    return later.groupBy(*PLACE).agg(F.collect_set(F.struct("start", "stop")).alias("_runs"))


def remove_repeated_lines(documents: DataFrame) -> DataFrame:
    """Every document with its columns, less the repeated runs; adds n_removed_lines.

    A document that loses all its lines has the text "" and n_removed_lines above 0.
    """
    columns = [c for c in documents.columns if c not in ("n_removed_lines", "_text_key", "_runs")]
    keyed = documents.select(*columns, F.xxhash64("text").alias("_text_key"))
    keyed = keyed.join(repeated_runs(documents), PLACE, "left").select(*columns, "_runs")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            texts = batch["text"].to_pylist()
            removed = np.zeros(len(texts), dtype=np.int64)
            for k, runs in enumerate(batch["_runs"].to_pylist()):
                if not runs:
                    continue
                data = texts[k].encode()
                starts, ends = _line_ends(data)
                gone = sorted({n for run in runs for n in range(run["start"], run["stop"])})
                removed[k] = len(gone)
                parts, at = [], 0
                for n in gone:
                    parts.append(data[at : starts[n]])
                    at = ends[n]
                texts[k] = b"".join([*parts, data[at:]]).decode()
            rows = {c: batch[c] for c in columns} | {"text": pa.array(texts, pa.string())}
            if "n_chars" in rows:
                sizes = [n if not r else len(t) for n, r, t in zip(rows["n_chars"].to_pylist(), removed, texts)]
                rows["n_chars"] = pa.array(sizes, rows["n_chars"].type)
            rows["n_removed_lines"] = pa.array(removed)
            yield pa.RecordBatch.from_pydict(rows)

    return keyed.mapInArrow(cut, extended(documents.select(*columns), "n_removed_lines long"))
