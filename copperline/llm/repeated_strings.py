"""Removal of every byte that lies in a long string found twice in the corpus.

Suffixes are sorted at few places only. Every string of `length` bytes chooses one place
within itself, that of the smallest hash among its shorter strings of half the length. Equal
strings choose alike, so their places hold the same shorter string: its name. Most
neighbouring strings choose the same place, which leaves about four places for each `length`
bytes. Sorted by name, a place that differs from both neighbours rules out all strings that
chose it. Only around the others is text sent on: it is sorted by name again, and the strings
that chose places of one name are compared in full, by 64-bit fingerprints.

Texts are compared as UTF-8 bytes. Equal texts repeat each other in full, and one of them is
compared with the rest. Matches never cross texts, and may overlap themselves. Null texts are
empty; texts shorter than `length` stay whole.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from copperline.llm.storage import written
from copperline.llm.words import HASH_BYTES, slices, string_hashes, utf8_bytes
from copperline.operators.joins import broadcast_if_bounded

# Text keys up to this many, 8 MB, are broadcast, so that the texts need no shuffle.
MET_KEYS = 1_000_000
PLACE_BITS = np.uint64((1 << 32) - 1)
RANGES = "text_key long, at int, n int"


def _runs(values: np.ndarray, apart: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where runs of consecutive `values` with equal `apart` begin, and their lengths."""
    new = np.ones(len(values), dtype=bool)
    new[1:] = (np.diff(values) != 1) | (apart[1:] != apart[:-1])
    first = np.flatnonzero(new)
    return first, np.diff(first, append=len(values))


def _chosen(data: np.ndarray, starts: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Runs of `starts` whose strings choose the same place: first start, number, name of the place."""
    short = max(1, length // 2)
    window = length - short + 1
    names = string_hashes(data, np.arange(len(data) - short + 1), short)
    # The place in the lower half makes equal hashes fall to the first of them.
    ranked = np.full(-(-len(names) // window) * window, ~np.uint64(0))
    ranked[: len(names)] = (names & ~PLACE_BITS) | np.arange(len(names), dtype=np.uint64)
    blocks = ranked.reshape(-1, window)
    before = np.minimum.accumulate(blocks, axis=1).ravel()
    after = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    place = (np.minimum(after[starts], before[starts + window - 1]) & PLACE_BITS).astype(np.int64)
    first, n = _runs(starts, place)
    return starts[first], n, names[place[first]]


def _places(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    """text_key, at, n, name: which runs of starts chose a place of that name."""
    for batch in slices(batches, limit=HASH_BYTES):
        data, bounds = utf8_bytes(batch["text"])
        keys = batch["text_key"].to_numpy()
        fits = np.maximum(np.diff(bounds) - length + 1, 0)
        starts = np.arange(fits.sum()) + np.repeat(bounds[:-1] - (np.cumsum(fits) - fits), fits)
        # Only a single long text has more than one part.
        for begin in range(0, len(data), HASH_BYTES):
            own = starts[slice(*np.searchsorted(starts, [begin, begin + HASH_BYTES]))]
            if not len(own):
                continue
            at, n, names = _chosen(data[begin : begin + HASH_BYTES + length - 1], own - begin, length)
            at += begin
            text = np.searchsorted(bounds, at, side="right") - 1
            columns = [keys[text], (at - bounds[text]).astype(np.int32), n.astype(np.int32), names.view(np.int64)]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["text_key", "at", "n", "name"])


def _with_equal_neighbour(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Of rows sorted by name, those whose name is also that of the row before or after."""
    held, found = None, False
    for batch in batches:
        if not batch.num_rows:
            continue
        if held is not None:
            batch = pa.concat_batches([held, batch])
        names = batch["name"].to_numpy()
        same = names[1:] == names[:-1]
        keep = np.append(found, same)
        keep[:-1] |= same
        held, found = batch.slice(batch.num_rows - 1), keep[-1]
        yield batch.slice(0, batch.num_rows - 1).filter(pa.array(keep[:-1]))
    if held is not None and found:
        yield held


def _starts_of(at: np.ndarray, n: np.ndarray) -> np.ndarray:
    """at, at + 1, .. (n of them) for every pair."""
    return np.arange(n.sum()) + np.repeat(at - (np.cumsum(n) - n), n)


def _twice(hashes: np.ndarray) -> np.ndarray:
    """Which hashes occur more than once."""
    _, which, counts = np.unique(hashes, return_inverse=True, return_counts=True)
    return counts[which] > 1


def _surroundings(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    """name, text_key, at, n and the bytes that the n strings from `at` on cover.

    Strings that a text itself repeats, as in long rows of one character, are sent once; all
    their places are known, and are sent as rows without bytes.
    """
    for batch in slices(batches):
        out = []
        for key, text, places in zip(*(batch[c].to_pylist() for c in ("text_key", "text", "places"))):
            text = text.encode()
            names, at, n = (np.array([p[c] for p in places], dtype=np.int64) for c in ("name", "at", "n"))
            starts = _starts_of(at, n)
            hashes = string_hashes(np.frombuffer(text, dtype=np.uint8), starts, length)
            _, firsts = np.unique(hashes, return_index=True)
            if len(firsts) < len(hashes):
                known = np.unique(starts[_twice(hashes)])
                first, many = _runs(known, np.zeros(len(known)))
                # These meet no others: their names only spread them evenly.
                out += [(key ^ a, key, a, m, b"") for a, m in zip(known[first].tolist(), many.tolist())]
                fresh = np.unique(np.repeat(np.arange(len(n)), n)[firsts])
                names, at, n = names[fresh], at[fresh], n[fresh]
            rows = zip(names.tolist(), at.tolist(), n.tolist())
            out += [(name, key, a, m, text[a : a + m + length - 1]) for name, a, m in rows]
        kinds = [pa.int64(), pa.int64(), pa.int32(), pa.int32(), pa.binary()]
        arrays = [pa.array(c, k) for c, k in zip(zip(*out), kinds)]
        yield pa.RecordBatch.from_arrays(arrays, names=["name", "text_key", "at", "n", "bytes"])


def _compared(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    """Runs of starts whose strings occur twice, from surroundings sorted by name."""

    def hashed(batch: pa.RecordBatch) -> tuple[np.ndarray, ...]:
        keys, at, n = (batch[c].to_numpy() for c in ("text_key", "at", "n"))
        pieces = batch["bytes"].to_pylist()
        sizes = np.array([len(p) for p in pieces], dtype=np.int64)
        data = np.frombuffer(b"".join(pieces), dtype=np.uint8)
        hashes = string_hashes(data, _starts_of(np.cumsum(sizes) - sizes, n), length)
        return np.repeat(keys, n), _starts_of(at, n), hashes

    def repeated(parts: list[tuple[np.ndarray, ...]]) -> pa.RecordBatch:
        keys, starts, hashes = (np.concatenate(c) for c in zip(*parts))
        found = _twice(hashes)
        keys, starts = keys[found], starts[found]
        first, n = _runs(starts, keys)
        columns = [keys[first], starts[first].astype(np.int32), n.astype(np.int32)]
        return pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["text_key", "at", "n"])

    held, last = [], None
    for batch in slices(batches, "bytes"):
        # Rows without bytes are known to occur twice. They stay runs: start by start, the runs
        # of a few long texts would outgrow a worker's memory.
        sent = pc.greater(pc.binary_length(batch["bytes"]), 0)
        known = batch.filter(pc.invert(sent)).select(["text_key", "at", "n"])
        if known.num_rows:
            yield known
        batch = batch.filter(sent)
        if not batch.num_rows:
            continue
        names = batch["name"].to_numpy()
        if held and names[-1] == last:
            held.append(hashed(batch))
            continue
        # The last name may go on in the next batch.
        split = int(np.argmax(names == names[-1]))
        if split:
            held.append(hashed(batch.slice(0, split)))
        if held:
            yield repeated(held)
        held, last = [hashed(batch.slice(split))], names[-1]
    if held:
        yield repeated(held)


def _covered(size: int, places: list[dict], length: int) -> np.ndarray:
    """Which of `size` bytes lie in a string of `length` bytes from one of the places."""
    at, n = (np.array([p[c] for p in places], dtype=np.int64) for c in ("at", "n"))
    change = np.zeros(size + 1, dtype=np.int32)
    np.add.at(change, at, 1)
    np.add.at(change, at + n - 1 + length, -1)
    return np.cumsum(change[:-1]) > 0


def _cut(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches):
        out = []
        for doc_id, text, places in zip(*(batch[c].to_pylist() for c in ("doc_id", "text", "places"))):
            data = np.frombuffer(text.encode(), dtype=np.uint8)
            gone = _covered(len(data), places or [], length)
            spans = int(gone[:1].sum()) + int((gone[1:] & ~gone[:-1]).sum())
            out.append((doc_id, data[~gone].tobytes(), len(data), int(gone.sum()), spans))
        kinds = [pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64()]
        arrays = [pa.array(c, k) for c, k in zip(zip(*out), kinds)]
        yield pa.RecordBatch.from_arrays(arrays, names=["doc_id", "text", "n_bytes", "n_removed", "n_spans"])


def remove_repeated_strings(documents: DataFrame, length: int = 200) -> DataFrame:
    """doc_id, text (less its repeated bytes, as binary), n_bytes, n_removed and n_spans."""
    if length < 1:
        raise ValueError("length must be at least 1")
    docs = documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    docs = docs.withColumn("text_key", F.xxhash64("text"))
    long = docs.where(F.octet_length("text") >= length)
    copied = long.groupBy("text_key").agg(
        F.count("*").alias("copies"), F.min("doc_id").alias("first_id"), F.max(F.octet_length("text")).alias("size")
    )
    copied = written(copied.where("copies > 1"), "copied-texts")
    firsts = broadcast_if_bounded(copied.select("text_key", "copies", "first_id"), MET_KEYS)
    texts = long.join(firsts, "text_key", "left").where("copies is null or doc_id <=> first_id")
    texts = texts.select("text_key", "text")

    places = texts.mapInArrow(lambda b: _places(b, length), f"{RANGES}, name long")
    places = places.repartition("name").sortWithinPartitions("name")
    places = written(places.mapInArrow(_with_equal_neighbour, places.schema), "shared-places")
    met = broadcast_if_bounded(places.select("text_key").distinct(), MET_KEYS)
    places = places.groupBy("text_key").agg(F.collect_list(F.struct("name", "at", "n")).alias("places"))
    around = texts.join(met, "text_key", "left_semi").join(places, "text_key").mapInArrow(
        lambda b: _surroundings(b, length), f"name long, {RANGES}, bytes binary"
    )
    around = around.repartition("name").sortWithinPartitions("name")
    found = around.mapInArrow(lambda b: _compared(b, length), RANGES)

    # Every string of a copied text occurs twice.
    whole = copied.select("text_key", F.lit(0).alias("at"), (F.col("size") - length + 1).alias("n"))
    found = found.union(whole).groupBy("text_key").agg(F.collect_list(F.struct("at", "n")).alias("places"))
    rows = docs.join(found, "text_key", "left").select("doc_id", "text", "places")
    return rows.mapInArrow(lambda b: _cut(b, length), "doc_id long, text binary, n_bytes long, n_removed long, n_spans long")
