"""Whole batches of texts as numpy arrays: word boundaries and 64-bit word hashes.

Texts are handled as UTF-8 bytes, one slice of an Arrow batch at a time, so that memory
depends on the slice (or on the longest single text), never on the partition.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 20
HASH_BYTES = 1 << 18
WHITE_SPACE = bytes([0x20, *range(0x09, 0x0E)])

_RNG = np.random.default_rng(20)
_BYTE_CODES = _RNG.integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A") : ord("Z") + 1] += 32
_BASE = 0x9E3779B97F4A7C13
_BASE_INVERSE = pow(_BASE, -1, 2**64)
_powers: dict[int, np.ndarray] = {}


def _powers_of(base: int, n: int) -> np.ndarray:
    """base**0 .. base**(n-1) modulo 2**64."""
    known = _powers.get(base)
    if known is None or len(known) < n:
        factors = np.full(max(HASH_BYTES + 1, 1 << (n - 1).bit_length()), base, dtype=np.uint64)
        factors[0] = 1
        known = np.multiply.accumulate(factors)
        if n <= SLICE_BYTES + 1:
            _powers[base] = known
    return known[:n]


def _running_sums(data: np.ndarray) -> np.ndarray:
    """Sums of the codes of the first 0, 1, .. bytes, each times the base's power of its place."""
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(_BYTE_CODES[data] * _powers_of(_BASE, len(data)), out=sums[1:])
    return sums


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (splitmix64's last steps)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def slices(
    batches: Iterator[pa.RecordBatch], column: str = "text", limit: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Cut batches so that each holds at most `limit` bytes of `column`, or a single row.

    Python workers live on from one step to the next, so at the end they give unused memory back.
    """
    for batch in batches:
        if not batch.num_rows:
            continue
        sizes = np.asarray(pc.fill_null(pc.binary_length(batch[column]), 0), dtype=np.int64)
        ends = np.cumsum(sizes)
        start = 0
        while start < batch.num_rows:
            most = (ends[start - 1] if start else 0) + limit
            stop = max(start + 1, int(np.searchsorted(ends, most, side="right")))
            yield batch.slice(start, stop - start)
            start = stop
    pa.default_memory_pool().release_unused()


def utf8_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a string column, and where each row's text starts and the last one ends."""
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    if data is None or bounds[-1] == bounds[0]:
        return np.zeros(0, dtype=np.uint8), bounds - bounds[0]
    return np.frombuffer(data, dtype=np.uint8)[bounds[0] : bounds[-1]], bounds - bounds[0]


def word_hashes(texts: pa.Array, separators: bytes = WHITE_SPACE) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words (A-Z lower-cased), and where each row's words start and the last end."""
    data, bounds = utf8_bytes(texts)
    if not len(data):
        return np.zeros(0, dtype=np.uint64), np.zeros(len(bounds), dtype=np.int64)
    is_separator = np.zeros(256, dtype=bool)
    is_separator[list(separators)] = True
    inside = np.empty(len(data) + 1, dtype=bool)
    inside[:-1] = ~is_separator[data]
    inside[-1] = False
    begins = inside[:-1].copy()
    begins[1:] &= ~inside[:-2]
    # A text's first byte starts a word even when the text before it ends inside one.
    firsts = bounds[:-1][bounds[:-1] < bounds[1:]]
    begins[firsts] = inside[firsts]
    starts = np.flatnonzero(begins)
    last = inside[:-1] & ~inside[1:]
    last[firsts[1:] - 1] = inside[firsts[1:] - 1]
    ends = np.flatnonzero(last) + 1
    return mix(_spans_hashed(data, starts, ends)), np.searchsorted(starts, bounds)


def _spans_hashed(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Sums of each span's lower-cased bytes, over HASH_BYTES at a time: memory stays bounded."""
    hashes = np.zeros(len(starts), dtype=np.uint64)
    first = 0
    while first < len(starts):
        begin = int(starts[first])
        stop = int(np.searchsorted(ends, begin + HASH_BYTES, side="right"))
        if stop <= first:
            # One span longer than that: add up its parts.
            for at in range(begin, int(ends[first]), HASH_BYTES):
                part = _running_sums(_LOWER[data[at : min(at + HASH_BYTES, int(ends[first]))]])[-1]
                hashes[first] += part * np.uint64(pow(_BASE, at - begin, 2**64))
            first += 1
            continue
        sums = _running_sums(_LOWER[data[begin : int(ends[stop - 1])]])
        a, b = starts[first:stop] - begin, ends[first:stop] - begin
        hashes[first:stop] = (sums[b] - sums[a]) * _powers_of(_BASE_INVERSE, HASH_BYTES + 1)[a]
        first = stop
    return hashes


def shingle_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """Hashes of `size` consecutive words; one for the whole sequence when it is shorter."""
    if not len(words):
        return words
    size = min(size, len(words))
    count = len(words) - size + 1
    total = np.full(count, size, dtype=np.uint64)
    for k in range(size):
        total = mix(total + words[k : k + count]) * np.uint64(_BASE)
    return mix(total)


def string_hashes(data: np.ndarray, starts: np.ndarray, length: int) -> np.ndarray:
    """Hashes of the `length` bytes from each start."""
    sums = _running_sums(data)
    return mix((sums[starts + length] - sums[starts]) * _powers_of(_BASE_INVERSE, len(data) + 1)[starts])
