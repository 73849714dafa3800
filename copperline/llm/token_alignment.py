"""How the tokens of two tokenizers line up on the same texts.

Both tokenizers encode a space and the text. Places where a token of each ends cut the two
sequences into groups; the two tokens that end there are linked. How often each pair of ids is
linked in the whole corpus tells which tokens correspond.

Two tokens can only end together if the bytes of one end with the other's. So the vocabularies
alone give every pair that can occur, fewer than twice the bytes of all their entries, whatever
the corpus. These pairs get consecutive numbers by a perfect hash; each task counts links in a
dense vector, and the vectors are summed as a tree. A second pass aligns the texts again and
looks the counts up.

Texts are cut before spaces that follow other characters: neither tokenizer has a token across
such a place. Each distinct cut is aligned once a batch. A text that is null, empty, or not equal
to the joined bytes of its tokens has no tokens.
"""

from __future__ import annotations

import hashlib
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from copperline.llm import pieces, vectors
from copperline.llm.perfect_hash import PerfectHash
from copperline.llm.words import slices, utf8_bytes

BATCH_BYTES = 4 << 20
# Cuts encoded as one text: fewer calls and results, at the same tokens.
RUN = 64


def byte_level_bytes() -> dict[str, int]:
    """The character that stands for each byte in a byte-level vocabulary.

    Printable Latin-1 characters stand for themselves, the other bytes in order for 256 and on.
    """
    own = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    rest = [b for b in range(256) if b not in own]
    return {chr(b): b for b in own} | {chr(256 + k): b for k, b in enumerate(rest)}


def _space_ends() -> np.ndarray:
    """For each two bytes, whether a white-space character ends with them."""
    found = np.zeros((256, 256), dtype=bool)
    for data in (chr(c).encode() for c in range(0x3001) if chr(c).isspace()):
        if len(data) == 1:
            found[:, data[0]] = True
        else:
            found[data[-2], data[-1]] = True
    return found


def possible_pairs(first: list[bytes], second: list[bytes]) -> np.ndarray:
    """Sorted keys (first id above second id) of all tokens of which one ends with the other."""

    def ends(tokens: list[bytes], others: list[bytes]) -> Iterator[tuple[int, int]]:
        known = defaultdict(list)
        for number, token in enumerate(others):
            known[token].append(number)
        for number, token in enumerate(tokens):
            for k in range(len(token)):
                yield from ((number, other) for other in known.get(token[k:], ()))

    found = chain(ends(first, second), ((a, b) for b, a in ends(second, first)))
    return np.unique(np.fromiter((a << 32 | b for a, b in found), dtype=np.uint64))


class Aligner:
    """Two tokenizers, loaded once by each Python process."""

    def __init__(self, first_path: str, second_path: str):
        self.first = Tokenizer.from_file(first_path)
        self.first.encode_special_tokens = True
        self.model = pieces.load(second_path)
        byte_of = byte_level_bytes()
        entries = sorted((number, entry) for entry, number in self.first.get_vocab(with_added_tokens=True).items())
        # An entry with a character that stands for no byte is never a token of a plain text.
        self.first_bytes = [bytes(byte_of[c] for c in e) if all(c in byte_of for c in e) else b"" for _, e in entries]
        self.second_bytes = self.model.surfaces.to_pylist()
        self.first_surfaces = pa.array(self.first_bytes, pa.large_binary())
        self.apart = ~_space_ends()
        if self.model.joined is None:
            self.apart[:] = False
        else:
            self.apart &= ~self.model.joined.reshape(256, 256)[:, 0x20]

    def cuts(self, texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
        """All cuts of a space and each text, and where each text's cuts start and the last one's end."""
        texts = pc.fill_null(texts.cast(pa.large_string()), "")
        space, nothing = (pa.scalar(x, pa.large_string()) for x in (" ", ""))
        some = pc.greater(pc.binary_length(texts), 0)
        data, bounds = utf8_bytes(pc.if_else(some, pc.binary_join_element_wise(space, texts, nothing), texts))
        opens = data == 0x20
        opens[2:] &= self.apart[data[:-2], data[1:-1]]
        opens[1:2] = False
        # What stands before a text's first two bytes belongs to another text.
        firsts = bounds[:-1][bounds[:-1] < bounds[1:]]
        opens[firsts + 1] = False
        opens[firsts] = True
        starts = np.flatnonzero(opens)
        ends = pa.py_buffer(np.append(starts, len(data)))
        cuts = pa.LargeStringArray.from_buffers(len(starts), ends, pa.py_buffer(data)).dictionary_encode()
        return cuts, np.searchsorted(starts, bounds)

    def align(self, texts: pa.Array, hashed: PerfectHash, with_groups: bool = True) -> "Aligned":
        """Both tokenizers' tokens of every distinct cut of `texts`."""
        cuts, bounds = self.cuts(texts)
        data, starts = utf8_bytes(cuts.dictionary)
        joints = self._joints(cuts.dictionary, data, starts)
        sides = self._encoded(data, starts, joints)
        if any(side[3][joints[:-1]][np.diff(joints) > 1].any() for side in sides):
            # Something is lost in a run of cuts: find out in which.
            sides = self._encoded(data, starts, np.arange(len(starts)))
        lossy = sides[0][3] | sides[1][3]
        (a, met_a, at_a, _), (b, met_b, at_b, _) = sides
        near = np.minimum(np.searchsorted(at_b, at_a), max(len(at_b) - 1, 0))
        last_a = np.flatnonzero(at_b[near] == at_a) if len(at_b) else near
        last_b = near[last_a]
        row = at_a[last_a] >> 32
        kept = ~lossy[row]
        links = hashed.numbers((a[last_a[kept]] << 32 | b[last_b[kept]]).astype(np.uint64))
        n_links = np.bincount(row[kept], minlength=len(lossy))
        groups = _groups_as_text(a, b, last_a, last_b, met_a + met_b) if with_groups else None
        return Aligned(cuts.indices, bounds, lossy, met_a, met_b, n_links, links, groups)

    def _joints(self, cuts: pa.Array, data: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Where to part the distinct cuts into runs that can be encoded as one text each.

        A cut that ends in white space would grow together with the next one; the marker for
        spaces never survives encoding, so a cut that holds it stays alone.
        """
        alone = np.asarray(pc.match_substring(cuts, pieces.MARKER)) if len(cuts) else np.zeros(0, dtype=bool)
        ends = starts[1:]
        free = self.apart[data[ends - 2], data[ends - 1]] if len(cuts) else alone
        free = free & (np.diff(starts) > 1) & ~alone
        parts = np.arange(len(cuts) + 1) % RUN == 0
        parts[1:] |= ~free
        parts[:-1] |= alone
        parts[-1] = True
        return np.flatnonzero(parts)

    def _encoded(self, data: np.ndarray, starts: np.ndarray, joints: np.ndarray) -> list[tuple[np.ndarray, ...]]:
        """For each tokenizer: all ids, each cut's number of them, where each ends (cut, byte), lossy cuts.

        A run of several cuts that loses anything is marked at its first cut.
        """
        offsets = np.ascontiguousarray(starts[joints])
        runs = pa.LargeStringArray.from_buffers(len(joints) - 1, pa.py_buffer(offsets), pa.py_buffer(data)).to_pylist()
        sides = []
        for tokenizer, surfaces in ((self.first, self.first_surfaces), (self.model.tokenizer, self.model.surfaces)):
            found = [e.ids for e in tokenizer.encode_batch_fast(runs, add_special_tokens=False)]
            met = np.fromiter(map(len, found), dtype=np.int64, count=len(found))
            ids = np.fromiter(chain.from_iterable(found), dtype=np.int64, count=met.sum())
            joined = surfaces.take(pa.array(ids))
            ends = np.frombuffer(joined.buffers()[1], dtype=np.int64)[: len(ids) + 1] if len(ids) else np.zeros(1, np.int64)
            ends_of_runs = ends[np.concatenate([[0], np.cumsum(met)])]
            lossy = np.zeros(len(starts) - 1, dtype=bool)
            joined = np.frombuffer(joined.buffers()[2] or b"", dtype=np.uint8)
            lossy[joints[:-1]] = _differ(joined, ends_of_runs, data, offsets)
            run = np.repeat(np.arange(len(met)), met)
            place = ends[1:] - ends_of_runs[run] + offsets[run]
            cut = np.where(lossy[joints[run]], joints[run], np.searchsorted(starts, place) - 1)
            sides.append((ids, np.bincount(cut, minlength=len(lossy)), (cut << 32) + place - starts[cut], lossy))
        return sides


def _differ(data: np.ndarray, bounds: np.ndarray, other: np.ndarray, other_bounds: np.ndarray) -> np.ndarray:
    """Which rows of two columns of bytes differ."""
    sizes = np.diff(bounds)
    same = sizes == np.diff(other_bounds)
    if not same.all():
        data, other = data[np.repeat(same, sizes)], other[np.repeat(same, np.diff(other_bounds))]
    wrong = np.concatenate([[0], np.cumsum(data != other)])
    ends = np.concatenate([[0], np.cumsum(np.where(same, sizes, 0))])
    return ~same | (wrong[ends[1:]] > wrong[ends[:-1]])


def _groups_as_text(a: np.ndarray, b: np.ndarray, last_a: np.ndarray, last_b: np.ndarray, met: np.ndarray) -> pa.Array:
    """For each cut, with `met` tokens in all, its groups as in `1,2|3;4|5,6;`."""
    upto_a, upto_b = (np.concatenate([[0], last + 1, [len(ids)]]) for last, ids in ((last_a, a), (last_b, b)))
    group_a, group_b = (np.searchsorted(last, np.arange(len(ids))) for last, ids in ((last_a, a), (last_b, b)))
    # A group's tokens of the first side come before those of the second.
    place_a, place_b = np.arange(len(a)) + upto_b[group_a], np.arange(len(b)) + upto_a[group_b + 1]
    ids, marks = np.zeros(len(a) + len(b), dtype=np.int32), np.full(len(a) + len(b), ord(","), dtype=np.uint8)
    ids[place_a], ids[place_b] = a, b
    marks[place_a[last_a]], marks[place_b[last_b]] = ord("|"), ord(";")
    digits = np.ones(len(ids), dtype=np.int64)
    for k in range(1, len(str(ids.max(initial=0)))):
        digits += ids >= 10**k
    ends = np.cumsum(digits + 1)
    text = np.zeros(ends[-1] if len(ends) else 0, dtype=np.uint8)
    text[ends - 1] = marks
    for k in range(int(digits.max(initial=0))):
        has = np.flatnonzero(digits > k)
        text[ends[has] - 2 - k] = ord("0") + ids[has] // 10**k % 10
    offsets = np.concatenate([[0], ends])[np.concatenate([[0], np.cumsum(met)])]
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(text)]
    return pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(met), buffers)


@dataclass
class Aligned:
    """A batch of texts as places in a list of distinct cuts, and what is known of each cut."""

    places: pa.Array
    bounds: np.ndarray
    lossy: np.ndarray
    n_first: np.ndarray
    n_second: np.ndarray
    n_links: np.ndarray
    links: np.ndarray
    groups: pa.Array | None

    def per_text(self, values: np.ndarray) -> np.ndarray:
        """Sums over each text's cuts of the values of their distinct forms."""
        return np.diff(np.concatenate([[0], np.cumsum(values[self.places.to_numpy()])])[self.bounds])

    def lossless(self) -> np.ndarray:
        return self.per_text(self.lossy.astype(np.int64)) == 0


@lru_cache(maxsize=1)
def aligner(first_path: str, second_path: str) -> Aligner:
    return Aligner(first_path, second_path)


def count_links(documents: DataFrame, paths: tuple[str, str], hashed: PerfectHash) -> np.ndarray:
    """How often the corpus links each possible pair, by the pair's number."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tools, counts = aligner(*paths), np.zeros(len(hashed.keys), dtype=np.int64)
        for batch in slices(batches, limit=BATCH_BYTES):
            found = tools.align(batch["text"], hashed, with_groups=False)
            used = found.places.to_numpy()[np.repeat(found.lossless(), np.diff(found.bounds))]
            met = np.bincount(used, minlength=len(found.n_links))
            np.add.at(counts, found.links, np.repeat(met, found.n_links))
        yield vectors.parts_of(counts)

    return vectors.tree_sum(documents.select("text").mapInArrow(count, vectors.PARTS), len(hashed.keys))


def align_documents(documents: DataFrame, first_path: str, second_path: str) -> DataFrame:
    """doc_id, n_a, n_b, n_groups, n_links, n_best, count_sum and groups of every text.

    `first_path` is a byte-level tokenizer of the tokenizers library, `second_path` a
    SentencePiece model. n_best counts the links whose pair is the most frequent of its second
    token (ties included), count_sum adds up the frequencies of all links. `groups` is UTF-8 text:
    both sides' ids, as in `1,2|3;4|5,6`, empty without tokens.
    """
    paths, tools = (first_path, second_path), aligner(first_path, second_path)
    hashed = PerfectHash(possible_pairs(tools.first_bytes, tools.second_bytes))
    counts = count_links(documents, paths, hashed)
    second = (hashed.keys & np.uint64(0xFFFFFFFF)).astype(np.int64)
    most = np.zeros(len(tools.second_bytes), dtype=np.int64)
    np.maximum.at(most, second, counts)
    best = counts == most[second]
    names = ["doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups"]

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tools = aligner(*paths)
        for batch in slices(batches, limit=BATCH_BYTES):
            found = tools.align(batch["text"], hashed)
            ends = np.concatenate([[0], np.cumsum(found.n_links)])
            sums = [np.diff(np.concatenate([[0], np.cumsum(v[found.links])])[ends]) for v in (best.astype(np.int64), counts)]
            values = [found.n_first, found.n_second, found.n_links, found.n_links, *sums]
            lossless = found.lossless()
            totals = [pa.array(np.where(lossless, found.per_text(v), 0)) for v in values]
            groups = found.groups.take(found.places)
            data = groups.buffers()[2] or pa.py_buffer(b"")
            at = np.frombuffer(groups.buffers()[1], dtype=np.int64)[found.bounds] if len(groups) else found.bounds
            texts = [data[a : b - 1].to_pybytes() if good and a < b else b""
                     for a, b, good in zip(at[:-1].tolist(), at[1:].tolist(), lossless)]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], *totals, pa.array(texts, pa.binary())], names=names)

    kinds = "doc_id long, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups binary"
    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(align, kinds)
