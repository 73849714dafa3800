"""Ranked search over documents: an index of compressed posting lists, searched by bounds.

The index is cut into shards of bounded size. In a shard each term has a list of documents and
counts, in blocks that unpack alone; a block states its largest count and its shortest document,
from which follows the most that any document in it can score.

A search keeps the best documents of each query so far. Lists whose most possible scores together
stay below the last of these cannot bring in a document on their own: only the other, essential
lists are read in full. Their documents are then looked up in the remaining lists, and each is
given up as soon as its score and the bounds of its blocks cannot reach the best, before any such
block is unpacked. Every task returns its best documents, and these are merged per query.

Terms are runs of 0-9, A-Z, a-z and non-ASCII characters, A-Z lower-cased, known by 64-bit
hashes. A null text has none. All scores are whole numbers, so the result does not depend on
how the index is cut.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from copperline.llm.storage import written
from copperline.llm.words import slices, word_hashes

SEPARATORS = bytes(b for b in range(128) if not chr(b).isalnum())
BLOCK = 128
SHARD_POSTINGS = 1 << 20
SHARD_DOCUMENTS = 1 << 16
# Query terms that one search carries to every task; more are searched in turns.
QUERY_TERMS = 1 << 20

INDEX = "shard long, term long, met long, words long, heads binary, postings binary"
INDEX_NAMES = [field.split()[0] for field in INDEX.split(", ")]


def packed(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Whole numbers below 2**35 in one to five bytes each, and where each begins and the last ends."""
    sizes = np.ones(len(values), dtype=np.int64)
    for k in range(1, 5):
        sizes += values >= 1 << (7 * k)
    places = np.concatenate([[0], np.cumsum(sizes)])
    data = np.zeros(places[-1], dtype=np.uint8)
    for k in range(5):
        has = np.flatnonzero(sizes > k)
        more = (sizes[has] > k + 1).astype(np.uint8) << 7
        data[places[has] + k] = ((values[has] >> (7 * k)) & 127).astype(np.uint8) | more
    return data, places


def unpacked(data: np.ndarray) -> np.ndarray:
    starts = np.flatnonzero(np.concatenate([[True], data[:-1] < 128]))
    sizes = np.diff(np.append(starts, len(data)))
    shifts = 7 * (np.arange(len(data)) - np.repeat(starts, sizes))
    return np.add.reduceat((data & 127).astype(np.int64) << shifts, starts)


def term_counts(texts: pa.Array, terms: np.ndarray | None = None) -> tuple[np.ndarray, ...]:
    """(row, term, count) of all rows' terms, and each row's number of terms with repeats.

    With `terms`, sorted hashes, only these are listed; the numbers still count all terms.
    """
    words, bounds = word_hashes(texts, SEPARATORS)
    rows = np.repeat(np.arange(len(texts)), np.diff(bounds))
    if terms is not None and len(words):
        near = np.minimum(np.searchsorted(terms, words), max(len(terms) - 1, 0))
        known = terms[near] == words if len(terms) else np.zeros(len(words), dtype=bool)
        rows, words = rows[known], words[known]
    order = np.lexsort((words, rows))
    rows, words = rows[order], words[order]
    firsts = np.flatnonzero(np.concatenate([[True], (rows[1:] != rows[:-1]) | (words[1:] != words[:-1])])[: len(rows)])
    return rows[firsts], words[firsts], np.diff(np.append(firsts, len(rows))), np.diff(bounds)


def _lists(shard: int, parts: list[tuple[np.ndarray, ...]]) -> pa.RecordBatch:
    """One shard's rows: its documents (without a term), then a posting list for each term."""
    ids, lengths = (np.concatenate([p[k] for p in parts]) for k in (0, 1))
    base = np.cumsum([0, *(len(p[0]) for p in parts)])
    docs = np.concatenate([p[2] + at for p, at in zip(parts, base)]).astype(np.int64)
    terms, counts = (np.concatenate([p[k] for p in parts]) for k in (3, 4))
    order = np.lexsort((docs, terms))
    docs, terms, counts = docs[order], terms[order], counts[order].astype(np.int64)

    new = np.concatenate([[True], terms[1:] != terms[:-1]])[: len(terms)]
    firsts = np.flatnonzero(new)
    met = np.diff(np.append(firsts, len(terms)))
    within = np.arange(len(terms)) - np.repeat(firsts, met)
    blocks = np.flatnonzero(within % BLOCK == 0)
    gaps = np.diff(docs, prepend=0)
    gaps[blocks] = docs[blocks]
    data, places = packed(np.stack([gaps, counts], axis=1).ravel())
    begins = places[::2][np.append(firsts, len(terms))]
    if len(blocks):
        lasts = np.append(blocks[1:], len(terms)) - 1
        most, least = np.maximum.reduceat(counts, blocks), np.minimum.reduceat(lengths[docs], blocks)
        at = places[2 * blocks] - np.repeat(begins[:-1], -(-met // BLOCK))
        heads = np.stack([docs[lasts], most, least, at], axis=1).astype(np.int32)
    else:
        heads = np.zeros((0, 4), dtype=np.int32)
    head_ends = np.concatenate([[0], np.cumsum(-(-met // BLOCK))]) * heads.itemsize * 4

    def binaries(first: np.ndarray, ends: np.ndarray, rest: np.ndarray) -> pa.Array:
        data = first.tobytes() + rest.tobytes()
        offsets = np.concatenate([[0], len(first.tobytes()) + ends]).astype(np.int32)
        return pa.BinaryArray.from_buffers(pa.binary(), len(ends), [None, pa.py_buffer(offsets), pa.py_buffer(data)])

    columns = [
        pa.array(np.full(len(firsts) + 1, shard)),
        pa.array([None, *terms[firsts].view(np.int64).tolist()], pa.int64()),
        pa.array(np.concatenate([[len(ids)], met])),
        pa.array(np.concatenate([[lengths.sum()], np.zeros(len(met), dtype=np.int64)])),
        binaries(ids, head_ends, heads),
        binaries(lengths, begins, data),
    ]
    return pa.RecordBatch.from_arrays(columns, names=INDEX_NAMES)


def build_index(documents: DataFrame, terms: np.ndarray | None = None) -> DataFrame:
    """The written index of `documents` (doc_id, text), over all terms or only over `terms`.

    Rows without doc_id are left out; rows that share one are documents of their own.
    """

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, parts, size, held = TaskContext.get().partitionId() << 32, [], 0, 0
        for batch in slices(batches):
            rows, words, counts, lengths = term_counts(batch["text"], terms)
            some = np.flatnonzero(lengths)
            ids = batch["doc_id"].to_numpy()[some]
            if parts and (size + len(rows) > SHARD_POSTINGS or held + len(ids) > SHARD_DOCUMENTS):
                yield _lists(shard, parts)
                shard, parts, size, held = shard + 1, [], 0, 0
            parts.append((ids, lengths[some], np.searchsorted(some, rows), words, counts))
            size, held = size + len(rows), held + len(ids)
        if held:
            yield _lists(shard, parts)

    given = documents.where("doc_id is not null").select(F.col("doc_id").cast("long"), "text")
    return written(given.mapInArrow(index, INDEX), "search-index")


class Shard:
    """The documents of one shard and the posting lists read so far."""

    def __init__(self, documents: dict, factor: tuple[int, int]):
        self.ids = np.frombuffer(documents["heads"], dtype=np.int64)
        self.factor = factor
        self.lengths = self._scaled(np.frombuffer(documents["postings"], dtype=np.int64))
        self.lists: dict[int, tuple[np.ndarray, np.ndarray, np.ndarray]] = {}
        self.blocks: dict[tuple[int, int], tuple[np.ndarray, np.ndarray]] = {}
        self.whole: dict[int, tuple[np.ndarray, np.ndarray]] = {}

    def _scaled(self, lengths: np.ndarray) -> np.ndarray:
        """A document's length against the mean one, in hundredths, counted for three quarters."""
        documents, words = self.factor
        return 25 + (75 * lengths * documents) // words

    @staticmethod
    def _impact(counts: np.ndarray, scaled: np.ndarray) -> np.ndarray:
        return (1_000_000_000 * counts) // (1000 * counts + 8 * scaled)

    def add(self, row: dict) -> None:
        heads = np.frombuffer(row["heads"], dtype=np.int32).reshape(-1, 4).astype(np.int64)
        bounds = self._impact(heads[:, 1], self._scaled(heads[:, 2]))
        self.lists[row["term"]] = heads, bounds, np.frombuffer(row["postings"], dtype=np.uint8)

    def block(self, term: int, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Documents and impacts of one block, unpacked when first asked for."""
        if (term, k) not in self.blocks:
            heads, _, data = self.lists[term]
            stop = heads[k + 1, 3] if k + 1 < len(heads) else len(data)
            pairs = unpacked(data[heads[k, 3] : stop]).reshape(-1, 2)
            docs = np.cumsum(pairs[:, 0])
            self.blocks[term, k] = docs, self._impact(pairs[:, 1], self.lengths[docs])
        return self.blocks[term, k]

    def all_of(self, term: int) -> tuple[np.ndarray, np.ndarray]:
        if term not in self.whole:
            heads, _, data = self.lists[term]
            pairs = unpacked(data).reshape(-1, 2)
            # The first number of each block is the document itself, not a gap.
            sums, firsts = np.cumsum(pairs[:, 0]), np.arange(0, len(pairs), BLOCK)
            shift = np.repeat(sums[firsts] - pairs[firsts, 0], BLOCK)[: len(pairs)]
            docs = sums - shift
            self.whole[term] = docs, self._impact(pairs[:, 1], self.lengths[docs])
        return self.whole[term]

    def search(self, query: list[tuple[int, int]], least: int, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Documents that may be among the k best, at scores of `least` and more, and their scores."""
        lists = sorted((w * int(self.lists[t][1].max()), t, w) for t, w in query if w and t in self.lists)
        upto = np.cumsum([0, *(bound for bound, _, _ in lists)])
        scores = np.zeros(len(self.ids), dtype=np.int64)
        left = len(lists)
        while left and upto[left] >= least:
            left -= 1
            _, term, weight = lists[left]
            docs, impacts = self.all_of(term)
            scores[docs] += weight * impacts
            if len(docs) >= k:
                least = max(least, int(np.partition(scores[docs], -k)[-k]))
        found = np.flatnonzero(scores)
        found = found[scores[found] + upto[left] >= least]
        while left and len(found):
            left -= 1
            _, term, weight = lists[left]
            heads, bounds, _ = self.lists[term]
            at = np.searchsorted(heads[:, 0], found)
            most = np.append(weight * bounds, 0)[at]
            near = scores[found] + most + upto[left] >= least
            found, at = found[near], at[near]
            for block in np.unique(at[at < len(heads)]):
                docs, impacts = self.block(term, int(block))
                inside = found[at == block]
                place = np.minimum(np.searchsorted(docs, inside), len(docs) - 1)
                same = docs[place] == inside
                scores[inside[same]] += weight * impacts[place[same]]
            found = found[scores[found] + upto[left] >= least]
        return self.ids[found], scores[found]


def _best(ids: np.ndarray, scores: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    order = np.lexsort((ids, -scores))[:k]
    return ids[order], scores[order]


def _search(index: DataFrame, queries: list[tuple], factor: tuple[int, int], k: int) -> DataFrame:
    """(query, doc_id, score): each task's k best documents of every query."""

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        nothing = np.zeros(0, dtype=np.int64)
        best = [(nothing, nothing)] * len(queries)

        def finish(shard: Shard | None) -> None:
            for n, query in enumerate(queries if shard else []):
                ids, scores = best[n]
                least = int(scores[-1]) if len(scores) == k else 1
                found = shard.search(query, least, k)
                if len(found[0]):
                    best[n] = _best(*(np.concatenate(x) for x in zip(best[n], found)), k)

        shard = None
        for batch in batches:
            for row in batch.to_pylist():
                if row["term"] is None:
                    finish(shard)
                    shard = Shard(row, factor)
                else:
                    shard.add(row)
        finish(shard)
        sizes = [len(ids) for ids, _ in best]
        columns = [np.repeat(np.arange(len(best)), sizes), *(np.concatenate([nothing, *x]) for x in zip(*best))]
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["query", "doc_id", "score"])

    # In each shard the row of its documents comes first: its term is null.
    shards = index.repartition("shard").sortWithinPartitions("shard", "term")
    return shards.select("term", "heads", "postings").mapInArrow(search, "query long, doc_id long, score long")


def query_terms(items: DataFrame) -> DataFrame:
    """item_id, term and how often the item's text has it; rows that share an item_id are one item."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            rows, words, counts, _ = term_counts(batch["text"])
            columns = [batch["item_id"].take(pa.array(rows)), pa.array(words.view(np.int64)), pa.array(counts)]
            yield pa.RecordBatch.from_arrays(columns, names=["item_id", "term", "repeats"])

    given = items.select(F.col("item_id").cast("long"), "text")
    counts = given.mapInArrow(counted, "item_id long, term long, repeats long")
    return counts.groupBy("item_id", "term").agg(F.sum("repeats").alias("repeats"))


def search(documents: DataFrame, items: DataFrame, k: int = 10) -> DataFrame:
    """The k best documents of every item (item_id, text): item_id, rank, doc_id and score.

    A term weighs more the fewer documents hold it; its count in a document levels off, sooner
    in short ones. Equal scores rank by doc_id; documents without any score are left out.
    Lists are built for the items' terms alone.
    """
    asked = written(query_terms(items), "query-terms")
    turns = max(1, math.ceil(asked.count() / QUERY_TERMS))
    found = None
    for turn in range(turns):
        part = asked.where(F.pmod(F.xxhash64("item_id"), F.lit(turns)) == turn)
        table = part.toArrow()
        terms = np.unique(table["term"].to_numpy()).view(np.uint64)
        index = build_index(documents, np.sort(terms))
        total = index.where("term is null").agg(F.sum("met"), F.sum("words")).first()
        met = index.where("term is not null").groupBy("term").agg(F.sum("met").alias("met")).toArrow()
        known = dict(zip(met["term"].to_pylist(), met["met"].to_pylist()))
        queries: dict[int | None, list[tuple[int, int]]] = {}
        for item, term, repeats in zip(*(table[c].to_pylist() for c in ("item_id", "term", "repeats"))):
            if term in known:
                weight = math.floor(1000 * math.log((2 * total[0] + 2) / (2 * known[term] + 1)))
                queries.setdefault(item, []).append((term, weight * repeats))
        ids = documents.sparkSession.createDataFrame(list(enumerate(queries)), "query long, item_id long")
        rows = _search(index, list(queries.values()), (total[0] or 0, total[1] or 1), k).join(F.broadcast(ids), "query")
        found = rows if found is None else found.unionByName(rows)
    order = Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id")
    ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("item_id", "rank", "doc_id", "score")
