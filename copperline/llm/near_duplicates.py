"""Groups of near-duplicate documents: an exact Jaccard join on word shingles.

Two sets of n and m shingles that reach the threshold must share a token among the first
few of each, whatever order all tokens are put in. Three global orders are used at once.
All put rare tokens first (by a table of hashed counts over the whole corpus) and break
ties by different hashes. A join on the first order's leading tokens proposes pairs; the
other two orders' leading tokens, the set sizes and a lower bound of the difference of the
two sets (from parity bits, first few, then more) must all agree before a pair is verified on
the full sets.

Equal sets are joined once as one class. Links only matter for the groups they make, so each
document is first proposed with its closest earlier one alone. Once these links have made
groups, only pairs across two groups are proposed: a large group of copies yields about one
pair for each copy, not all pairs. Documents that share a token are dealt in blocks of bounded
size, so no task meets an unbounded group. Nothing is dropped or sampled.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from copperline.llm import vectors
from copperline.llm.storage import written
from copperline.llm.words import mix, shingle_hashes, slices, word_hashes
from copperline.operators.components import components
from copperline.operators.joins import broadcast_if_bounded

# One counter for so many characters of the corpus, within these bounds (as powers of two).
COUNTER_CHARACTERS = 1 << 10
COUNTER_BITS = 17, 22
BLOCK = 2_000
FINE = 8_192
MET_IDS = 1_000_000
ORDERS = (11, 12, 13)


def shingle_sets(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[tuple[list[int], list[np.ndarray]]]:
    """Document numbers and their sorted sets of shingle hashes, slice by slice."""
    for batch in slices(batches):
        words, bounds = word_hashes(batch["text"])
        cuts = zip(bounds[:-1], bounds[1:])
        yield batch["doc_id"].to_pylist(), [np.unique(shingle_hashes(words[a:b], size)) for a, b in cuts]


def _counter(tokens: np.ndarray, counters: int) -> np.ndarray:
    return (tokens % np.uint64(counters)).astype(np.int64)


def _token_counts(texts: DataFrame, size: int) -> np.ndarray:
    """Hashed counts of all tokens; those within chance of the mean count as equally rare.

    The number of counters grows with the corpus, so that chance hides few frequent tokens.
    """
    characters = texts.agg(F.sum(F.length("text"))).first()[0] or 0
    least, most = COUNTER_BITS
    counters = 1 << min(max((characters // COUNTER_CHARACTERS).bit_length(), least), most)

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(counters, dtype=np.int64)
        for _, sets in shingle_sets(batches, size):
            np.add.at(sums, _counter(np.concatenate(sets), counters), 1)
        yield vectors.parts_of(sums)

    counts = vectors.tree_sum(texts.mapInArrow(counted, vectors.PARTS), counters)
    mean = counts.mean()
    return np.maximum(counts, int(mean + 4 * np.sqrt(mean) + 1))


def _bits(values: np.ndarray, size: int) -> np.ndarray:
    """`size` bits, each telling whether an odd number of values falls on it."""
    hits = np.bincount((values % np.uint64(size)).astype(np.int64), minlength=size)
    return np.packbits((hits & 1).astype(bool))


def _marks(values: np.ndarray, size: int) -> np.ndarray:
    marks = np.zeros(size, dtype=bool)
    marks[(values % np.uint64(size)).astype(np.int64)] = True
    return np.packbits(marks)


def _signed(texts: DataFrame, size: int, percent: int) -> DataFrame:
    """doc_id, n_shingles, set_key, the first order's leading tokens, and a 128-byte sketch."""
    counts = _token_counts(texts, size)

    def signed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, sets in shingle_sets(batches, size):
            keys, leading, sketches = [], [], []
            for tokens in sets:
                length = len(tokens) - -(-percent * len(tokens) // 100) + 1 if len(tokens) else 0
                frequency = counts[_counter(tokens, len(counts))]
                firsts = []
                for seed in ORDERS:
                    order = np.lexsort((mix(tokens + np.uint64(seed)), frequency))
                    firsts.append(tokens[order[:length]])
                keys.append(hashlib.blake2b(tokens.tobytes(), digest_size=16).digest())
                leading.append(firsts[0].view(np.int64))
                parts = [_bits(mix(tokens), 512), *(_marks(mix(f), 256) for f in firsts[1:])]
                sketches.append(np.concatenate(parts).tobytes())
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(ids, pa.int64()),
                    pa.array([len(s) for s in sets], pa.int64()),
                    pa.array(keys, pa.binary()),
                    pa.array(leading, pa.list_(pa.int64())),
                    pa.array(sketches, pa.binary()),
                ],
                names=["doc_id", "n_shingles", "set_key", "leading", "sketch"],
            )

    kinds = "doc_id long, n_shingles long, set_key binary, leading array<long>, sketch binary"
    return texts.mapInArrow(signed, kinds)


def _closest(rows: np.ndarray) -> np.ndarray:
    """Of pairs (a, b, apart), given as columns, the closest one of every b."""
    rows = rows[:, np.lexsort((rows[0], rows[2], rows[1]))]
    return rows[:, np.flatnonzero(np.diff(rows[1], prepend=rows[1][:1] - 1))]


def _pairs_within(batches: Iterator[pa.RecordBatch], percent: int, closest: bool) -> Iterator[pa.RecordBatch]:
    """Pairs of rows that share (token, low, high), not the group, and pass the size and sketch filters.

    With `closest`, only the closest pair of every later document of a batch. Rows come sorted by these keys; the last key of a batch is carried over to the next.
    """
    held = None
    names = ["token", "low", "high"]

    def paired(table: pa.Table) -> pa.RecordBatch:
        keys = [table[c].to_numpy() for c in names]
        new = np.zeros(table.num_rows, dtype=bool)
        for key in keys:
            new[1:] |= key[1:] != key[:-1]
        group = np.cumsum(new)
        doc, n, part = (table[c].to_numpy() for c in ("doc_id", "n_shingles", "part"))
        raw = b"".join(table["sketch"].to_pylist())
        sketch = np.frombuffer(raw, dtype=np.uint64).reshape(-1, 16)
        found = []
        for step in range(1, table.num_rows):
            left = np.flatnonzero(group[:-step] == group[step:])
            if not len(left):
                break
            right = left + step
            small, large = np.minimum(n[left], n[right]), np.maximum(n[left], n[right])
            near = (100 * small >= percent * large) & (part[left] != part[right])
            left, right, total = left[near], right[near], (small + large)[near]
            apart = np.bitwise_count(sketch[left, :8] ^ sketch[right, :8]).sum(axis=1, dtype=np.int64)
            common = sketch[left, 8:] & sketch[right, 8:]
            good = (100 + percent) * apart <= (100 - percent) * total
            good &= common[:, :4].any(axis=1) & common[:, 4:].any(axis=1)
            a, b = doc[left[good]], doc[right[good]]
            found.append(np.stack([np.minimum(a, b), np.maximum(a, b), apart[good]]))
        rows = np.concatenate([np.zeros((3, 0), dtype=np.int64), *found], axis=1)
        rows = _closest(rows) if closest else np.unique(rows, axis=1)
        return pa.RecordBatch.from_arrays([pa.array(r) for r in rows], names=["a", "b", "apart"])

    for batch in batches:
        if not batch.num_rows:
            continue
        table = pa.Table.from_batches([batch])
        if held is not None:
            table = pa.concat_tables([held, table])
        last = np.ones(table.num_rows, dtype=bool)
        for c in names:
            key = table[c].to_numpy()
            last &= key == key[-1]
        split = int(np.argmax(last))
        held = table.slice(split)
        if split:
            yield paired(table.slice(0, split))
    if held is not None:
        yield paired(held)


def _shared_tokens(signed: DataFrame) -> DataFrame:
    """Leading tokens that two documents or more have, and in how many blocks each is compared."""
    tokens = signed.select("doc_id", F.explode("leading").alias("token"))
    met = tokens.groupBy("token").agg(F.count("*").alias("met")).where("met > 1")
    blocks = F.ceil(F.col("met") / BLOCK).cast("long")
    return tokens.join(met, "token").withColumn("blocks", blocks).drop("met")


def _joining_tokens(shared: DataFrame, parts: DataFrame) -> DataFrame:
    """The shared tokens that documents of two groups or more have: only they can join groups."""
    met = shared.join(parts.select("doc_id", "part"), "doc_id").groupBy("token")
    joining = met.agg(F.min("part").alias("least"), F.max("part").alias("most")).where("least < most")
    return shared.join(joining.select("token"), "token", "left_semi")


def _candidates(shared: DataFrame, sketches: DataFrame, percent: int, closest: bool) -> DataFrame:
    """Pairs a < b of documents of two groups (`part`) that may reach the threshold.

    With `closest`, each b comes once, with the a from which it seems least apart.
    """
    own = F.pmod(F.xxhash64("doc_id"), "blocks")
    rows = shared.withColumn("own", own).withColumn("other", F.explode(F.expr("sequence(0L, blocks - 1)")))
    rows = rows.join(sketches, "doc_id").select(
        "token", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"),
        "doc_id", "part", "n_shingles", "sketch",
    )
    rows = rows.repartition("token", "low", "high").sortWithinPartitions("token", "low", "high")
    pairs = rows.mapInArrow(lambda b: _pairs_within(b, percent, closest), "a long, b long, apart long")
    if closest:
        return pairs.groupBy("b").agg(F.min_by("a", F.struct("apart", "a")).alias("a")).select("a", "b")
    return pairs.select("a", "b").distinct()


def _sets_of(pairs: DataFrame, texts: DataFrame, size: int, fine: bool) -> DataFrame:
    """doc_id, n and set of the documents in `pairs`: all tokens, or else FINE parity bits."""

    def made(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, sets in shingle_sets(batches, size):
            data = [(_bits(mix(s), FINE) if fine else s).tobytes() for s in sets]
            columns = [pa.array(ids, pa.int64()), pa.array(map(len, sets), pa.int64()), pa.array(data, pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "n", "set"])

    met = pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct()
    # Up to MET_IDS numbers are broadcast, 8 MB, so that the texts need no shuffle.
    involved = texts.join(broadcast_if_bounded(met, MET_IDS), "doc_id", "left_semi")
    return involved.mapInArrow(made, "doc_id long, n long, set binary")


def _with_sets(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    left, right = (sets.select(*(F.col(c).alias(to) for c, to in zip(sets.columns, names))) for names in ("anx", "bmy"))
    return pairs.join(left, "a").join(right, "b")


def _finer(pairs: DataFrame, texts: DataFrame, size: int, percent: int) -> DataFrame:
    """Pairs that also pass with more parity bits: few are too few for long texts."""

    def near(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x, y = (np.frombuffer(b"".join(batch[c].to_pylist()), dtype=np.uint64) for c in "xy")
            apart = np.bitwise_count(x ^ y).reshape(batch.num_rows, -1).sum(axis=1, dtype=np.int64)
            total = batch["n"].to_numpy() + batch["m"].to_numpy()
            good = (100 + percent) * apart <= (100 - percent) * total
            yield batch.select(["a", "b"]).filter(pa.array(good))

    return _with_sets(pairs, _sets_of(pairs, texts, size, fine=True)).mapInArrow(near, "a long, b long")


def _verified(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Those pairs whose full sets reach the threshold."""

    def checked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for x, y in zip(batch["x"].to_pylist(), batch["y"].to_pylist()):
                x, y = np.frombuffer(x, dtype=np.uint64), np.frombuffer(y, dtype=np.uint64)
                common = len(np.intersect1d(x, y, assume_unique=True))
                keep.append(100 * common >= percent * (len(x) + len(y) - common))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    return _with_sets(pairs, sets).mapInArrow(checked, "a long, b long")


def _links(candidates: DataFrame, texts: DataFrame, size: int, percent: int) -> DataFrame:
    """The candidates that reach the threshold, written."""
    candidates = written(candidates, "candidates")
    candidates = written(_finer(candidates, texts, size, percent), "finer-candidates")
    sets = written(_sets_of(candidates, texts, size, fine=False), "full-sets")
    return written(_verified(candidates, sets, percent), "links")


def near_duplicate_groups(documents: DataFrame, size: int = 3, percent: int = 90) -> DataFrame:
    """doc_id, n_shingles and component_id (the smallest document reachable by links).

    A-Z are lower-cased and words split at white space; a text shorter than `size` words is
    one shingle. Two documents link when 100 * common >= percent * united shingles. Null
    and empty texts have no shingles and link with nothing. Rows that share a doc_id are one
    document; rows without one are left out.
    """
    texts = documents.where("doc_id is not null").select("doc_id", "text")
    signed = written(_signed(texts, size, percent), "signed-sets")
    if not signed.groupBy("doc_id").count().where("count > 1").isEmpty():
        # Rows that are repeated as a whole would be compared once for every copy.
        texts = written(texts.dropDuplicates(), "distinct-texts")
    classes = signed.where("n_shingles > 0").groupBy("set_key").agg(F.min("doc_id").alias("first_id"))
    classes = written(classes, "equal-sets")
    firsts = signed.join(classes, (signed.doc_id == classes.first_id) & (signed.set_key == classes.set_key), "left_semi")
    shared = written(_shared_tokens(firsts), "shared-tokens")
    sketches = firsts.select("doc_id", "n_shingles", "sketch", F.col("doc_id").alias("part"))

    # First each document with its closest earlier one, then whatever still joins two groups.
    links = _links(_candidates(shared, sketches, percent, closest=True), texts, size, percent)
    groups = components(links)
    parts = groups.select(F.col("node").alias("doc_id"), F.col("component").alias("part"))
    sketches = sketches.drop("part").join(parts, "doc_id", "left").withColumn("part", F.coalesce("part", "doc_id"))
    joining = written(_joining_tokens(shared, sketches), "joining-tokens")
    more = _links(_candidates(joining, sketches, percent, closest=False), texts, size, percent)
    if not more.isEmpty():
        groups = components(links.union(more))

    groups = groups.withColumnRenamed("node", "first_id")
    classes = classes.join(groups, "first_id", "left").select("set_key", F.coalesce("component", "first_id").alias("component"))
    rows = signed.select("doc_id", "n_shingles", "set_key").join(classes, "set_key", "left")
    return rows.groupBy("doc_id").agg(
        F.max("n_shingles").alias("n_shingles"),
        F.coalesce(F.min("component"), F.col("doc_id")).alias("component_id"),
    )
