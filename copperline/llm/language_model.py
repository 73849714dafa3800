"""A hashed maximum-entropy language model over words, trained and applied with Spark.

The probability of a word is factored through 256 classes, 16 groups of 16: the group given
the context, the class given group and context, and the word within its class by its share
of the training counts. The most frequent words are classes of their own; all others are
hashed into the rest. Both softmaxes are linear in hashed features of the context: the word
before, the word before that (a skip feature), and the two together.

Training passes over all training texts in rounds. In a round every task takes gradient
steps over its part from the same weights, and the new weights are averaged by the tokens
each task saw. Counts of words come from a distributed count, and the rare ones are looked
up by a shuffle on the word's hash, so nothing that grows with the corpus is broadcast.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from copperline.llm.storage import written
from copperline.llm.words import mix, slices, word_hashes

SLICE = 16 << 20
END = np.uint64(0x5EED)
GROUPS = 16
OWN_CLASS = 192
CLASSES = GROUPS * GROUPS
FEATURES = 1 + 2 * (CLASSES + 1) + 1024
ROWS = FEATURES * (1 + GROUPS)
ROUNDS = 2
STEP_TOKENS = 1 << 15
RATE = 0.15
FREQUENT_SHARE = 50_000
WORDS_A_BUCKET = 2_000_000
OUTPUTS = [f"w{k}" for k in range(GROUPS)]


def tokens_of(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Token hashes of a batch, each text closed by an end token, and the texts' bounds."""
    words, bounds = word_hashes(texts)
    return np.insert(words, bounds[1:], END), bounds + np.arange(len(bounds))


def word_counts(training: DataFrame) -> DataFrame:
    """word (hash) and how often it stands in the training texts."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, limit=SLICE):
            words, counts = np.unique(tokens_of(batch["text"])[0], return_counts=True)
            yield pa.RecordBatch.from_arrays(
                [pa.array(words.view(np.int64)), pa.array(counts)], names=["word", "n"]
            )

    parts = training.select("text").mapInArrow(counted, "word long, n long")
    return parts.groupBy("word").agg(F.sum("n").alias("n"))


class Model:
    """Frequent words with their counts, class shares and softmax weights: a few MB."""

    def __init__(self, frequent: np.ndarray, counts: np.ndarray, total: int, distinct: int):
        order = np.argsort(frequent)
        self.words, self.counts = frequent[order], counts[order]
        self.total, self.distinct = total, distinct
        best = np.argsort(-counts, kind="stable")[:OWN_CLASS]
        own = np.argsort(frequent[best])
        self.own_words, self.own_class = frequent[best][own], own.astype(np.int64)
        self.class_log = np.zeros(CLASSES)
        self.weights = np.zeros((ROWS, GROUPS), dtype=np.float32)

    def log_share(self, counts: np.ndarray) -> np.ndarray:
        return np.log10((counts + 0.5) / (self.total + 0.5 * (self.distinct + 1)))

    def frequent_counts(self, words: np.ndarray) -> np.ndarray:
        """Counts of the frequent words among `words`, 0 for others."""
        if not len(self.words):
            return np.zeros(len(words), dtype=np.int64)
        at = np.minimum(np.searchsorted(self.words, words), len(self.words) - 1)
        return np.where(self.words[at] == words, self.counts[at], 0)

    def classes(self, words: np.ndarray) -> np.ndarray:
        own = len(self.own_words)
        rest = own + (mix(words) % np.uint64(CLASSES - own)).astype(np.int64)
        if not len(self.own_words):
            return rest
        at = np.minimum(np.searchsorted(self.own_words, words), len(self.own_words) - 1)
        return np.where(self.own_words[at] == words, self.own_class[at], rest)

    def features(self, classes: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Four feature numbers for each token; CLASSES stands for "before the text"."""
        before = np.full((2, len(classes)), CLASSES, dtype=np.int64)
        before[0, 1:] = classes[:-1]
        before[1, 2:] = classes[:-2]
        before[:, bounds[:-1]] = CLASSES
        second = bounds[:-1] + 1
        before[1, second[second < bounds[1:]]] = CLASSES
        pair = (before[0] * 1021 + before[1] * 257) % 1024
        first = np.zeros_like(pair)
        return np.stack([first, 1 + before[0], 2 + CLASSES + before[1], 3 + 2 * CLASSES + pair])

    def log_gains(self, words: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """log10 of how much likelier the context makes each token's class than its share."""
        classes = self.classes(words)
        rows = self.features(classes, bounds)
        group, member = classes // GROUPS, classes % GROUPS
        at = np.arange(len(classes))
        total = -self.class_log[classes]
        for heads, target in ((rows, group), (FEATURES + rows * GROUPS + group, member)):
            z = sum(self.weights[r] for r in heads)
            z -= z.max(axis=1, keepdims=True)
            total += (z[at, target] - np.log(np.exp(z).sum(axis=1))) / np.log(10)
        return total

    def train(self, words: np.ndarray, bounds: np.ndarray, seen: np.ndarray) -> None:
        """Gradient steps over a batch; `seen` holds each weight row's squared gradients."""
        classes = self.classes(words)
        features = self.features(classes, bounds)
        for start in range(0, len(classes), STEP_TOKENS):
            part = slice(start, start + STEP_TOKENS)
            group, member = classes[part] // GROUPS, classes[part] % GROUPS
            rows = features[:, part]
            at = np.arange(len(group))
            for heads, target in ((rows, group), (FEATURES + rows * GROUPS + group, member)):
                z = sum(self.weights[r] for r in heads)
                z = np.exp(z - z.max(axis=1, keepdims=True))
                z /= z.sum(axis=1, keepdims=True)
                z[at, target] -= 1
                for r in heads:
                    order = np.argsort(r.astype(np.uint16), kind="stable")
                    r = r[order]
                    first = np.flatnonzero(np.r_[True, r[1:] != r[:-1]])
                    slope = np.add.reduceat(z[order], first, axis=0)
                    used = r[first]
                    seen[used] += slope**2
                    self.weights[used] -= RATE * slope / np.sqrt(seen[used] + 1e-6)


def _trained(training: DataFrame, model: Model) -> Model:
    """Rounds of gradient steps on every task, each ended by averaging the weights."""
    for k in range(ROUNDS):
        part = training.where(F.pmod(F.xxhash64("doc_id"), F.lit(ROUNDS)) == k)

        def stepped(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            seen = np.zeros((ROWS, GROUPS), dtype=np.float32)
            tokens = 0
            for batch in slices(batches):
                words, bounds = tokens_of(batch["text"])
                model.train(words, bounds, seen)
                tokens += len(words)
            used = np.flatnonzero(seen.any(axis=1))
            share = np.full(len(used), float(tokens))
            yield pa.RecordBatch.from_arrays(
                [pa.array(used), pa.array(share), *map(pa.array, model.weights[used].T.copy())],
                names=["row", "tokens", *OUTPUTS],
            )

        kinds = ", ".join(f"{w} float" for w in OUTPUTS)
        means = [(F.sum(F.col(w) * F.col("tokens")) / F.sum("tokens")).alias(w) for w in OUTPUTS]
        steps = part.select("text").mapInArrow(stepped, f"row long, tokens double, {kinds}")
        mean = steps.groupBy("row").agg(*means).toPandas()
        model.weights[mean["row"].to_numpy()] = mean[OUTPUTS].to_numpy(dtype=np.float32)
    return model


def fit(training: DataFrame) -> tuple[Model, DataFrame]:
    """The model of the training texts (doc_id, text), and the table of all word counts."""
    counts = written(word_counts(training), "word-counts")
    total, distinct = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    # Fewer than FREQUENT_SHARE words can each make up that share of all tokens.
    frequent = counts.where(F.col("n") * FREQUENT_SHARE >= total).toPandas()
    words = frequent["word"].to_numpy(dtype=np.int64).view(np.uint64)
    model = Model(words, frequent["n"].to_numpy(dtype=np.int64), total, distinct)

    def class_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(CLASSES)
        for batch in batches:
            words = batch["word"].to_numpy().view(np.uint64)
            sums += np.bincount(model.classes(words), batch["n"].to_numpy() + 0.5, CLASSES)
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.arange(CLASSES)), pa.array(sums)], names=["class", "n"]
        )

    shares = counts.mapInArrow(class_counts, "class long, n double").groupBy("class").sum("n")
    sums = np.zeros(CLASSES)
    for row in shares.collect():
        sums[row[0]] = row[1]
    # Words never seen share 0.5 among the hashed classes, so all probabilities add up to 1.
    hashed = np.arange(CLASSES) >= len(model.own_words)
    model.class_log = np.log10((sums + 0.5 * hashed / hashed.sum()) / (sums.sum() + 0.5))
    return _trained(training, model), counts


PARTIAL = (
    "doc_id long, text_key long, held_out boolean, copies long, n_tokens long, "
    "n_known long, base_score double, gain double"
)
PARTIAL_NAMES = [field.split()[0] for field in PARTIAL.split(", ")]


def score(documents: DataFrame, model: Model, counts: DataFrame) -> DataFrame:
    """Every document's token numbers, its unigram score and the model's log10 probability."""
    buckets = int(max(16, model.distinct // WORDS_A_BUCKET))

    def packed(bucket, kind, *arrays) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays(
            [pa.array([bucket]), pa.array([kind]), pa.array([0]), pa.array([0])]
            + [pa.array([a.tobytes()], pa.binary()) for a in arrays],
            names=["bucket", "kind", "word", "n", "rows", "words", "owners"],
        )

    def partial(ids, keys, held, copies, tokens, known, base, gain) -> np.ndarray:
        return np.stack([ids, keys, held, copies, tokens, known, base.view(np.int64), gain.view(np.int64)])

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for number, batch in enumerate(slices(batches)):
            words, bounds = tokens_of(batch["text"])
            ids, keys = (batch[c].to_numpy() for c in ("doc_id", "text_key"))
            held = np.asarray(batch["held_out"]).astype(np.int64)
            found = model.frequent_counts(words)
            base = np.where(found > 0, model.log_share(found), 0)
            sums = [
                np.add.reduceat(x, bounds[:-1])
                for x in ((found > 0).astype(np.int64), base, model.log_gains(words, bounds))
            ]
            one = np.ones_like(ids)
            whole = partial(ids, keys, held, one, np.diff(bounds), *sums)
            nothing = np.zeros(0)
            yield packed(number % buckets, 2, whole, nothing, nothing)
            rare = np.flatnonzero(found == 0)
            owner = (np.searchsorted(bounds, rare, side="right") - 1).astype(np.uint32)
            bucket = (words[rare].view(np.int64) % buckets).astype(np.int16)
            order = np.argsort(bucket, kind="stable")
            cuts = np.searchsorted(bucket[order], np.arange(buckets + 1))
            rows = np.stack([ids, keys, held])
            for b in range(buckets):
                own = order[cuts[b] : cuts[b + 1]]
                if len(own):
                    yield packed(b, 1, rows, words[rare[own]], owner[own])

    def looked_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, words, numbers = None, [], []
        for batch in batches:
            buckets_, kinds = batch["bucket"].to_numpy(), batch["kind"].to_numpy()
            changes = np.flatnonzero(np.diff(buckets_)) + 1
            for start, stop in zip([0, *changes], [*changes, len(kinds)]):
                if buckets_[start] != current:
                    current, words, numbers = buckets_[start], [], []
                split = start + int(np.searchsorted(kinds[start:stop], 1))
                if split > start:
                    words.append(batch["word"].to_numpy()[start:split].view(np.uint64))
                    numbers.append(batch["n"].to_numpy()[start:split])
                if split == stop:
                    continue
                known = np.concatenate([*words, np.zeros(0, dtype=np.uint64)])
                counts_ = np.concatenate([*numbers, np.zeros(0, dtype=np.int64)])
                order = np.argsort(known)
                known, counts_ = known[order], counts_[order]
                words, numbers = [known], [counts_]
                for k in range(split, stop):
                    rows = np.frombuffer(batch["rows"][k].as_buffer(), dtype=np.int64)
                    if kinds[k] == 2:
                        yield _partial_batch(rows.reshape(8, -1))
                        continue
                    ids, keys, held = rows.reshape(3, -1)
                    own = np.frombuffer(batch["words"][k].as_buffer(), dtype=np.uint64)
                    owner = np.frombuffer(batch["owners"][k].as_buffer(), dtype=np.uint32)
                    found = np.zeros(len(own), dtype=np.int64)
                    if len(known):
                        at = np.minimum(np.searchsorted(known, own), len(known) - 1)
                        found = np.where(known[at] == own, counts_[at], 0)
                    met = np.bincount(owner, minlength=len(ids)) > 0
                    n_known = np.bincount(owner, found > 0, len(ids)).astype(np.int64)[met]
                    base = np.bincount(owner, model.log_share(found), len(ids))[met]
                    none = np.zeros_like(n_known)
                    yield _partial_batch(
                        partial(ids[met], keys[met], held[met], none, none, n_known, base, none * 0.0)
                    )

    block = "bucket long, kind long, word long, n long, rows binary, words binary, owners binary"
    texts = documents.select("doc_id", "text", F.xxhash64("text").alias("text_key"), "held_out")
    rare_counts = counts.where(F.col("n") * FREQUENT_SHARE < model.total).select(
        F.pmod("word", F.lit(buckets)).alias("bucket"),
        F.lit(0).cast("long").alias("kind"),
        "word",
        "n",
        *(F.lit(None).cast("binary").alias(c) for c in ("rows", "words", "owners")),
    )
    together = texts.mapInArrow(scored, block).unionByName(rare_counts)
    ordered = together.repartition(buckets, "bucket").sortWithinPartitions("bucket", "kind")
    parts = ordered.mapInArrow(looked_up, PARTIAL)
    copies = F.sum("copies")
    total = parts.groupBy("doc_id", "text_key", "held_out").agg(
        (F.sum("n_tokens") / copies).cast("long").alias("n_tokens"),
        (F.sum("n_known") / copies).cast("long").alias("n_known"),
        (F.sum("base_score") / copies).alias("base_score"),
        (F.sum("gain") / copies).alias("gain"),
    )
    return total.select(
        "doc_id",
        "held_out",
        "n_tokens",
        "n_known",
        F.lit(model.total).cast("long").alias("train_tokens"),
        "base_score",
        (F.col("base_score") + F.col("gain")).alias("score"),
    )


def _partial_batch(rows: np.ndarray) -> pa.RecordBatch:
    ids, keys, held, copies, tokens, known, base, gain = rows
    columns = [ids, keys, held.astype(bool), copies, tokens, known]
    columns += [base.view(np.float64), gain.view(np.float64)]
    return pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=PARTIAL_NAMES)


def score_documents(documents: DataFrame, folds: int = 5, held_fold: int = 1) -> DataFrame:
    """Train on all folds but `held_fold` and score every document.

    The fold is crc32 of the document's number modulo `folds`. A null or empty text is one
    end token. Rows that repeat both number and text are returned once.
    """
    fold = F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds
    texts = documents.select(
        F.coalesce("doc_id", F.lit(-1).cast("long")).alias("doc_id"),
        F.coalesce("text", F.lit("")).alias("text"),
        F.coalesce(fold == held_fold, F.lit(False)).alias("held_out"),
    )
    model, counts = fit(texts.where(~F.col("held_out")))
    return score(texts, model, counts)
