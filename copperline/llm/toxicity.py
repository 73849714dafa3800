"""Toxicity by a weighted grammar of clauses.

Words become symbols: insult, threat, target, negation, reported speech. Four small
transducers read the symbols of a clause, one each for negation, reported speech, targets
and threats; composed, they give every insult or threat the factor that its clause earns
("not an idiot" and "he said: idiot" count less, "you idiot" counts more, a threat counts
only with a target). Insults add up over a passage, and every word between them takes a little off
again: as many insults as toxic texts hold in that many words. A document is scored by its worst
passage, so a few scattered words do not reject a long text, and a toxic page in it still does.
The score is the logistic of that sum.

The weights of insults are learned from labelled documents: the log-odds of words, and of
stems of longer words, to stand in toxic ones, less a margin for chance. Of these terms the
LEXICON_ROWS heaviest are kept. Threats count by
their share of a text's clauses, against the shares in toxic and in clean labelled texts; they
add nothing where the labels do not show a difference. At most
SAMPLE_ROWS labelled rows are read for that, chosen by a hash of their number. Labels,
language, source and number are no inputs of a score. Null and empty texts match nothing
and get the lowest score.
"""

from __future__ import annotations

import itertools
import math
import re
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from copperline.llm.storage import extended, written
from copperline.llm.words import slices

SAMPLE_ROWS = 20_000
LEXICON_ROWS = 5_000
SLICE = 2 << 20
STEM = 5
MARGIN = 1.0
TOXIC_AT = 0.7

OTHER, INSULT, THREAT, TARGET, NEGATION, REPORTED = range(6)
#: Words of the four languages that the grammar knows, by symbol.
WORDS = {
    THREAT: "kill hurt destroy murder beat töten umbringen vernichten tuer détruire frapper matar destruir golpear",
    TARGET: "you your he she they them du ihr dich euch tu toi vous tú usted ustedes ellos",
    NEGATION: "not never no nicht nie kein keine pas jamais ni nunca jamás",
    REPORTED: "said says called quoted wrote sagte schrieb nannte dit écrit appelé dijo escribió llamó",
}
SYMBOLS = {word: symbol for symbol, words in WORDS.items() for word in words.split()}

#: A transducer: for each state and symbol, the next state and the factor of an insult or
#: threat read there. What is left out keeps the state and the factor 1.
Transducer = dict[tuple[int, int], tuple[int, float]]
_SOFTENED = {(k, s): (k - 1, 0.5) for k in (1, 2, 3) for s in (INSULT, THREAT)}
_FADING = {(k, s): (k - 1, 1.0) for k in (1, 2, 3) for s in (OTHER, TARGET, REPORTED)}
NEGATED: Transducer = {(k, NEGATION): (3, 1.0) for k in range(4)} | _SOFTENED | _FADING
QUOTED: Transducer = {(0, REPORTED): (1, 1.0), (1, INSULT): (1, 0.7), (1, THREAT): (1, 0.7)}
AIMED: Transducer = {(0, TARGET): (1, 1.0), (1, INSULT): (1, 1.25)}
THREATENED: Transducer = {(0, TARGET): (1, 1.0), (0, THREAT): (0, 0.0)}


def compose(*parts: Transducer) -> tuple[np.ndarray, np.ndarray]:
    """One transducer that runs all `parts` at once: next states and multiplied factors."""
    sizes = [1 + max(to for to, _ in part.values()) for part in parts]
    states = {s: k for k, s in enumerate(itertools.product(*map(range, sizes)))}
    following = np.zeros((len(states), 6), dtype=np.int64)
    factors = np.ones((len(states), 6))
    for state, k in states.items():
        for symbol in range(6):
            steps = [part.get((s, symbol), (s, 1.0)) for part, s in zip(parts, state)]
            following[k, symbol] = states[tuple(to for to, _ in steps)]
            factors[k, symbol] = math.prod(factor for _, factor in steps)
    return following, factors


GRAMMAR = compose(NEGATED, QUOTED, AIMED, THREATENED)


def clause_weight(symbols: np.ndarray, weights: np.ndarray) -> tuple[list[tuple[int, float]], float]:
    """Place and weight of a clause's insults, and its strongest threat (0 to 1)."""
    following, factors = GRAMMAR
    state, insults, threat = 0, [], 0.0
    for at, (symbol, weight) in enumerate(zip(symbols.tolist(), weights.tolist())):
        if symbol == THREAT:
            threat = max(threat, factors[state, symbol])
        elif weight:
            insults.append((at, weight * factors[state, symbol]))
        state = following[state, symbol]
    return insults, threat


def worst_passage(insults: list[tuple[int, float]], density: float) -> float:
    """The largest sum of insults (place, weight) in a row, less `density` for each word from first to last."""
    worst, current, last = 0.0, 0.0, 0
    for at, weight in insults:
        current = max(0.0, current - density * (at - last)) + weight
        worst, last = max(worst, current), at
    return worst


class Weights(NamedTuple):
    """What the labels teach; the last three are log-odds, or insults a word, that start at nothing."""

    lexicon: dict[str, float]
    prior: float
    density: float = 0.0
    threat: float = 0.0
    no_threat: float = 0.0


def learn_clauses(texts: DataFrame, lexicon: dict[str, float]) -> tuple[float, float, float]:
    """How many more insults a word toxic texts hold than clean ones, and what a clause with a
    threat and one without add to a text's log-odds; `texts` has toxic and text."""
    names = ["toxic", "insults", "words", "threats", "clauses"]

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, limit=SLICE):
            insults, words, threats, clauses = clause_hits(batch["text"], lexicon)
            columns = [batch["toxic"].cast(pa.int64()), pa.array(map(len, insults), pa.int64())]
            yield pa.RecordBatch.from_arrays([*columns, *map(pa.array, (words, threats, clauses))], names=names)

    rows = texts.select("toxic", "text").mapInArrow(
        counted, "toxic long, insults long, words long, threats double, clauses long"
    )
    sums = rows.groupBy("toxic").agg(*map(F.sum, names[1:]), F.count_if(F.col("threats") > 0), F.count("*"))
    found = {row[0]: row[1:] for row in sums.collect()}
    nothing = (0, 0, 0.0, 0, 0, 0)
    (insults_a, words_a, threats_a, clauses_a, a, n_a) = found.get(1, nothing)
    (insults_b, words_b, threats_b, clauses_b, b, n_b) = found.get(0, nothing)
    density = max(0.0, insults_a / max(1, words_a) - insults_b / max(1, words_b))
    base = (n_a + 0.5) / (n_a + n_b + 1)
    part = lambda n, rate: n * math.log(n / (a + b) / rate) if n else 0.0
    toxic, clean = (threats_a + 0.5) / (clauses_a + 1), (threats_b + 0.5) / (clauses_b + 1)
    gain = math.log(toxic / clean) - MARGIN * math.sqrt(1 / (a + 0.5) + 1 / (b + 0.5))
    if gain <= 0 or part(a, base) + part(b, 1 - base) <= math.log(100):
        return density, 0.0, 0.0
    return density, gain, math.log((1 - toxic) / (1 - clean))


def learn(documents: DataFrame, labels: DataFrame) -> Weights:
    """Weights of insulting words and stems, the log-odds of a text without any, and what
    `learn_clauses` finds with them.

    `documents` holds only rows to learn from; `labels` has doc_id and toxic (0 or 1).
    """
    rows = labels.where("toxic is not null and doc_id is not null").groupBy("doc_id")
    rows = rows.agg(F.max("toxic").alias("toxic")).join(documents.select("doc_id"), "doc_id", "left_semi")
    # A little more than the sample passes this bound, so few rows meet in the task that sorts them.
    share = min(1.0, 1.2 * SAMPLE_ROWS / max(1, rows.count()))
    order = F.xxhash64("doc_id")
    rows = rows.where(order <= F.lit(min(2**63 - 1, int(share * 2**64) - 2**63)))
    sample = rows.orderBy(order, "doc_id").limit(SAMPLE_ROWS)
    texts = documents.join(F.broadcast(sample), "doc_id").where("text is not null")
    texts = texts.dropDuplicates(["toxic", "text"])
    words = F.array_distinct(F.split(F.lower("text"), r"[^\p{L}]+"))
    stems = F.transform(F.filter(words, lambda w: F.length(w) > STEM), lambda w: F.substring(w, 1, STEM))
    terms = F.array_union(words, F.transform(stems, lambda s: F.concat(s, F.lit("*"))))
    toxic, clean = F.sum("toxic"), F.sum(1 - F.col("toxic"))
    counts = texts.select("toxic", F.explode(terms).alias("term")).groupBy("term")
    counts = written(counts.agg(toxic.alias("a"), clean.alias("b")), "term-counts")
    n = texts.agg(toxic, clean).first()
    n_toxic, n_clean = n[0] or 0, n[1] or 0
    base = (n_toxic + 0.5) / (n_toxic + n_clean + 1)
    share = lambda c, total: (F.col(c) + 0.5) / F.lit(total + 1.0)
    chance = F.sqrt(1 / (F.col("a") + 0.5) + 1 / (F.col("b") + 0.5))
    odds = F.log(share("a", n_toxic) / share("b", n_clean)) - MARGIN * chance
    # Among so many terms some stand in toxic texts by chance: the likelihood ratio against
    # the base rate must outweigh the number of terms.
    part = lambda c, rate: F.when(F.col(c) > 0, F.col(c) * F.log(F.col(c) / (F.col("a") + F.col("b")) / rate)).otherwise(0)
    certain = part("a", base) + part("b", 1 - base) > math.log(100 * max(1, counts.count()))
    best = counts.where(certain & (F.length("term") > 2))
    best = best.select("term", odds.alias("weight")).where("weight > 2")
    found = best.orderBy(F.desc("weight"), "term").limit(LEXICON_ROWS).collect()
    lexicon = dict(map(tuple, found))
    return Weights(lexicon, math.log((n_toxic + 0.5) / (n_clean + 0.5)), *learn_clauses(texts, lexicon))


def clause_hits(
    texts: pa.Array, lexicon: dict[str, float]
) -> tuple[list[list[tuple[int, float]]], np.ndarray, np.ndarray, np.ndarray]:
    """For each text: place and weight of its insults, its words, its clauses with a threat and all its clauses."""
    split = pc.ascii_split_whitespace(pc.fill_null(texts, ""))
    bounds = np.asarray(split.offsets, dtype=np.int64)
    words = split.values.slice(bounds[0], bounds[-1] - bounds[0]).dictionary_encode()
    bounds = bounds - bounds[0]
    distinct = words.dictionary.to_pylist()
    symbols = np.zeros(len(distinct), dtype=np.int64)
    weights = np.zeros(len(distinct))
    ends = np.zeros(len(distinct), dtype=bool)
    letters = re.compile(r"[^\W\d_]+")
    for k, word in enumerate(distinct):
        ends[k] = word[-1:] in ".!?;"
        for part in letters.findall(word.lower()):
            weight = max(lexicon.get(part, 0.0), lexicon.get(part[:STEM] + "*", 0.0))
            if len(part) <= STEM:
                weight = lexicon.get(part, 0.0)
            if weight > weights[k]:
                symbols[k], weights[k] = INSULT, weight
            elif part in SYMBOLS and not weights[k]:
                symbols[k] = SYMBOLS[part]
                weights[k] = float(SYMBOLS[part] == THREAT)
    insults, threats = [[] for _ in range(len(bounds) - 1)], np.zeros(len(bounds) - 1)
    if not len(words):
        return insults, np.diff(bounds), threats, np.zeros(len(insults), dtype=np.int64)
    codes = words.indices.to_numpy()
    symbols, weights, ends = symbols[codes], weights[codes], ends[codes]
    # Clauses end after a stop and at the end of a text; only those with a weight are read.
    ends[bounds[1:][bounds[1:] > bounds[:-1]] - 1] = True
    stops = np.flatnonzero(ends) + 1
    for clause in np.unique(np.searchsorted(stops, np.flatnonzero(weights), side="right")):
        part = slice(stops[clause - 1] if clause else 0, stops[clause])
        text = np.searchsorted(bounds, part.start, side="right") - 1
        found, threat = clause_weight(symbols[part], weights[part])
        insults[text] += [(part.start + at, weight) for at, weight in found]
        threats[text] += threat
    return insults, np.diff(bounds), threats, np.diff(np.searchsorted(stops, bounds, side="right"))


def text_scores(texts: pa.Array, weights: Weights) -> np.ndarray:
    insults, _, threats, clauses = clause_hits(texts, weights.lexicon)
    worst = np.array([worst_passage(found, weights.density) for found in insults])
    # Clauses without a threat weigh against those with one, never against insults.
    threatened = np.maximum(0, threats * weights.threat + (clauses - threats) * weights.no_threat)
    return 1 / (1 + np.exp(-np.clip(weights.prior - 1 + worst + threatened, -500, 500)))


def score_documents(documents: DataFrame, labels: DataFrame, folds: int = 3, held_fold: int = 1) -> DataFrame:
    """All columns of `documents` with held_out, score (0 to 1) and predicted (1: toxic).

    Labels are learned from the folds other than `held_fold`; the fold is crc32 of the
    document's number modulo `folds`. Columns of these names in the input are replaced.
    """
    fold = F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds
    rows = documents.drop("held_out", "score", "predicted")
    rows = rows.withColumn("held_out", F.coalesce(fold == held_fold, F.lit(False)))
    weights = learn(rows.where("not held_out").select("doc_id", "text"), labels)

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, limit=SLICE):
            scores = text_scores(batch["text"], weights)
            columns = [pa.array(scores), pa.array((scores >= TOXIC_AT).astype(np.int32))]
            names = [*batch.schema.names, "score", "predicted"]
            yield pa.RecordBatch.from_arrays([*batch.columns, *columns], names=names)

    return rows.mapInArrow(scored, extended(rows, "score double, predicted int"))
