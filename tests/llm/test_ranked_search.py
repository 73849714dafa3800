"""Ranked search against a plain scan that scores every document."""

import math
import re
from collections import Counter

import numpy as np

from copperline.llm import ranked_search

TERMS = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def _terms(text):
    lower = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    return Counter(TERMS.findall(lower))


def by_scan(documents, items, k=10):
    counts = [(doc, _terms(text)) for doc, text in documents]
    counts = [(doc, c) for doc, c in counts if c]
    n, total = len(counts), sum(sum(c.values()) for _, c in counts)
    holding = Counter(term for _, c in counts for term in c)
    found = []
    for item, text in items:
        scored = []
        for doc, c in counts:
            m = 25 + (75 * sum(c.values()) * n) // total
            score = 0
            for term, repeats in _terms(text).items():
                if c[term]:
                    weight = math.floor(1000 * math.log((2 * n + 2) / (2 * holding[term] + 1)))
                    score += repeats * weight * ((1_000_000_000 * c[term]) // (1000 * c[term] + 8 * m))
            if score > 0:
                scored.append((-score, doc))
        found += [(item, rank, doc, -score) for rank, (score, doc) in enumerate(sorted(scored)[:k], 1)]
    return found




def _rows(frame):
    return sorted(tuple(r) for r in frame.select("item_id", "rank", "doc_id", "score").collect())


def test_equals_a_scan_with_ties_and_odd_texts(spark):
    rng = np.random.default_rng(5)
    # Made-up words, some in nearly every text, most in few.
    words = [f"w{int(k)}" for k in rng.zipf(1.3, 60_000) % 4000]
    documents, at = [], 0
    for doc in range(600):
        size = int(rng.integers(1, 120))
        documents.append((doc, " ".join(words[at : at + size])))
        at += size
    documents += [(1000, documents[3][1]), (999, documents[3][1].upper()), (700, None), (701, ""), (702, " .,- ")]
    documents += [(703, "Éclair éclair W1-w2_w3"), (704, "w1 " * 5000)]
    items = [(n, " ".join(words[n * 37 : n * 37 + 30])) for n in range(40)]
    items += [(90, None), (91, "nowhere"), (92, documents[3][1]), (93, "éclair Éclair w1 w1 w1")]
    docs = spark.createDataFrame(documents, "doc_id long, text string").repartition(3)
    got = ranked_search.search(docs, spark.createDataFrame(items, "item_id long, text string"))
    assert _rows(got) == sorted(by_scan(documents, items))


def test_shards_searched_in_turn_skip_nothing():
    rng = np.random.default_rng(8)
    factor, queries, parts = (4000, 4000 * 20), [[(t, int(w)) for t, w in enumerate(rng.integers(1, 9000, 12), 1)]], []
    best = (np.zeros(0, dtype=np.int64),) * 2
    everything = {}
    for n in range(8):
        rows = np.repeat(np.arange(500), 4)
        terms = np.concatenate([rng.choice(np.arange(1, 13), 4, replace=False) for _ in range(500)]).astype(np.uint64)
        counts, lengths = rng.integers(1, 9, 2000), rng.integers(9, 60, 500)
        ids = np.arange(500) * 8 + n
        batch = ranked_search._lists(n, [(ids, lengths, rows, terms, counts)]).to_pylist()
        shard = ranked_search.Shard(batch[0], factor)
        for row in batch[1:]:
            shard.add(row)
        least = int(best[1][-1]) if len(best[1]) == 10 else 1
        found = shard.search(queries[0], least, 10)
        best = ranked_search._best(*(np.concatenate(x) for x in zip(best, found)), 10)
        for row, term, count in zip(rows, terms, counts):
            m = 25 + 75 * int(lengths[row]) * factor[0] // factor[1]
            score = queries[0][int(term) - 1][1] * (10**9 * int(count) // (1000 * int(count) + 8 * m))
            everything[int(ids[row])] = everything.get(int(ids[row]), 0) + score
    want = sorted((-score, doc) for doc, score in everything.items())[:10]
    assert list(zip(*(x.tolist() for x in best))) == [(doc, -score) for score, doc in want]


def test_empty_tables(spark):
    nothing = spark.createDataFrame([], "doc_id long, text string")
    items = spark.createDataFrame([(1, "a b")], "item_id long, text string")
    assert ranked_search.search(nothing, items).count() == 0
    docs = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    assert ranked_search.search(docs, items.where("false")).count() == 0
