"""The learned operators and the search, on invented words, vectors and labels."""

import math
import random
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa

from copperline.llm import language_model, neighbours, toxicity


def fold(doc_id: int, folds: int) -> int:
    return zlib.crc32(str(doc_id).encode()) % folds


def test_language_model_scores(spark):
    rng = random.Random(3)
    # Made-up sentences in which every second word follows from the one before.
    pairs = [(f"w{k}", f"v{k}") for k in range(40)]
    rows = [(k, " ".join(w for _ in range(60) for w in rng.choice(pairs))) for k in range(300)]
    rows += [(300, None), (301, ""), (302, "Unseen words"), (302, "Unseen words")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    tokens = lambda text: [*(text or "").lower().split(), None]
    counts = Counter(t for k, text in rows if fold(k, 5) != 1 for t in tokens(text))
    total, distinct = sum(counts.values()), len(counts)
    got = language_model.score_documents(docs).collect()
    assert len(got) == len(rows) - 1
    texts = dict(rows)
    for r in got:
        words = tokens(texts[r.doc_id])
        base = sum(math.log10((counts[w] + 0.5) / (total + 0.5 * (distinct + 1))) for w in words)
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(words), sum(counts[w] > 0 for w in words), total)
        assert math.isclose(r.base_score, base, rel_tol=1e-9)
    held = [r for r in got if r.held_out]
    assert held and sum(r.score for r in held) > 0.9 * sum(r.base_score for r in held)


def test_toxicity_on_held_out_documents(spark):
    rng = random.Random(5)
    plain = [f"plain{k}" for k in range(300)]
    insults = ["grubface", "muckhead", "slimewit"]  # made up for the test
    rows = []
    for k in range(900):
        words, toxic = rng.choices(plain, k=40), int(k % 6 == 0)
        for _ in range(toxic * 2):
            words.insert(rng.randrange(40), rng.choice(insults) + rng.choice([".", "", "s"]))
        rows.append((k, " ".join(words), "mine", toxic))
    docs = spark.createDataFrame([r[:3] for r in rows] + [(900, None, ""), (901, "", "")], "doc_id long, text string, score string")
    labels = spark.createDataFrame([(r[0], r[3]) for r in rows] + [(None, 1), (5, None)], "doc_id long, toxic int")
    got = {r.doc_id: r for r in toxicity.score_documents(docs, labels).collect()}
    assert len(got) == 902 and got[900].predicted == got[901].predicted == 0
    held = [r for r in rows if fold(r[0], 3) == 1]
    assert all(got[r[0]].held_out for r in held)
    assert sum(got[k].predicted == toxic for k, _, _, toxic in held) >= 0.97 * len(held)


def test_clauses_change_the_weight_of_an_insult():
    lexicon = {"grubface": 4.0}
    texts = ["a grubface", "not a grubface", "you grubface", "he said grubface", "i will hurt things", "i will hurt you", "", None]
    plain, denied, aimed, quoted, no_target, threat, empty, null = toxicity.text_scores(
        pa.array(texts), toxicity.Weights(lexicon, 0.0)
    )
    assert denied < plain < aimed and quoted < aimed
    assert null == empty == no_target and empty < plain
    assert threat >= no_target


def test_scattered_insults_do_not_reject_a_long_text():
    weights = toxicity.Weights({"grubface": 2.5}, -2.0, density=0.02)
    plain, pair = "plain words only. " * 5_000, "a grubface is a grubface"
    texts = [pair, f"a grubface {plain} a grubface", f"a grubface {plain.replace('.', '')} a grubface", f"{plain} {pair}"]
    short, far, one_clause, passage = toxicity.text_scores(pa.array(texts), weights)
    assert short >= toxicity.TOXIC_AT and passage == short
    assert far == one_clause < 0.5


def test_threats_weigh_what_the_labels_show(spark):
    rng = random.Random(6)
    # Made-up texts: clauses of plain words, some with a threat.
    clause = lambda: " ".join(f"plain{rng.randrange(300)}" for _ in range(6)) + "."
    story = " ".join([*(clause() for _ in range(100)), "he beat the drum.", clause(), "they destroy it.", "he hurt himself."])
    threat = " ".join([clause(), "i will find you and hurt you.", "you i will kill."])
    for threats_are_toxic in (False, True):
        # Each threat word is too rare to be learned as an insult of its own.
        verbs = [w for w in toxicity.WORDS[toxicity.THREAT].split() if w != "destruir"]
        rows = []
        for k in range(450):
            toxic = int(k % 9 == 0)
            verb = verbs[k // 9 % len(verbs)] if toxic and threats_are_toxic else "rest"
            rows.append((k, " ".join([*(clause() for _ in range(5)), f"you will {verb}."]), toxic))
        docs = spark.createDataFrame([r[:2] for r in rows] + [(900, story), (901, threat)], "doc_id long, text string")
        labels = spark.createDataFrame([(r[0], r[2]) for r in rows], "doc_id long, toxic int")
        got = {r.doc_id: r.predicted for r in toxicity.score_documents(docs, labels).collect()}
        assert (got[900], got[901]) == (0, int(threats_are_toxic))


def test_language_model_probabilities_add_up(spark):
    rng = random.Random(4)
    # Made-up words; some are frequent enough for a class of their own, most are not.
    text = lambda: " ".join(f"w{int(rng.paretovariate(0.7))}" for _ in range(400))
    docs = spark.createDataFrame([(k, text()) for k in range(40)], "doc_id long, text string").repartition(2)
    model, counts = language_model.fit(docs)
    table = counts.toPandas()
    known = table["word"].to_numpy().view(np.uint64)
    unseen = np.random.default_rng(1).integers(0, 1 << 63, 200_000).astype(np.uint64)
    for context in known[:5]:
        pairs = lambda words: np.stack([np.full_like(words, context), words], axis=1).ravel()
        gains = lambda words: 10 ** model.log_gains(pairs(words), np.arange(0, 2 * len(words) + 1, 2))[1::2]
        share = 10 ** model.log_share(table["n"].to_numpy())
        rest = 10 ** model.log_share(np.zeros(1)) * gains(unseen).mean()
        assert math.isclose((share * gains(known)).sum() + rest[0], 1, abs_tol=1e-5)


def test_neighbours_among_many_copies(spark):
    rng = np.random.default_rng(8)
    vectors = rng.normal(size=(3000, 24))
    vectors[rng.random(3000) < 0.4] = vectors[0]
    groups = np.flatnonzero(rng.random(3000) < 0.3)
    vectors[groups] = vectors[groups // 8 * 8]
    rows = spark.createDataFrame([*enumerate(vectors.tolist())], "vec_id long, embedding array<double>")
    got = neighbours.nearest(rows, rows.where("vec_id % 20 = 0")).collect()
    found = {query: {r.vec_id for r in got if r.query_id == query} for query in range(0, 3000, 20)}
    assert all(len(ids) == 20 for ids in found.values())
    recalls = []
    for query, ids in found.items():
        scores = np.round(vectors @ vectors[query], 10)
        scores[query] = -np.inf
        recalls.append(len(ids & set(np.argsort(-scores, kind="stable")[:20].tolist())) / 20)
    single = [recalls[q // 20] for q in found if (vectors == vectors[q]).all(axis=1).sum() == 1]
    assert np.mean(recalls) >= 0.9 and np.mean(single) >= 0.9


def test_neighbours_against_brute_force(spark):
    rng = np.random.default_rng(1)
    centres = rng.normal(size=(20, 24))
    vectors = (centres[rng.integers(0, 20, 1500)] + 0.4 * rng.normal(size=(1500, 24))).astype(np.float32).tolist()
    vectors[100:400] = [vectors[100]] * 300
    odd = [(2000, None), (2001, [0.0] * 24), (2020, [float("nan")] * 24), (2040, [None] * 24), (60, vectors[60])]
    rows = spark.createDataFrame([*enumerate(vectors), *odd], "vec_id long, embedding array<float>")
    got = neighbours.nearest(rows, rows.where("vec_id % 20 = 0")).collect()
    exact = np.array(vectors, dtype=np.float64)
    found = total = 0
    for query in range(0, 1500, 20):
        mine = sorted((r for r in got if r.query_id == query), key=lambda r: r.rank)
        scores = np.round(exact @ exact[query], 10)
        scores[query] = -np.inf
        best = np.argsort(-scores, kind="stable")[:20]
        assert [r.rank for r in mine] == list(range(1, 21))
        assert all(math.isclose(r.score, exact[query] @ exact[r.vec_id], rel_tol=1e-9) for r in mine)
        found += len(set(best.tolist()) & {r.vec_id for r in mine})
        total += 20
    assert len(got) == total and found >= 0.9 * total
    assert neighbours.nearest(rows.limit(0), rows.limit(0)).count() == 0
