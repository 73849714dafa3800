"""Corpus operators against brute force on small invented texts, odd rows included."""

import os
import random
import re
import tracemalloc
from collections import Counter

import pyarrow as pa
import pytest
from sentencepiece import SentencePieceProcessor
from sentencepiece import sentencepiece_model_pb2 as model_pb2
from tokenizers import Tokenizer

from copperline.llm import (
    decontamination,
    license_scan,
    line_dedup,
    near_duplicates,
    pieces,
    repeated_strings,
    token_counts,
    words,
)

SCHEMA = "doc_id long, text string, lang string, score string"


def invented(seed: int, n: int, vocabulary: int = 400) -> str:
    rng = random.Random(seed)
    words = ["".join(random.Random(k).choices("abcdefgh", k=5)) for k in range(vocabulary)]
    return " ".join(rng.choice(words) for _ in range(n))


def edited(text: str, seed: int, changes: int) -> str:
    words, rng = text.split(), random.Random(seed)
    for _ in range(changes):
        words[rng.randrange(len(words))] = f"x{rng.randrange(999)}"
    return " ".join(words)


@pytest.fixture(scope="module")
def texts() -> list[str | None]:
    """Invented texts: copies, near copies, shared passages, empty, null and long ones."""
    base = [invented(k, 40 + 13 * k) for k in range(12)]
    near = [edited(base[k % 12], 100 + k, k % 5) for k in range(36)]
    passage = invented(77, 60)
    mixed = [f"{invented(200 + k, 20)}\n{passage}\n{invented(300 + k, 20)}" for k in range(6)]
    odd = [None, None, "", "", " \n\t ", "one", "One", "two words", "\n\n", "é" * 700, invented(9, 9000), "aaaa" * 90]
    return base + near + mixed + odd


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(k, t, "en", "kept") for k, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA).repartition(5).cache()


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def lowered(text: str) -> str:
    return re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")


@pytest.mark.parametrize("size, percent", [(3, 90), (5, 80)])
def test_near_duplicate_groups(docs, texts, size, percent, monkeypatch):
    monkeypatch.setattr(near_duplicates, "BLOCK", 3)
    sets = []
    for text in texts:
        words = re.findall(r"[^\x20\x09-\x0D]+", lowered(text))
        count = max(1, len(words) - size + 1) if words else 0
        sets.append({tuple(words[k : k + size]) for k in range(count)})
    group = list(range(len(sets)))
    for _ in sets:
        for a, x in enumerate(sets):
            for b, y in enumerate(sets[:a]):
                if x and y and 100 * len(x & y) >= percent * len(x | y):
                    group[a] = group[b] = min(group[a], group[b])
    got = near_duplicates.near_duplicate_groups(docs, size, percent).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == {
        k: (len(s), g) for k, (s, g) in enumerate(zip(sets, group))
    }


def test_near_duplicates_of_nothing(nothing):
    assert near_duplicates.near_duplicate_groups(nothing).collect() == []


def test_slices_give_memory_back_at_the_end(monkeypatch):
    released = []
    pool = type("Pool", (), {"release_unused": lambda self: released.append(True)})()
    monkeypatch.setattr(words.pa, "default_memory_pool", lambda: pool)
    batch = pa.RecordBatch.from_pydict({"text": ["ab", "cd", "efghi"]})
    got = []
    for part in words.slices([batch], limit=4):
        assert not released
        got.append(part["text"].to_pylist())
    assert got == [["ab", "cd"], ["efghi"]] and released == [True]


def test_repeated_strings(docs, texts):
    data = [(t or "").encode() for t in texts]
    counts = Counter(d[k : k + 200] for d in data for k in range(len(d) - 199))
    got = {r.doc_id: r for r in repeated_strings.remove_repeated_strings(docs).collect()}
    for k, d in enumerate(data):
        gone = set()
        for start in range(len(d) - 199):
            if counts[d[start : start + 200]] > 1:
                gone.update(range(start, start + 200))
        assert bytes(got[k].text) == bytes(b for n, b in enumerate(d) if n not in gone)
        assert got[k].n_spans == sum(n - 1 not in gone for n in gone)


def test_repeated_strings_of_long_and_periodic_texts(spark):
    """All texts are made up: one longer than the parts that are read at once, rows of few characters."""
    long = invented(5, 60_000, 60_000)
    rows = ["=" * 900 + long[:150], "=" * 700 + "ab" * 300, long, "x" + long[262_000:262_500], "y" + long[-200:], "y" + long[:199]]
    docs = spark.createDataFrame([(k, t, "", "") for k, t in enumerate(rows)], SCHEMA)
    got = {r.doc_id: (r.n_removed, r.n_spans) for r in repeated_strings.remove_repeated_strings(docs).collect()}
    assert got == {0: (900, 1), 1: (1300, 1), 2: (700, 2), 3: (500, 1), 4: (200, 1), 5: (0, 0)}


def test_repeated_strings_store_little_of_texts_without_repeats(spark, scratch):
    rows = [(k, invented(1000 + k, 3000), "", "") for k in range(40)]
    before = spark.conf.get("copperline.warehouse.dir", None)
    spark.conf.set("copperline.warehouse.dir", scratch)
    try:
        got = repeated_strings.remove_repeated_strings(spark.createDataFrame(rows, SCHEMA)).collect()
    finally:
        if before is None:
            spark.conf.unset("copperline.warehouse.dir")
        else:
            spark.conf.set("copperline.warehouse.dir", before)
    assert [r.n_removed for r in got] == [0] * len(rows)
    stored = sum(os.path.getsize(f"{folder}/{f}") for folder, _, files in os.walk(scratch) for f in files)
    assert stored < sum(len(text) for _, text, *_ in rows) / 10


def test_known_repeats_of_long_texts_take_little_memory():
    rows = [{"name": k, "text_key": k, "at": 7, "n": 100_000, "bytes": b""} for k in range(100)]
    kinds = {"name": pa.int64(), "text_key": pa.int64(), "at": pa.int32(), "n": pa.int32(), "bytes": pa.binary()}
    batch = pa.RecordBatch.from_pylist(rows, pa.schema(kinds))
    tracemalloc.start()
    try:
        got = [r for b in repeated_strings._compared(iter([batch]), 200) for r in b.to_pylist()]
        assert tracemalloc.get_traced_memory()[1] < 10_000_000
    finally:
        tracemalloc.stop()
    assert got == [{"text_key": k, "at": 7, "n": 100_000} for k in range(100)]


def test_line_dedup_keeps_the_first_of_each_passage(docs, texts):
    got = {r.doc_id: r for r in line_dedup.remove_repeated_lines(docs).collect()}
    assert len(got) == len(texts)
    passage = invented(77, 60)
    holders = [k for k, t in enumerate(texts) if t and passage in t]
    assert [k for k in holders if passage in got[k].text] == holders[:1]
    first = {}
    for k, text in enumerate(texts):
        first.setdefault(text, k)
        repeated = bool(text) and len(text) >= line_dedup.RUN_BYTES and first[text] < k
        if repeated:
            assert got[k].text == ""
        elif k not in holders:
            assert (got[k].text, got[k].n_removed_lines, got[k].score) == (text, 0, "kept")


def test_runs_extend_to_both_sides(spark):
    long = [invented(k, 25) for k in range(3)]
    run = ["short a", long[0], "short b", long[1], "short c"]
    rows = [(1, "\n".join(["start", *run, "end"]), "", ""), (2, "\n".join(["other", *run, long[2]]), "", "")]
    got = line_dedup.remove_repeated_lines(spark.createDataFrame(rows, SCHEMA)).orderBy("doc_id").collect()
    assert got[0].text == rows[0][1]
    assert got[1].text == f"other\n{long[2]}"


def repeated_lines(texts: list[str], size: int) -> list[set[int]]:
    """For each text, its lines in runs of `size` bytes and more that stand earlier."""
    seen, gone = set(), []
    for text in texts:
        lines = text.split("\n")
        gone.append(set())
        for start in range(len(lines)):
            for stop in range(start + 1, len(lines) + 1):
                run = tuple(lines[start:stop])
                if sum(map(len, run)) + len(run) < size:
                    continue
                if run in seen:
                    gone[-1].update(range(start, stop))
                seen.add(run)
    return gone


@pytest.mark.parametrize("words", [12, 5, 2])
def test_runs_are_removed_whatever_stands_around_them(spark, words):
    rng = random.Random(words)
    # Few distinct lines in random order: most runs first stand among other lines.
    lines = [f"{k} {invented(k, words)}" for k in range(40)]
    rows = [(k, "\n".join(rng.choices(lines, k=rng.randrange(1, 25))), "", "") for k in range(150)]
    texts = [text for _, text, _, _ in rows]
    got = line_dedup.remove_repeated_lines(spark.createDataFrame(rows, SCHEMA)).orderBy("doc_id").collect()
    always = repeated_lines(texts, line_dedup.RUN_BYTES)
    possible = repeated_lines(texts, line_dedup.GRAM_BYTES)
    for row, text, least, most in zip(got, texts, always, possible):
        kept = Counter(row.text.split("\n"))
        split = text.split("\n")
        assert not kept - Counter(line for k, line in enumerate(split) if k not in least) - Counter([""])
        assert not Counter(line for k, line in enumerate(split) if k not in most) - kept


def test_token_counts(docs, texts):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    special = ["<|endoftext|> A<|ENDOFTEXT|> x.", "don't stop, it's 1,000.5 ΑΣ. İ", "日本語。 é ́a"]
    tokenizer = Tokenizer.from_file(path)
    all_texts = [t or "" for t in texts] + special
    want = [len(e.ids) for e in tokenizer.encode_batch(all_texts, add_special_tokens=False)]
    assert token_counts.text_lengths(pa.array(all_texts), path).tolist() == want
    got = {r.doc_id: r for r in token_counts.count_tokens(docs, path).collect()}
    assert [got[k].n_tokens for k in range(len(texts))] == want[: len(texts)]
    assert all(r.over_limit == (r.n_tokens > 2048) for r in got.values())


ODD_TEXTS = [" ", "  a  b", "\n\n x\n", "<s> hi </s>", "emoji 😀 \x00 tab\tx", "▁▁ a▁b", "日本語テキスト 。", "a" * 3000]


def test_pieces_match_the_sentencepiece_library(docs, texts):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    assert pieces.parity_gaps(path, [t or "" for t in texts] + ODD_TEXTS) == []
    got = pieces.encode_documents(docs, path).collect()
    assert len(got) == len(texts) and all(r.round_trip and r.n_pieces == len(r.piece_ids) for r in got)


def test_unigram_models_match_too(tmp_path):
    model = model_pb2.ModelProto()
    model.trainer_spec.model_type = pieces.UNIGRAM
    model.trainer_spec.byte_fallback = True
    model.normalizer_spec.add_dummy_prefix = True
    model.normalizer_spec.remove_extra_whitespaces = False
    model.normalizer_spec.name = "identity"
    rows = [("<unk>", 0, 2), ("<s>", 0, 3), ("</s>", 0, 3)] + [(f"<0x{k:02X}>", 0, 6) for k in range(256)]
    rows += [("▁", -3, 1), ("▁a", -2, 1), ("ab", -2.5, 1), ("b", -4, 1), ("a", -4.1, 1), ("▁abb", -7, 1), ("ba", -3.3, 1)]
    for piece, score, kind in rows:
        model.pieces.add(piece=piece, score=score, type=kind)
    path = tmp_path / "small.model"
    path.write_bytes(model.SerializeToString())
    assert SentencePieceProcessor(model_file=str(path)).encode("abba")
    assert pieces.parity_gaps(str(path), ["abba ab", "a  b", "babab abbab", "", "ab b a"]) == []


def test_license_phrases(spark, docs, texts):
    odd = [
        "Released under the MIT License.", "Apache\nLicense apache-license, GNU General Public License",
        "cc by", "cc-bye", "mit", "Apache licenSe", "gnu general public", "mit license mit license",
    ]
    rows = [(k, t, "", "") for k, t in enumerate(odd)]
    got = {r.doc_id: r for r in license_scan.scan_licenses(spark.createDataFrame(rows, SCHEMA)).collect()}
    for k, text in enumerate(odd):
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered(text))
        found = [
            (n, label)
            for phrase, label in license_scan.PHRASES.items()
            for n in range(len(words))
            if words[n : n + len(phrase.split())] == phrase.split()
        ]
        starts = [n for n, _ in found] or [None]
        assert (got[k].n_words, got[k].n_base) == (len(words), len(found))
        assert (got[k].first_word, got[k].last_word) == (min(starts), max(starts))
        assert got[k].base_labels == ",".join(sorted({label for _, label in found}))
    assert license_scan.scan_licenses(docs).where("labels = '' and n_base = 0 and score < 1").count() == len(texts)


def test_changed_notice_is_still_found(spark):
    notice = next(t for t, label in license_scan.NOTICES.items() if label == "mit-notice").split()
    changed = " ".join([*notice[:8], "really", *notice[8:15], *notice[16:]])
    row = license_scan.scan_licenses(spark.createDataFrame([(1, changed, "", "")], SCHEMA)).first()
    assert (row.labels, row.base_labels) == ("mit-notice", "")


def test_scattered_notice_words_are_no_notice(spark):
    rows = [
        (1, "licensed under x under cc x cc by x by nc x nc 4 x 4 0", "", ""),
        (2, "Licensed under CC BY-NC 4.0", "", ""),
        (3, "licensed under the cc by nc 4 0. " * 3, "", ""),
    ]
    got = {r.doc_id: r.labels for r in license_scan.scan_licenses(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert got == {1: "cc-by", 2: "cc-by,cc-by-nc-4.0", 3: "cc-by,cc-by-nc-4.0"}


def test_benchmark_overlaps(spark, docs):
    item = invented(500, 30)
    words = item.split()
    changed = [w if k % 11 else "other" for k, w in enumerate(words)]
    rows = [(1, f"{invented(1, 50)} {item} x"), (2, " ".join(["a", *changed, "b"])), (3, " ".join(words[:9])), (4, None)]
    texts = spark.createDataFrame(rows, "doc_id long, text string")
    tests = spark.createDataFrame([(7, item), (7, item), (8, None), (9, ""), (10, "too short")], "item_id long, text string")
    got = {(r.doc_id, r.item_id): r for r in decontamination.benchmark_overlaps(texts, tests).collect()}
    assert set(got) == {(1, 7), (2, 7)}
    assert (got[1, 7].first_word, got[1, 7].cover, got[2, 7].first_word) == (50, 1.0, 1)
    assert decontamination.benchmark_overlaps(docs, tests).count() == 0


def test_words_around_a_hit_count_too(spark):
    words = invented(501, 40).split()
    changed = [f"other{k}" if k >= 8 and k % 4 == 3 else w for k, w in enumerate(words)]
    texts = [(1, " ".join(["a", "b", *changed, "c"])), (2, " ".join(words[10:])), (3, " ".join(["a", *words[:20]]))]
    docs = spark.createDataFrame(texts, "doc_id long, text string")
    tests = spark.createDataFrame([(7, " ".join(words))], "item_id long, text string")
    got = decontamination.benchmark_overlaps(docs, tests).orderBy("doc_id").collect()
    assert [(r.doc_id, r.first_word, r.n_matched, r.item_words) for r in got] == [(1, 2, 32, 40), (2, -10, 30, 40)]


def test_short_items_are_found_whole(spark):
    texts = [(1, "so: Seven times eight?"), (2, "seven times nine eight"), (3, "eight"), (4, f"{invented(1, 30)} times eight")]
    docs = spark.createDataFrame(texts, "doc_id long, text string")
    items = [(1, "seven times eight"), (2, "times eight"), (3, "Eight!"), (4, invented(1, 30)), (5, "?")]
    tests = spark.createDataFrame(items, "item_id long, text string")
    got = decontamination.benchmark_overlaps(docs, tests).collect()
    assert {(r.doc_id, r.item_id, r.first_word) for r in got} == {
        (1, 1, 1), (1, 2, 2), (1, 3, 3), (2, 3, 3), (3, 3, 0), (4, 2, 30), (4, 3, 31), (4, 4, 0)
    }
    assert all(r.cover == 1 for r in got)
