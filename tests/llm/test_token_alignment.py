"""Token alignment against both libraries' own encodings of whole texts, and the perfect hash."""

import os
from collections import Counter

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from copperline.llm.perfect_hash import PerfectHash
from copperline.llm.token_alignment import align_documents, byte_level_bytes

FOLDER = os.environ["TOKENIZER_DIR"]
PATHS = os.path.join(FOLDER, "byte_bpe_50k.json"), os.path.join(FOLDER, "piece_bpe_32k.model")


def _ends(tokens):
    return np.cumsum([len(t) for t in tokens]).tolist()


def by_whole_texts(documents):
    first, second = Tokenizer.from_file(PATHS[0]), SentencePieceProcessor(model_file=PATHS[1])
    first.encode_special_tokens = True
    byte_of, links, rows = byte_level_bytes(), {}, {}
    for doc, text in documents:
        a = first.encode(" " + (text or ""), add_special_tokens=False).ids if text else []
        b = second.encode(text) if text else []
        bytes_a = [bytes(byte_of[c] for c in first.id_to_token(i)) for i in a]
        bytes_b = [
            bytes([int(p[3:5], 16)]) if second.is_byte(i) else p.replace("▁", " ").encode()
            for i, p in ((i, second.id_to_piece(i)) for i in b)
        ]
        if not text or {b"".join(bytes_a), b"".join(bytes_b)} != {(" " + text).encode()}:
            a, b, bytes_a, bytes_b = [], [], [], []
        at_a, at_b = ({e: k for k, e in enumerate(_ends(t))} for t in (bytes_a, bytes_b))
        both = sorted(at_a.keys() & at_b.keys())
        links[doc] = [(a[at_a[e]], b[at_b[e]]) for e in both]
        groups, x, y = [], 0, 0
        for e in both:
            groups.append(f"{','.join(map(str, a[x:at_a[e] + 1]))}|{','.join(map(str, b[y:at_b[e] + 1]))}")
            x, y = at_a[e] + 1, at_b[e] + 1
        rows[doc] = [len(a), len(b), len(both), len(both), ";".join(groups)]
    counts, most = Counter(pair for found in links.values() for pair in found), {}
    for (_, b), n in counts.items():
        most[b] = max(most.get(b, 0), n)
    for doc, found in links.items():
        best = sum(counts[pair] == most[pair[1]] for pair in found)
        rows[doc][4:4] = [best, sum(counts[pair] for pair in found)]
    return sorted((doc, *row) for doc, row in rows.items())


TEXTS = [
    None, "", " ", "  two  spaces ", "a", "\n\nlines\r\n of\ttext ", "Größe façade naïve Ærø ÁÁ Á", "日本語 のテキスト　全角",
    "a b  c\u0085 d", "it's we'll 1234567 3.14!!! (x)", "marker ▁ in a text", "<|endoftext|> <s> </s> <unk> <0x41>",
    "emoji 👩‍👩‍👧 ok", "x" * 5000, "word " * 3000, "é decomposed", "\x00 nul \x1c sep", "a  b   c    d", "repeat", "repeat",
]


def test_equals_the_libraries_on_whole_texts(spark):
    documents = list(enumerate(TEXTS))
    got = align_documents(spark.createDataFrame(documents, "doc_id long, text string").repartition(3), *PATHS)
    rows = sorted((*r[:-1], bytes(r[-1]).decode()) for r in got.collect())
    assert rows == by_whole_texts(documents)


def test_empty_table(spark):
    nothing = spark.createDataFrame([], "doc_id long, text string, n_a int")
    assert align_documents(nothing, *PATHS).count() == 0


@pytest.mark.parametrize("size", [0, 1, 2, 1000, 50_000])
def test_numbers_are_perfect_and_minimal(size):
    keys = np.unique(np.random.default_rng(size).integers(0, 2**63, size, dtype=np.uint64))
    numbers = PerfectHash(keys).numbers(keys)
    assert sorted(numbers.tolist()) == list(range(len(keys)))


def test_other_keys_are_refused():
    with pytest.raises(KeyError):
        PerfectHash(np.arange(5, dtype=np.uint64)).numbers(np.array([9], dtype=np.uint64))
