"""How many tokens each text has, without keeping the tokens.

Batches are cut by bytes, not by rows, and every text is split at white space, where this
kind of tokenizer never joins two tokens. Each distinct word of a batch is encoded once and
its length is added up per text, so a text of any length costs no more memory than its
batch. A null or empty text has 0 tokens; other columns are not read.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from copperline.llm.words import slices

BATCH_BYTES = 16 << 20
KNOWN_WORDS = 500_000


@lru_cache(maxsize=2)
def _loaded(path: str) -> tuple[Tokenizer, dict[str, int]]:
    """A tokenizer and the lengths of words met earlier by this Python process."""
    return Tokenizer.from_file(path), {}


def _word_lengths(words: pa.Array, path: str) -> np.ndarray:
    tokenizer, known = _loaded(path)
    texts = words.to_pylist()
    missing = [w for w in texts if w not in known]
    encoded = tokenizer.encode_batch_fast(missing, add_special_tokens=False)
    fresh = dict(zip(missing, map(len, encoded)))
    lengths = [known[w] if w in known else fresh[w] for w in texts]
    if len(known) < KNOWN_WORDS:
        known.update(fresh)
    return np.array(lengths, dtype=np.int64)


def text_lengths(texts: pa.Array, path: str) -> np.ndarray:
    """Number of tokens of each text."""
    split = pc.ascii_split_whitespace(pc.fill_null(texts, ""))
    bounds = np.asarray(split.offsets, dtype=np.int64)
    words = split.values.slice(bounds[0], bounds[-1] - bounds[0]).dictionary_encode()
    # A full stop or comma after an ASCII letter is a token of its own: count it apart, so
    # that a word is encoded once however it is punctuated.
    stopped = pc.match_substring_regex(words.dictionary, "^[A-Za-z]+[.,]$")
    bare = pc.if_else(stopped, pc.utf8_slice_codeunits(words.dictionary, 0, -1), words.dictionary)
    bare = bare.dictionary_encode()
    lengths = _word_lengths(bare.dictionary, path)[bare.indices.to_numpy()]
    lengths = lengths + np.asarray(stopped).astype(np.int64)
    totals = np.zeros(len(words) + 1, dtype=np.int64)
    np.cumsum(lengths[words.indices.to_numpy()], out=totals[1:])
    return totals[bounds[1:] - bounds[0]] - totals[bounds[:-1] - bounds[0]]


def count_tokens(documents: DataFrame, tokenizer_path: str, limit: int = 2048) -> DataFrame:
    """doc_id, n_bytes, n_tokens and over_limit (more than `limit` tokens) of every document.

    The tokenizer must drop white space between words; texts are encoded as the tokenizers
    library does by default, without begin, end or padding tokens.
    """

    def lengths(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, limit=BATCH_BYTES):
            texts = pc.fill_null(batch["text"], "")
            n_tokens = text_lengths(texts, tokenizer_path)
            yield pa.RecordBatch.from_arrays(
                [
                    batch["doc_id"],
                    pc.binary_length(texts).cast(pa.int64()),
                    pa.array(n_tokens),
                    pa.array(n_tokens > limit),
                ],
                names=["doc_id", "n_bytes", "n_tokens", "over_limit"],
            )

    return documents.select("doc_id", "text").mapInArrow(
        lengths, "doc_id long, n_bytes long, n_tokens long, over_limit boolean"
    )
