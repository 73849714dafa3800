"""SentencePiece models run by the tokenizers library: encoding, decoding and parity.

The model file's protobuf gives the vocabulary, scores, normaliser and byte fallback, from
which an equal tokenizer is rebuilt. Spaces are written as the marker U+2581; a marker is
put before each text when the model asks for it.

Texts are cut wherever two neighbouring characters never adjoin within a piece (between
words, and before most punctuation): no piece can span such a place, so the cuts encode as
the whole text does. Each distinct cut is encoded once a batch. Models that alter white
space or have no byte fallback encode whole texts. A null text is read as empty and has no
pieces.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from sentencepiece import sentencepiece_model_pb2 as model_pb2
from tokenizers import Tokenizer, models, normalizers

from copperline.llm.storage import extended
from copperline.llm.words import slices, utf8_bytes

MARKER = "▁"
BATCH_BYTES = 4 << 20
KNOWN_WORDS = 200_000
UNIGRAM, BPE = 1, 2
UNKNOWN, BYTE = 2, 6


def _merges(pieces: list[str], scores: list[float]) -> list[tuple[str, str]]:
    """Every way to join two pieces into a third, best joined piece first."""
    rank = {piece: k for k, piece in enumerate(pieces)}
    found = []
    for piece, score in zip(pieces, scores):
        for cut in range(1, len(piece)):
            left, right = piece[:cut], piece[cut:]
            if left in rank and right in rank:
                found.append((-score, rank[piece], rank[left], rank[right], left, right))
    return [(left, right) for *_, left, right in sorted(found)]


def _joined_bytes(pieces: list[str]) -> np.ndarray:
    """Which byte may follow which within a text that a single piece covers."""
    joined = np.zeros((256, 256), dtype=bool)
    for text in (*pieces, *(p.replace(MARKER, " ") for p in pieces)):
        data = np.frombuffer(text.encode(), dtype=np.uint8)
        joined[data[:-1], data[1:]] = True
    joined[:, 0x80:0xC0] = True  # the later bytes of one character
    mark = MARKER.encode()
    joined[0x20, mark[0]] = joined[mark[-1], 0x20] = True
    return joined.ravel()


class PieceModel:
    """A SentencePiece model file as a tokenizers-library backend."""

    def __init__(self, path: str):
        proto = model_pb2.ModelProto()
        with open(path, "rb") as file:
            proto.ParseFromString(file.read())
        self.pieces = [p.piece for p in proto.pieces]
        kinds = np.array([p.type for p in proto.pieces])
        self.add_prefix = proto.normalizer_spec.add_dummy_prefix
        fallback = bool((kinds == BYTE).any())
        unknown = int(np.flatnonzero(kinds == UNKNOWN)[0])
        if proto.trainer_spec.model_type == BPE:
            plain = [(p.piece, p.score) for p in proto.pieces if p.type in (1, 4)]
            model = models.BPE(
                {piece: k for k, piece in enumerate(self.pieces)},
                _merges([p for p, _ in plain], [s for _, s in plain]),
                unk_token=self.pieces[unknown],
                fuse_unk=True,
                byte_fallback=fallback,
            )
        elif proto.trainer_spec.model_type == UNIGRAM:
            scores = [(p.piece, p.score) for p in proto.pieces]
            model = models.Unigram(scores, unk_id=unknown, byte_fallback=fallback)
        else:
            raise ValueError("only unigram and BPE models have a tokenizers backend")
        steps = []
        if proto.normalizer_spec.precompiled_charsmap:
            steps.append(normalizers.Precompiled(proto.normalizer_spec.precompiled_charsmap))
        if proto.normalizer_spec.remove_extra_whitespaces:
            steps += [normalizers.Strip(), normalizers.Replace(" {2,}", " ")]
        self.joined = _joined_bytes(self.pieces) if fallback and not steps else None
        self.tokenizer = Tokenizer(model)
        self.tokenizer.normalizer = normalizers.Sequence(
            [*steps, normalizers.Replace(" ", MARKER)]
        )
        surfaces = []
        for piece, kind in zip(self.pieces, kinds):
            if kind == BYTE:
                surfaces.append(bytes([int(piece[1:-1], 16)]))
            elif kind == UNKNOWN:
                surfaces.append(proto.trainer_spec.unk_surface.encode())
            else:
                surfaces.append(b"" if kind == 3 else piece.replace(MARKER, " ").encode())
        self.surfaces = pa.array(surfaces, pa.large_binary())
        self._known: dict[str, np.ndarray] = {}

    def _encode_cuts(self, cuts: list[str]) -> list[np.ndarray]:
        known = self._known
        missing = [c for c in cuts if c not in known]
        encoded = self.tokenizer.encode_batch_fast(missing, add_special_tokens=False)
        fresh = {c: np.array(e.ids, dtype=np.int32) for c, e in zip(missing, encoded)}
        ids = [known[c] if c in known else fresh[c] for c in cuts]
        if len(known) < KNOWN_WORDS:
            known.update(fresh)
        return ids

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All piece ids, and where each text's ids start and the last one's end."""
        texts = pc.fill_null(texts.cast(pa.large_string()), "")
        if self.add_prefix:
            some = pc.greater(pc.binary_length(texts), 0)
            space, nothing = (pa.scalar(x, pa.large_string()) for x in (" ", ""))
            texts = pc.if_else(some, pc.binary_join_element_wise(space, texts, nothing), texts)
        data, bounds = utf8_bytes(texts)
        starts = bounds[:-1][bounds[:-1] < bounds[1:]]
        if self.joined is not None and len(data):
            opens = np.ones(len(data), dtype=bool)
            opens[1:] = ~self.joined[data[:-1].astype(np.uint16) * 256 + data[1:]]
            opens[starts] = True
            starts = np.flatnonzero(opens)
        cuts = pa.LargeStringArray.from_buffers(
            len(starts), pa.py_buffer(np.append(starts, len(data)).astype(np.int64)), pa.py_buffer(data)
        ).dictionary_encode()
        encoded = self._encode_cuts(cuts.dictionary.to_pylist())
        sizes = np.array([len(e) for e in encoded], dtype=np.int64)
        flat = np.concatenate([*encoded, np.zeros(0, dtype=np.int32)])
        begins = np.cumsum(sizes) - sizes
        order = cuts.indices.to_numpy()
        ends = np.concatenate([[0], np.cumsum(sizes[order])])
        ids = flat[np.repeat(begins[order] - ends[:-1], sizes[order]) + np.arange(ends[-1])]
        return ids, ends[np.searchsorted(starts, bounds)]

    def decode(self, ids: np.ndarray, bounds: np.ndarray) -> pa.Array:
        """The texts that the ids stand for, as UTF-8 bytes, without the marker put before them."""
        _, offsets, data = self.surfaces.take(pa.array(ids)).buffers()
        at = np.frombuffer(offsets, dtype=np.int64)[: len(ids) + 1][bounds]
        if self.add_prefix and len(ids):
            some = at[:-1] < at[1:]
            data = pa.py_buffer(np.delete(np.frombuffer(data, dtype=np.uint8), at[:-1][some]))
            at = at - np.concatenate([[0], np.cumsum(some)])
        return pa.LargeBinaryArray.from_buffers(
            pa.large_binary(), len(bounds) - 1, [None, pa.py_buffer(at.astype(np.int64)), data]
        )


@lru_cache(maxsize=2)
def load(path: str) -> PieceModel:
    return PieceModel(path)


def parity_gaps(path: str, texts: list[str]) -> list[str]:
    """Those of `texts` that the sentencepiece library encodes otherwise."""
    ids, bounds = load(path).encode(pa.array(texts, pa.string()))
    expected = SentencePieceProcessor(model_file=path).encode(texts, num_threads=1)
    return [t for t, a, b, e in zip(texts, bounds, bounds[1:], expected) if ids[a:b].tolist() != e]


def encode_documents(documents: DataFrame, model_path: str) -> DataFrame:
    """Every document with all its columns, its piece ids and whether they decode to its text.

    Adds `piece_ids` (array<int>, empty for a null or empty text), `n_pieces` and
    `round_trip`; columns of these names in the input are replaced.
    """
    added = ["piece_ids", "n_pieces", "round_trip"]
    kept = documents.drop(*added)

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = load(model_path)
        for batch in slices(batches, limit=BATCH_BYTES):
            ids, bounds = model.encode(batch["text"])
            texts = pc.fill_null(batch["text"].cast(pa.large_binary()), b"")
            columns = [
                pa.ListArray.from_arrays(pa.array(bounds.astype(np.int32)), pa.array(ids)),
                pa.array(np.diff(bounds)),
                pc.equal(model.decode(ids, bounds), texts),
            ]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, *columns], names=[*batch.schema.names, *added]
            )

    fields = "piece_ids array<int>, n_pieces long, round_trip boolean"
    return kept.mapInArrow(encoded, extended(kept, fields))


def decode_documents(encoded: DataFrame, model_path: str) -> DataFrame:
    """Every row with its other columns and, as `text`, what its `piece_ids` stand for.

    Null or no ids give an empty text; a `text` column in the input is replaced.
    """
    kept = encoded.drop("text")

    def decoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = load(model_path)
        for batch in batches:
            sizes = np.asarray(pc.fill_null(pc.list_value_length(batch["piece_ids"]), 0), dtype=np.int64)
            texts = model.decode(batch["piece_ids"].flatten().to_numpy(), np.concatenate([[0], np.cumsum(sizes)]))
            yield pa.RecordBatch.from_arrays([*batch.columns, texts.cast(pa.binary())], names=[*batch.schema.names, "text"])

    return kept.mapInArrow(decoded, extended(kept, "text binary")).withColumn("text", F.col("text").cast("string"))
