"""The corpus pipeline's stages on odd rows, and decoding of its result. All texts are made up."""

import os

import pytest

import corpus_pipeline
from copperline.llm.pieces import decode_documents

MODEL = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
CLEAN = "The river runs past the old mill and under the stone bridge to the sea, number {}."


@pytest.fixture()
def folder(spark, scratch):
    texts = [(k, CLEAN.format(k) + f" It was day {k * 7} of year {k * 11}.") for k in range(6)]
    rows = [*texts, (90, None), (91, ""), (92, " \n\t "), (93, texts[0][1])]
    docs = spark.createDataFrame([(k, t, 0.5, None) for k, t in rows], "doc_id long, text string, score double, predicted string")
    docs.write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([(1, 1, 0)], "doc_id long, quality int, toxic int").write.parquet(f"{scratch}/labels.parquet")
    spark.createDataFrame([(1, None)], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    return scratch, docs


def test_documents_keep_their_columns_and_empty_ones_go(spark, folder):
    path, docs = folder
    encoded = corpus_pipeline.run(spark, path)
    assert encoded.columns[:4] == docs.columns
    rows = {r["doc_id"]: r for r in encoded.collect()}
    assert set(rows) == set(range(6))
    assert {(r["score"], r["predicted"], r["round_trip"]) for r in rows.values()} == {(0.5, None, True)}
    back = {r["doc_id"]: r["text"] for r in decode_documents(encoded, MODEL).collect()}
    assert back == {k: r["text"] for k, r in rows.items()}


def test_no_documents(spark, folder):
    path, docs = folder
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs.where("false"), path).count() == 0
