"""Piece ids equal those of the vocabulary's own library, and texts come back whole."""

import random

import pytest
from pyspark.sql import functions as F

from stationflow.llm import pieces
from stationflow.llm.packing import default_tokenizer

TEXTS = ["Plain words, twice: plain words.", None, "", "   ", " a  b\nc\t日本𓀀 ", "x" * 30_000,
         "ab" * 10_000 + " é", "<s> </s><0x0A><unk>", "\r\n\x00", "it's 3.14..., (see) http://a.b/c"]


@pytest.fixture(scope="module")
def model():
    return default_tokenizer("piece_bpe_32k.model")


def test_round_trip_and_library_ids(spark, model):
    from sentencepiece import SentencePieceProcessor
    own = SentencePieceProcessor(model_file=model)
    rnd = random.Random(4)
    texts = TEXTS + ["".join(rnd.choices("abcdeth inorsé,.'12\n", k=40)) for _ in range(300)]
    rows = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, text string") \
        .withColumn("ids", pieces.encode_pieces(F.col("text"), model)) \
        .withColumn("back", pieces.decode_pieces(F.col("ids"), model)).collect()
    assert len(rows) == len(texts)
    for r in rows:
        assert r.ids == own.encode(r.text or "")
        assert r.back == (r.text or "")


def test_no_rows_and_null_ids(spark, model):
    empty = spark.createDataFrame([], "text string")
    assert empty.select(pieces.encode_pieces(F.col("text"), model)).count() == 0
    nulls = spark.createDataFrame([(None,), ([],)], "ids array<int>")
    assert [r[0] for r in nulls.select(pieces.decode_pieces(F.col("ids"), model)).collect()] == ["", ""]
