"""Packing keeps every token exactly once, in sequences of one document each."""

from array import array

import pytest

from stationflow.llm import packing

TEXTS = [(1, "Plain words, twice: plain words."), (2, None), (3, ""), (4, "word " * 5000),
         (4, "word " * 5000), (None, "no id"), (5, "Éa\tñ x  y\n\nz <|endoftext|> it's 12 a<|endoftext|>b"),
         (6, "İstanbul ΣΑΣ ΣΑΣ. é <|ENDOFTEXT|>")]


@pytest.fixture(scope="module")
def vocabulary():
    return packing.default_tokenizer("word_bpe_49k.json")


def test_pieces_restore_each_document(spark, vocabulary):
    from tokenizers import Tokenizer
    tokenizer = Tokenizer.from_file(vocabulary)
    docs = spark.createDataFrame([(i, t, "x", 0) for i, t in TEXTS],
                                 "doc_id long, text string, ids string, length int")
    rows = packing.pack_documents(docs, vocabulary, max_length=256).collect()
    assert len({r.sequence_id for r in rows}) == len(rows)
    assert all(r.offset == 0 and r.length & (r.length - 1) == 0 and r.length <= 256
               and len(r.ids) == 4 * r.length for r in rows)
    for doc_id, text in TEXTS:
        expected = tokenizer.encode(text or "", add_special_tokens=False).ids + [1]
        own = sorted((r.start, r.ids) for r in rows if r.doc_id == doc_id)
        copies = sum(i == doc_id for i, _ in TEXTS)
        got = array("I", b"".join(ids for _, ids in own[::copies])).tolist()
        assert got == expected
        assert {r.doc_tokens for r in rows if r.doc_id == doc_id} == {len(expected)}


def test_lengths_are_the_binary_form():
    assert list(packing.binary_pieces(13, 8)) == [(0, 8), (8, 4), (12, 1)]
    assert list(packing.binary_pieces(20, 8)) == [(0, 8), (8, 8), (16, 4)]


def test_no_documents(spark, vocabulary):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert packing.pack_documents(empty, vocabulary).count() == 0


def test_length_must_be_a_power_of_two(spark, vocabulary):
    with pytest.raises(ValueError):
        packing.pack_documents(spark.createDataFrame([], "doc_id long, text string"),
                               vocabulary, max_length=100)
