"""The stages from raw documents to sequences keep, drop and cut what they should."""

import pytest
from pyspark.sql import functions as F

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, good string"
WORDS = [f"w{i}" for i in range(400)]


def documents(spark, texts):
    rows = [(i, t, "en", "s", len(t or ""), "own") for i, t in texts]
    return spark.createDataFrame(rows, SCHEMA)


def test_one_of_each_group_stays(spark):
    text = " ".join(WORDS)
    docs = documents(spark, [(5, text), (3, text), (3, text), (9, text + " more"), (7, "other " * 9),
                             (None, text), (8, None), (10, "")])
    kept = corpus_pipeline.drop_near_copies(spark, docs, "")
    assert kept.columns == docs.columns
    assert sorted(str(r.doc_id) for r in kept.collect()) == ["3", "7", "8", "None"]


def test_repeated_passages_go_and_columns_stay(spark):
    docs = documents(spark, [(1, " ".join(WORDS[:30])), (2, "new " + " ".join(WORDS[:30])), (3, None)])
    cut = corpus_pipeline.cut_repeated_passages(spark, docs, "")
    assert cut.columns == docs.columns
    assert [(r.doc_id, r.text, r.n_chars, r.good) for r in cut.orderBy("doc_id").collect()] == [
        (1, " ".join(WORDS[:30]), len(" ".join(WORDS[:30])), "own"), (2, "new", 3, "own"),
        (3, "", 0, "own")]


@pytest.mark.parametrize("stage", [s for _, s in corpus_pipeline.STAGES[:4]])
def test_filters_return_whole_documents(spark, small_dir, stage):
    docs = spark.read.parquet(f"{small_dir}/documents.parquet")
    kept = stage(spark, docs, small_dir)
    assert kept.columns == docs.columns
    assert docs.count() / 2 < kept.count() <= docs.count()
    assert kept.join(docs, "doc_id", "left_anti").count() == 0
    assert stage(spark, docs.limit(0), small_dir).count() == 0


def test_run_packs_what_the_stages_keep(spark, small_dir):
    pieces = corpus_pipeline.run(spark, small_dir)
    spans = {}
    for r in pieces.select("doc_id", "start", "length", "doc_tokens").collect():
        spans.setdefault((r.doc_id, r.doc_tokens), []).append((r.start, r.length))
    assert spans
    for (_, tokens), parts in spans.items():
        ends = [s + n for s, n in sorted(parts)]
        assert [s for s, _ in sorted(parts)] == [0, *ends[:-1]] and ends[-1] == tokens
    folders = pieces.select(F.regexp_extract(F.input_file_name(), r"/length=(\d+)/", 1).alias("folder"),
                            F.octet_length("ids").alias("size")).distinct().collect()
    assert len(folders) > 1 and all(r.folder == str(r.size // 4) for r in folders)
