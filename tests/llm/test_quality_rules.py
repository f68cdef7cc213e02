"""Rules learnt from invented good and bad texts hold on texts not seen before."""

import random

import pytest

from stationflow.llm import quality_rules


def invented(n, seed):
    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        words = ["".join(rnd.choices("aeioulmnrst", k=rnd.randint(2, 9))) for _ in range(80)]
        kind = i % 4
        text = {0: " ".join(words).upper() + "!!", 1: " | ".join(words)}.get(kind, " ".join(words))
        rows.append((i, text, int(kind > 1)))
    return rows


@pytest.fixture(scope="module")
def model(spark):
    rows = invented(400, 1)
    return quality_rules.fit_rules(
        spark.createDataFrame([r[:2] for r in rows], "doc_id long, text string"),
        spark.createDataFrame([(r[0], r[2]) for r in rows], "doc_id long, quality int"),
        held_out_fold=(5, 0))


def test_held_out_texts(spark, model):
    docs = spark.createDataFrame([(r[1], r[2], "x") for r in invented(200, 2)],
                                 "text string, label int, statistics string")
    got = quality_rules.score_quality(docs, model).collect()
    assert sum(r.good == (r.label == 1) for r in got) >= 195
    assert all(0 <= r.quality <= 1 and r.statistics == "x" for r in got)


def test_odd_texts_have_a_score(spark, model):
    docs = spark.createDataFrame([(t,) for t in (None, "", "  ", "word " * 100_000)], "text string")
    got = quality_rules.score_quality(docs, model).collect()
    assert len(got) == 4 and all(0 <= r.quality <= 1 for r in got)
    assert got[0].quality == got[1].quality


@pytest.mark.parametrize("quality, good", [(1, True), (0, False)])
def test_one_kind_of_label(spark, quality, good):
    docs = spark.createDataFrame([(1, "a"), (2, "b")], "doc_id long, text string")
    labels = spark.createDataFrame([(1, quality), (2, quality)], "doc_id long, quality int")
    model = quality_rules.fit_rules(docs, labels)
    assert {r.good for r in quality_rules.score_quality(docs, model).collect()} == {good}


def test_paths_of_a_forest():
    text = """RandomForestClassificationModel: uid=x, numTrees=1
  Tree 0 (weight 1.0):
    If (feature 0 <= 2.5)
     If (feature 2 <= 0.1)
      Predict: 0.0
     Else (feature 2 > 0.1)
      Predict: 1.0
    Else (feature 0 > 2.5)
     Predict: 1.0
"""
    assert set(quality_rules.tree_paths(text)) == {
        (("words", "<=", 2.5),), (("upper", "<=", 0.1), ("words", "<=", 2.5)),
        (("upper", ">", 0.1), ("words", "<=", 2.5)), (("words", ">", 2.5),)}
