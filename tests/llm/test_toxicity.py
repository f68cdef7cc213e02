"""Severity grades on invented texts: 'grobble' and 'snark' stand in for insults."""

import random

import numpy as np
import pytest

from stationflow.llm import toxicity


def invented(n, seed):
    rnd = random.Random(seed)
    plain = ["".join(rnd.choices("aeioulmnrst", k=rnd.randint(3, 8))) for _ in range(400)]
    rows = []
    for i in range(n):
        words, bad = rnd.choices(plain, k=60), (0, 0, 0, 1, 4)[i % 5]
        for _ in range(bad):
            words[rnd.randrange(60)] = rnd.choice(["grobble", "Snark,", "GROBBLES!"])
        rows.append((i, " ".join(words), int(bad > 0), bad))
    return rows


@pytest.fixture(scope="module")
def model(spark):
    rows = invented(600, 1)
    docs = spark.createDataFrame([r[:2] for r in rows] + [(-1, None)], "doc_id long, text string")
    labels = spark.createDataFrame([(r[0], r[2]) for r in rows] + [(-1, 1), (None, 1), (5000, None)],
                                   "doc_id long, toxic int")
    return toxicity.fit_severity(docs, labels)


def test_held_out_texts(spark, model):
    rows = invented(300, 2)
    docs = spark.createDataFrame([(r[1], r[3], True) for r in rows],
                                 "text string, bad int, toxic boolean")
    got = toxicity.grade_documents(docs, model).collect()
    assert len(got) == 300
    assert np.mean([r.toxic == (r.bad > 0) for r in got]) > 0.97
    mean = lambda bad: np.mean([r.severity for r in got if r.bad == bad])
    assert mean(0) < mean(1) < mean(4)
    assert list(model.cuts) == sorted(model.cuts) and len(model.cuts) == 2


def test_odd_texts(spark, model):
    texts = [None, "", " \n", "grobble " * 200_000, "?!"]
    docs = spark.createDataFrame([(t,) for t in texts], "text string")
    assert [r.toxic for r in toxicity.grade_documents(docs, model).collect()] == \
        [False, False, False, True, False]


def test_without_labels_nothing_is_toxic(spark):
    docs = spark.createDataFrame([(1, "grobble")], "doc_id long, text string")
    empty = spark.createDataFrame([], "doc_id long, toxic int")
    model = toxicity.fit_severity(docs, empty)
    assert not toxicity.grade_documents(docs, model).first().toxic
    assert toxicity.grade_documents(docs.limit(0), model).count() == 0


def test_slopes_are_those_of_the_likelihood():
    rnd = np.random.default_rng(3)
    x = rnd.normal(size=(4000, 2))
    hidden = x @ np.array([2.0, -1.0]) + rnd.logistic(size=4000)
    grades = (hidden > 0).astype(int) + (hidden > 2)
    w, cuts = toxicity.fit_ordinal(x, grades)
    assert np.allclose(w, [2, -1], atol=0.2) and np.allclose(cuts, [0, 2], atol=0.2)
