"""Grading toxic documents by cumulative-link ordinal regression on the words they use.

P(grade > k) = logistic(w . x - cut[k]): the weights w are shared by all grades and
only the cuts differ, so grades stay ordered.  x marks which words of a small
vocabulary a document holds; the vocabulary is chosen from the labelled sample.
"""

from __future__ import annotations

import string
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stationflow.llm.labels import labelled_sample

#: Most labelled documents that a model is fitted on.
MAX_SAMPLE = 20_000
#: Most words that get a weight.
MAX_WORDS = 1_000
#: Fewest sampled documents a word must occur in, and fewest of each thousand.
MIN_DOCS, MIN_PER_THOUSAND = 5, 1
#: Least chi-square of a telling word: chance alone gives it to one word in a million.
MIN_SURPRISE = 24
#: Expected grade from which a document counts as toxic.
REJECT_AT = 0.5

_TO_LETTERS = bytes.maketrans(
    (string.ascii_uppercase + string.punctuation + string.digits).encode(),
    (string.ascii_lowercase + " " * (len(string.punctuation) + 10)).encode())


class SeverityModel(NamedTuple):
    """A weight per word and the ascending cuts between grades 0, 1, 2, ..."""
    weights: dict[bytes, float]
    cuts: tuple[float, ...]


def letter_words(text: str | None) -> set[bytes]:
    """The distinct words of a text, without digits and punctuation and with A-Z lower-cased."""
    return set((text or "").encode("utf-8").translate(_TO_LETTERS).split())


def copy_mark(words: set[bytes]) -> str:
    """The same text for most near copies of a text: a hash of three of its longer words."""
    rare = sorted(xxhash.xxh64_intdigest(w) for w in words if len(w) > 6)[:3]
    return xxhash.xxh64_hexdigest(repr(rare or sorted(words)[:3]))


def telling_words(sample: DataFrame) -> list[bytes]:
    """Words whose share of toxic documents stands out most (by chi-square), best first.

    Near copies count once, lest every word of a much-copied text seem telling.
    """

    def words(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            found = [letter_words(t) for t in rows["text"]]
            yield pd.DataFrame({"mark": [copy_mark(w) for w in found],
                                "words": [list(w) for w in found], "toxic": rows["label"] > 0})

    single = sample.mapInPandas(words, "mark string, words array<binary>, toxic boolean") \
        .groupBy("mark").agg(F.max_by("words", F.size("words")).alias("words"),
                             F.max("toxic").cast("int").alias("toxic")).persist()
    try:
        n, rate = single.agg(F.count("*"), F.avg("toxic")).first()
        if not 0 < (rate or 0) < 1:
            return []
        surprise = (F.col("k") - F.col("n") * rate) ** 2 / (F.col("n") * rate * (1 - rate))
        top = single.select("toxic", F.explode("words").alias("word")).groupBy("word") \
            .agg(F.count("*").alias("n"), F.sum("toxic").alias("k")) \
            .where(F.col("n") >= max(MIN_DOCS, n * MIN_PER_THOUSAND // 1000)) \
            .select("word", surprise.alias("chi2")).where(F.col("chi2") >= MIN_SURPRISE) \
            .orderBy(F.desc("chi2"), "word").limit(MAX_WORDS).collect()
    finally:
        single.unpersist()
    return [bytes(r.word) for r in top]


def _logistic(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))


def fit_ordinal(x: np.ndarray, grades: np.ndarray, ridge: float = 0.1,
                steps: int = 400) -> tuple[np.ndarray, np.ndarray]:
    """Weights and cuts of greatest penalised likelihood, by gradient steps with momentum.

    ``grades`` are 0 to K, each occurring.  The first cut is free and each further
    one lies an exponential above the one before, which keeps them in order.
    """
    n, top = len(x), int(grades.max())
    above = np.array([(grades > k).mean() for k in range(top)])
    cuts = np.log((1 - above) / above)
    state = np.concatenate([np.zeros(x.shape[1]), cuts[:1], np.log(np.diff(cuts) + 1e-3)])
    mean, square = np.zeros_like(state), np.zeros_like(state)
    for t in range(1, steps + 1):
        w, first, gaps = state[:x.shape[1]], state[x.shape[1]], np.exp(state[x.shape[1] + 1:])
        cuts = first + np.concatenate([[0.0], np.cumsum(gaps)])
        p = _logistic((x @ w)[:, None] - cuts)
        p = np.concatenate([np.ones((n, 1)), p, np.zeros((n, 1))], axis=1)
        rows = np.arange(n)
        upper, lower = p[rows, grades], p[rows, grades + 1]
        chance = np.maximum(upper - lower, 1e-12)
        d_upper, d_lower = upper * (1 - upper) / chance, -lower * (1 - lower) / chance
        by_cut = np.zeros((n, top + 2))
        by_cut[rows, grades] = -d_upper
        by_cut[rows, grades + 1] -= d_lower
        by_cut = by_cut[:, 1:-1].sum(0)
        later = np.cumsum(by_cut[::-1])[::-1]
        slope = np.concatenate([x.T @ (d_upper + d_lower) - ridge * w, later[:1],
                                later[1:] * gaps]) / n
        mean, square = 0.9 * mean + 0.1 * slope, 0.99 * square + 0.01 * slope ** 2
        state = state + 0.1 * (mean / (1 - 0.9 ** t)) / (np.sqrt(square / (1 - 0.99 ** t)) + 1e-8)
    w, first, gaps = state[:x.shape[1]], state[x.shape[1]], np.exp(state[x.shape[1] + 1:])
    return w, first + np.concatenate([[0.0], np.cumsum(gaps)])


def severity_grades(toxic: np.ndarray, density: np.ndarray) -> np.ndarray:
    """0 for clean documents, 2 for toxic ones with more telling words than most, else 1."""
    if not toxic.any():
        return np.zeros(len(toxic), dtype=int)
    return toxic * (1 + (density > np.median(density[toxic > 0])))


def fit_severity(docs: DataFrame, labels: DataFrame, max_rows: int = MAX_SAMPLE) -> SeverityModel:
    """Learn severity from ``labels.toxic`` on at most ``max_rows`` labelled documents.

    Labels tell toxic from clean; toxic documents are parted into two grades by how
    many of the vocabulary's words they use.  Without both kinds of label the model
    has no words and finds nothing toxic.
    """
    sample = labelled_sample(docs, labels, "toxic", max_rows).persist()
    try:
        words = telling_words(sample)
        if not words:
            return SeverityModel({}, (40.0,))
        place = {w: i for i, w in enumerate(words)}

        def held(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for rows in batches:
                yield pd.DataFrame({
                    "toxic": (rows["label"] > 0).astype("int32"),
                    "words": [sorted(place[w] for w in letter_words(t) if w in place)
                              for t in rows["text"]]})

        found = sample.mapInPandas(held, "toxic int, words array<int>").toPandas()
    finally:
        sample.unpersist()
    x = np.zeros((len(found), len(words)), dtype=np.float32)
    for i, at in enumerate(found["words"]):
        x[i, np.asarray(at, dtype=int)] = 1
    toxic = found["toxic"].to_numpy()
    leaning = np.array([x[toxic > 0, j].mean() > x[toxic == 0, j].mean()
                        for j in range(len(words))])
    w, cuts = fit_ordinal(x, severity_grades(toxic, x[:, leaning].sum(1)))
    return SeverityModel(dict(zip(words, map(float, w))), tuple(map(float, cuts)))


def severity(text: Column, model: SeverityModel) -> Column:
    """Expected grade of a text, from 0 to the number of cuts.

    A null or empty text holds no words and gets the grade of a text without any
    word of the vocabulary.
    """
    weights, cuts = model.weights, np.array(model.cuts)
    known = frozenset(weights)

    @F.pandas_udf("double")
    def expected(texts: pd.Series) -> pd.Series:
        total = np.array([sum(sorted(map(weights.__getitem__, letter_words(t) & known)))
                          for t in texts], dtype=float)
        return pd.Series(_logistic(total[:, None] - cuts).sum(1))

    return expected(text)


def grade_documents(docs: DataFrame, model: SeverityModel,
                    reject_at: float = REJECT_AT) -> DataFrame:
    """Every document with ``severity`` and ``toxic`` (severity of ``reject_at`` or more).

    ``docs`` needs ``text``; all columns stay, but for ones named like the new ones.
    """
    graded = docs.withColumn("severity", severity(F.col("text"), model))
    return graded.withColumn("toxic", F.col("severity") >= reject_at)
