"""Judging text quality by a sparse ensemble of readable rules.

Shallow trees are grown over statistics of labelled texts.  Every path in them is
a rule, a conjunction of comparisons.  A logistic model with a lasso penalty keeps
the few rules that matter, and these compile to plain column expressions.
"""

from __future__ import annotations

import operator
import re
import string
from typing import NamedTuple

import pandas as pd
from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from stationflow.llm.labels import labelled_sample

#: Most labelled documents that the rules are learnt from.
MAX_SAMPLE = 20_000
TREES, DEPTH, LASSO, SEED = 20, 3, 0.001, 17

STATISTICS = ["words", "word_length", "upper", "digits", "symbols", "bars", "marks", "lines",
              "distinct", "repeated", "symbol_words"]


class Rule(NamedTuple):
    """A conjunction of (statistic, "<=" or ">", bound), and its weight."""
    terms: tuple[tuple[str, str, float], ...]
    weight: float


class RuleModel(NamedTuple):
    """Log-odds of good quality: the intercept and the weights of the rules that hold."""
    intercept: float
    rules: tuple[Rule, ...]


_UPPER, _DIGITS = string.ascii_uppercase.encode(), string.digits.encode()
_SYMBOLS = b"#$%&*+<=>@[\\]^_`{}~|"
_MARKS = b"!?"


def describe(text: str | None) -> tuple[float, ...]:
    """The statistics of one text; counts become shares of its bytes or words."""
    data = (text or "").encode("utf-8")
    words, size = data.split(), max(1, len(data))
    n = max(1, len(words))
    share = lambda chars: (len(data) - len(data.translate(None, chars))) / size
    # A word that ends like "word%%%".
    symbol_ends = sum(data.count(2 * bytes([c]) + b" ") for c in b"#$%&*") / n
    return (float(len(words)), sum(map(len, words)) / n, share(_UPPER), share(_DIGITS),
            share(_SYMBOLS), data.count(b"|") / n, share(_MARKS), data.count(b"\n") / n,
            len(set(words)) / n, sum(map(operator.eq, words, words[1:])) / n, symbol_ends)


@F.pandas_udf(StructType([StructField(s, DoubleType()) for s in STATISTICS]))
def text_statistics(texts: pd.Series) -> pd.DataFrame:
    """The statistics of each text; those of a null text are those of an empty one."""
    return pd.DataFrame([describe(t) for t in texts], columns=STATISTICS)


def tree_paths(debug_string: str) -> list[tuple[tuple[str, str, float], ...]]:
    """Every path from a root to a node below it, in the trees of an MLlib forest."""
    paths, path = {}, []
    for line in debug_string.splitlines():
        if line.lstrip().startswith("Tree "):
            path, base = [], len(line) - len(line.lstrip()) + 2
        elif m := re.match(r"( *)(?:If|Else) \(feature (\d+) (<=|>) (\S+)\)", line):
            depth = len(m[1]) - base
            path = path[:depth] + [(STATISTICS[int(m[2])], m[3], float(m[4]))]
            paths[tuple(sorted(path))] = None
    return list(paths)


def _holds(terms: tuple[tuple[str, str, float], ...], statistics: str) -> Column:
    held = F.lit(True)
    for name, sign, bound in terms:
        value = F.col(f"`{statistics}`.{name}")
        held = held & (value <= bound if sign == "<=" else value > bound)
    return held


def fit_rules(docs: DataFrame, labels: DataFrame, max_rows: int = MAX_SAMPLE,
              held_out_fold: tuple[int, int] | None = None) -> RuleModel:
    """Learn ``labels.quality`` (1: good) from at most ``max_rows`` labelled documents.

    Documents of ``held_out_fold`` are never learnt from.  With labels of one kind
    only, or none, the model has no rules and its intercept leans to that kind.
    """
    sample = labelled_sample(docs, labels, "quality", max_rows, held_out_fold) \
        .select("label", text_statistics("text").alias("s")).persist()
    try:
        seen = {r.label: r["count"] for r in sample.groupBy("label").count().collect()}
        if len(seen) < 2:
            return RuleModel({0: -4.0, 1: 4.0}.get(next(iter(seen), None), 0.0), ())
        table = VectorAssembler(inputCols=STATISTICS, outputCol="x") \
            .transform(sample.select("label", "s.*"))
        forest = RandomForestClassifier(labelCol="label", featuresCol="x", numTrees=TREES,
                                        maxDepth=DEPTH, seed=SEED).fit(table)
        paths = tree_paths(forest.toDebugString)
        if not paths:
            return RuleModel({True: 4.0, False: -4.0}[seen.get(1, 0) >= seen.get(0, 0)], ())
        held = sample.select("label", *[_holds(p, "s").cast("double").alias(f"r{i}")
                                        for i, p in enumerate(paths)])
        rules = VectorAssembler(inputCols=[f"r{i}" for i in range(len(paths))], outputCol="x") \
            .transform(held).select("label", "x")
        fitted = LogisticRegression(labelCol="label", featuresCol="x", elasticNetParam=1.0,
                                    regParam=LASSO, standardization=False).fit(rules)
    finally:
        sample.unpersist()
    kept = tuple(Rule(p, float(w)) for p, w in zip(paths, fitted.coefficients) if w)
    return RuleModel(float(fitted.intercept), kept)


def quality_score(model: RuleModel, statistics: str) -> Column:
    """Probability of good quality, from a column of statistics."""
    odds = F.lit(model.intercept)
    for rule in model.rules:
        odds = odds + F.when(_holds(rule.terms, statistics), rule.weight).otherwise(0.0)
    return 1 / (1 + F.exp(-odds))


def score_quality(docs: DataFrame, model: RuleModel, keep_at: float = 0.3) -> DataFrame:
    """Every document with ``quality`` (0 to 1) and ``good`` (quality of ``keep_at`` or more).

    ``docs`` needs ``text``, the only column that the score depends on; all columns
    stay, but for ones named like the new ones.
    """
    statistics = "statistics"
    while statistics in docs.columns:
        statistics += "_"
    scored = docs.withColumn(statistics, text_statistics("text")) \
        .withColumn("quality", quality_score(model, statistics))
    return scored.withColumn("good", F.col("quality") >= keep_at).drop(statistics)
