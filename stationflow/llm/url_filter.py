"""Filtering urls by host-and-path rules and, where none fits, by language models.

Two character models of variable order are learnt, one from the urls that rules
allow and one from those they block.  A url that no rule decides is judged by
the difference of its two log-likelihoods per character, against a threshold
calibrated on urls kept out of the models.

Characters fall into 32 classes, so a model over three of them in a row is a
table of 32 ** 3 weights whatever the input's size.  It travels inside the plan,
and urls are scored where they are read, without a join or shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Weights are held and summed as whole thousandths of a nat.
SCALE = 1000
CLASSES = 32
#: How many observations of a context weigh as much as the next shorter context.
BACKOFF = 4.0
#: Width of the score bins that the threshold is chosen from, in thousandths.
BIN = 10


class Rule(NamedTuple):
    """A verdict for a host with its subdomains, and paths that start alike."""
    host: str
    path: str
    verdict: str

    @property
    def text(self) -> str:
        return self.host + self.path


class UrlModel(NamedTuple):
    """Weight of each character triple (allowed against blocked), and the threshold."""
    weights: str
    threshold: float


def lower_ascii(text: Column) -> Column:
    """Lower-case A to Z and nothing else."""
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def url_host(url: Column) -> Column:
    """What stands between the first ``://`` and the next ``/``, ``?``, ``#`` or the end."""
    return F.coalesce(lower_ascii(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)), F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def fitting_rule(host: Column, path: Column, rules: Sequence[Rule]) -> Column:
    """Text of the longest rule that fits, or null; of equally long ones the first by text."""
    ordered = sorted(rules, key=lambda r: (-len(r.text), r.text))
    fits = [F.when(((host == r.host) | host.endswith("." + r.host)) & path.startswith(r.path),
                   F.lit(r.text)) for r in ordered]
    return F.coalesce(*fits) if fits else F.lit(None).cast("string")


def rule_verdict(rule: Column, rules: Sequence[Rule]) -> Column:
    verdicts = [F.when(rule == r.text, F.lit(r.verdict)) for r in rules]
    return F.coalesce(*verdicts) if verdicts else F.lit(None).cast("string")


def _symbols(host: Column, path: Column) -> Column:
    # One character from '@' (the ends) to '_' (anything else) per class.
    text = F.translate(F.upper(F.concat(host, path)),
                       "0123456789/.-@[\\]^", "[[[[[[[[[[\\]^_____")
    return F.split(F.concat(F.regexp_replace(text, r"[^A-_]", "_"), F.lit("@")), "")


def _class(symbol: Column) -> Column:
    return F.ascii(symbol) - F.lit(64)


def _score(symbols: Column, weights: str) -> Column:
    """Thousandths of a nat per character by which the allowing model is the likelier."""
    table = F.split(F.lit(weights), ",").cast("array<int>")

    def step(state: Column, symbol: Column) -> Column:
        triple = (state["triple"] * CLASSES + _class(symbol)) % (CLASSES ** 3)
        return F.struct(triple.cast("int").alias("triple"),
                        (state["total"] + F.get(table, triple)).cast("long").alias("total"))

    start = F.struct(F.lit(0).alias("triple"), F.lit(0).cast("long").alias("total"))
    return F.aggregate(symbols, start, step, lambda s: s["total"]) / F.size(symbols)


def _triples(labelled: DataFrame) -> DataFrame:
    ends = F.array(F.lit("@"), F.lit("@"))
    rows = F.arrays_zip(F.concat(ends, "symbols").alias("a"),
                        F.concat(F.array(F.lit("@")), "symbols").alias("b"),
                        F.col("symbols").alias("c"))
    found = labelled.select("allowed", F.explode(rows).alias("t")).where("t.c is not null")
    code = (_class(F.col("t.a")) * CLASSES + _class(F.col("t.b"))) * CLASSES + _class(F.col("t.c"))
    return found.groupBy(code.alias("code")).agg(
        F.sum(F.col("allowed").cast("long")).alias("n_allow"),
        F.sum((~F.col("allowed")).cast("long")).alias("n_block"))


def _log_likelihood(n: str) -> Column:
    """Log-probability of a class after the two before it, each order backing off to the shorter."""
    a, b, c = (F.shiftright("code", 10), F.shiftright("code", 5) % CLASSES,
               F.col("code") % CLASSES)
    total = lambda *keys: F.sum(n).over(Window.partitionBy(*keys))
    p1 = (total(c) + F.lit(0.5)) / (total(F.lit(0)) + F.lit(0.5 * CLASSES))
    p2 = (total(b, c) + BACKOFF * p1) / (total(b) + F.lit(BACKOFF))
    return F.log((F.col(n) + BACKOFF * p2) / (total(a, b) + F.lit(BACKOFF)))


def fit_url_model(labelled: DataFrame) -> UrlModel:
    """Learn from rows with ``host``, ``path`` and ``allowed`` (boolean, null: not used).

    A fifth of the urls, by checksum, is kept out of the models and sets the
    threshold that best tells allowed from blocked ones (both kinds count alike).
    Without labelled urls every weight and the threshold are zero.
    """
    spark = labelled.sparkSession
    rows = labelled.where("allowed is not null").select(
        "allowed", _symbols(F.col("host"), F.col("path")).alias("symbols"),
        (F.crc32(F.concat("host", "path")) % 5 == 0).alias("kept_out"))
    counts = spark.range(CLASSES ** 3).select(F.col("id").cast("int").alias("code")) \
        .join(_triples(rows.where("not kept_out")), "code", "left") \
        .fillna(0, ["n_allow", "n_block"])
    weight = F.round(SCALE * (_log_likelihood("n_allow") - _log_likelihood("n_block"))).cast("int")
    ordered = counts.select("code", weight.alias("weight")) \
        .agg(F.sort_array(F.collect_list(F.struct("code", "weight"))).alias("all"))
    weights = ordered.select(F.concat_ws(",", F.col("all.weight").cast("array<string>"))).first()[0]

    by_bin = rows.where("kept_out") \
        .groupBy(F.floor(_score(F.col("symbols"), weights) / BIN).alias("bin")) \
        .agg(F.count_if("allowed").alias("allowed"), F.count_if(~F.col("allowed")).alias("blocked"))
    everywhere, below = Window.partitionBy(F.lit(0)), Window.partitionBy(F.lit(0)).orderBy("bin")
    share = lambda c, w: F.sum(c).over(w) / F.greatest(F.sum(c).over(everywhere), F.lit(1))
    best = by_bin.select(
        (share("blocked", below) - share("allowed", below)).alias("gain"),
        # Midway between the last bin to block and the first to allow.
        ((F.col("bin") + 1 + F.coalesce(F.lead("bin").over(below), F.col("bin") + 1)) / 2)
        .alias("cut")).orderBy(F.desc("gain"), F.abs("cut"), "cut").first()
    return UrlModel(weights, best["cut"] * BIN if best and best["gain"] > 0 else 0.0)


def judge_urls(pages: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Each page with host, path, rule, score and verdict (``allow`` or ``block``).

    ``pages`` needs ``url``; its other columns stay, except that columns named
    like the new ones are replaced.  The longest fitting rule decides; without
    one, a score at or above the model's threshold allows.  A url that is null or
    has no ``://`` has empty host and path.  Repeated urls get equal verdicts.
    """
    parsed = pages.withColumns({"host": url_host(F.col("url")), "path": url_path(F.col("url"))})
    parsed = parsed.withColumn("rule", fitting_rule(F.col("host"), F.col("path"), rules))
    verdict = rule_verdict(F.col("rule"), rules)
    model = fit_url_model(parsed.select("host", "path", (verdict == "allow").alias("allowed")))
    score = _score(_symbols(F.col("host"), F.col("path")), model.weights)
    return parsed.withColumn("score", score / SCALE).withColumn("verdict", F.coalesce(
        verdict, F.when(F.col("score") * SCALE >= model.threshold, "allow").otherwise("block")))
