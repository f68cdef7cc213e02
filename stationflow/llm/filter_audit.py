"""How the filters of a corpus interact: what each of them removes, in every order of running.

The filters that have run so far are a state, and running one more leads along an edge
to the next state.  What an edge removes depends on the state alone and not on the order
that led there.  So documents are counted once by the set of filters they fail, and then
once per edge.  Counting the orders that reach a state and those that leave it gives
every edge its weight in the Shapley value; the steps of a single order are read from the
same edges.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from itertools import permutations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Orders to report grow with the factorial of the number of filters.
MOST_FILTERS = 7
BLANKS = r"[\x20\x09-\x0D]+"


def orders_through_edges(n: int) -> list[tuple[int, int, int]]:
    """(state, filter, number of orders) for every edge that applies a filter to a state.

    A state is a bit mask of the filters applied.
    """
    reaching, leaving = [0] * (1 << n), [0] * (1 << n)
    reaching[0] = leaving[-1] = 1
    edges = [(state, f) for state in range(1 << n) for f in range(n) if not state >> f & 1]
    for state, f in edges:
        reaching[state | 1 << f] += reaching[state]
    for state, f in reversed(edges):
        leaving[state] += leaving[state | 1 << f]
    return [(state, f, reaching[state] * leaving[state | 1 << f]) for state, f in edges]


def steps_of_orders(names: Sequence[str]) -> list[tuple[str, int, int, int]]:
    """(order, step from 1, state before the step, filter) of every order of the filters."""
    return [("".join(names[f] for f in order), i + 1, sum(1 << g for g in order[:i]), f)
            for order in permutations(range(len(names))) for i, f in enumerate(order)]


def text_failures(text: Column) -> dict[str, Column]:
    """Conditions under which a text fails; a null text is an empty one.

    A: fewer than 100 words.  B: under 80 % of the words are distinct.  C: over 10 % of the
    characters are capitals A-Z.  D: it holds one of ``#$%&*|``.
    """
    text = F.coalesce(text.cast("string"), F.lit(""))
    words = F.array_remove(F.split(text, BLANKS), "")
    capitals = F.length(text) - F.length(F.regexp_replace(text, "[A-Z]+", ""))
    return {"A": F.size(words) < 100,
            "B": 100 * F.size(F.array_distinct(words)) < 80 * F.size(words),
            "C": 100 * capitals > 10 * F.length(text),
            "D": text.rlike("[#$%&*|]")}


def count_failures(docs: DataFrame, failures: Mapping[str, Column], part: Column,
                   outcomes: DataFrame) -> DataFrame:
    """Documents by ``part``, ``failed`` and outcomes: how many (``n``) fail the same filters.

    ``failed`` has a bit for each of ``failures``, in their order, and then one for copies:
    documents whose text is that of a document of smaller id.  A null text is an empty one,
    and documents without an id come last.  ``outcomes`` has ``doc_id`` and flags; documents
    without a row there have no flag set.
    """
    flags = [c for c in outcomes.columns if c != "doc_id"]
    known = outcomes.groupBy("doc_id").agg(*[F.max(F.coalesce(c, F.lit(False))).alias(c)
                                             for c in flags])
    failed = sum((F.when(c, 1 << i).otherwise(0) for i, c in enumerate(failures.values())), F.lit(0))
    digest = F.unhex(F.sha2(F.coalesce(F.col("text").cast("string"), F.lit("")), 256))
    rows = docs.select("doc_id", part.alias("part"), failed.alias("failed"), digest.alias("digest")) \
        .join(known, "doc_id", "left").fillna(False, flags)
    # A text's copies are counted before they meet, so a very frequent text is no burden.
    alike = ["digest", "part", "failed", *flags]
    least = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "n")
    texts = rows.groupBy("doc_id", *alike).agg(F.count("*").alias("n")) \
        .groupBy(*alike).agg(F.sum("n").alias("n"), F.min(least).alias("least"))
    first = F.min("least").over(Window.partitionBy("digest"))
    is_first = (F.col("least.unnamed") == first["unnamed"]) \
        & F.col("least.doc_id").eqNullSafe(first["doc_id"])
    originals = F.when(is_first, F.col("least.n")).otherwise(0)
    copy = F.lit(1 << len(failures))
    return texts.withColumn("originals", originals).select("part", *flags, F.explode(F.array(
        F.struct("failed", F.col("originals").alias("n")),
        F.struct(F.col("failed").bitwiseOR(copy).alias("failed"),
                 (F.col("n") - F.col("originals")).alias("n")))).alias("c")) \
        .select("part", *flags, "c.failed", "c.n") \
        .groupBy("part", *flags, "failed").agg(F.sum("n").alias("n"))


def audit_orders(counts: DataFrame, names: Sequence[str], flags: Sequence[str]) -> DataFrame:
    """What every step of every order of the filters does, per part.

    ``counts`` is as ``count_failures`` returns it, with a bit of ``failed`` for each of
    ``names``.  Returns part, filter_order, step, and numbers of documents: kept after the
    step, removed by it, redundant (failing it, but removed before), unique_fails (failing
    no other filter), ``<flag>_lost`` for each flag (removed by it with the flag set), and
    shapley: what the step's filter removes, summed over all orders.  A part has all its
    rows even where nothing is removed; without documents there are none.
    """
    if len(names) > MOST_FILTERS:
        raise ValueError(f"at most {MOST_FILTERS} filters can be audited in all orders")
    spark, failed = counts.sparkSession, F.col("failed")
    edges = F.explode(F.array(*[F.struct(F.lit(s).alias("state"), F.lit(f).alias("filter"),
                                         F.lit(1 << f).alias("alone"), F.lit(w).alias("orders"))
                                for s, f, w in orders_through_edges(len(names))]))
    fails = failed.bitwiseAND(F.col("alone")) != 0
    here = failed.bitwiseAND(F.col("state")) == 0

    def documents(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("n")).otherwise(0))

    done = counts.select("*", edges.alias("edge")).select("part", *flags, "failed", "n", "edge.*") \
        .groupBy("part", "state", "filter", "alone", "orders").agg(
            documents(here & ~fails).alias("kept"), documents(here & fails).alias("removed"),
            documents(~here & fails).alias("redundant"),
            documents(failed == F.col("alone")).alias("unique_fails"),
            *[documents(here & fails & F.col(c)).alias(f"{c}_lost") for c in flags])
    valued = done.withColumn("shapley", F.sum(F.col("removed") * F.col("orders"))
                             .over(Window.partitionBy("part", "filter")))
    steps = spark.createDataFrame(steps_of_orders(names),
                                  "filter_order string, step int, state int, filter int")
    return valued.join(F.broadcast(steps), ["state", "filter"]).select(
        "part", "filter_order", "step", "kept", "removed", "redundant", "unique_fails",
        *[f"{c}_lost" for c in flags], "shapley")


def audit_text_filters(docs: DataFrame, labels: DataFrame, part: str = "lang") -> DataFrame:
    """Audit the four text checks and the removal of exact copies (E) over whole documents.

    ``docs`` needs ``doc_id``, ``text`` and the column named by ``part`` (null: empty);
    ``labels`` needs ``doc_id``, ``quality`` and ``toxic``.
    """
    failures = text_failures(F.col("text"))
    outcomes = labels.select("doc_id", (F.col("quality") == 1).alias("good"),
                             (F.col("toxic") == 1).alias("toxic"))
    counts = count_failures(docs, failures, F.coalesce(F.col(part).cast("string"), F.lit("")), outcomes)
    return audit_orders(counts, [*failures, "E"], ["good", "toxic"])
