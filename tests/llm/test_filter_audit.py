"""Steps of all orders equal those of removing documents one filter at a time."""

import random
from collections import Counter
from itertools import permutations

from pyspark.sql import functions as F

from stationflow.llm import filter_audit

#: Made-up texts around the edges of the checks.
TEXTS = [None, "", " \t\n", "ab " * 100, " ".join(f"w{i}" for i in range(100)),
         " ".join(f"w{i}" for i in range(99)), " ".join(f"w{i % 80}" for i in range(100)),
         " ".join(f"w{i % 79}" for i in range(100)), "ABcdefghijklmnopqrst", "ABCdefghijklmnopqrst",
         "x | y", "Ünïcode é | " * 60, "LOUD " * 200, "long text " * 20_000]


def plain_steps(rows, names):
    """(part, order, step) to counts; rows are (part, failed names, good)."""
    steps, shapley = {}, Counter()
    for order in permutations(names):
        for part in {p for p, _, _ in rows}:
            left = [r for r in rows if r[0] == part]
            for i, name in enumerate(order):
                failing = [r for r in rows if r[0] == part and name in r[1]]
                gone = [r for r in left if name in r[1]]
                left = [r for r in left if name not in r[1]]
                steps[part, "".join(order), i + 1] = [
                    len(left), len(gone), len(failing) - len(gone),
                    sum(r[1] == {name} for r in failing), sum(r[2] for r in gone)]
                shapley[part, name] += len(gone)
    return {k: (*v, shapley[k[0], k[1][k[2] - 1]]) for k, v in steps.items()}


def test_edges_carry_all_orders():
    edges = filter_audit.orders_through_edges(4)
    assert len(edges) == 4 * 2 ** 3
    for f in range(4):
        assert sum(w for _, g, w in edges if g == f) == 24


def test_steps_like_removing_documents_one_by_one(spark):
    rnd = random.Random(3)
    rows = [(rnd.choice(["x", "y"]), {n for n in "PQRS" if rnd.random() < .4}, rnd.random() < .5)
            for _ in range(60)]
    counts = spark.createDataFrame(
        [(p, sum(1 << "PQRS".index(n) for n in failed), good, 1) for p, failed, good in rows],
        "part string, failed int, good boolean, n long")
    found = filter_audit.audit_orders(counts, "PQRS", ["good"]).collect()
    assert {(r.part, r.filter_order, r.step): tuple(r[3:]) for r in found} == plain_steps(rows, "PQRS")


def test_checks_of_odd_texts(spark):
    checks = filter_audit.text_failures(F.col("text"))
    rows = spark.createDataFrame([(t,) for t in TEXTS], "text string").select(*[
        c.alias(n) for n, c in checks.items()]).collect()
    assert ["".join(n for n in "ABCD" if r[n]) for r in rows] == \
        ["A", "A", "A", "B", "", "A", "", "B", "A", "AC", "AD", "BD", "BC", "B"]


def test_copies_are_later_documents_of_equal_text(spark):
    rows = [(1, "b", None), (2, "a", "same"), (5, "a", "same"), (5, "a", "same"), (2, "b", "same"),
            (3, "b", ""), (None, "a", "same"), (None, "a", "alone"), (None, "a", "alone")]
    docs = spark.createDataFrame([(*r, 7) for r in rows], "doc_id long, lang string, text string, n int")
    outcomes = spark.createDataFrame([(5, True), (5, None), (None, True)], "doc_id long, good boolean")
    found = filter_audit.count_failures(docs, {}, F.col("lang"), outcomes).where("n > 0").collect()
    assert {(r.part, r.good, r.failed): r.n for r in found} == {
        ("b", False, 0): 2, ("b", False, 1): 1,  # id 2 twice: neither is later; null is empty
        ("a", False, 0): 3, ("a", True, 1): 2, ("a", False, 1): 1}


def test_every_part_has_all_steps(spark):
    docs = spark.createDataFrame([(1, None, "x"), (2, "de", "y")], "doc_id long, lang string, text string")
    labels = spark.createDataFrame([(1, 1, None)], "doc_id long, quality int, toxic int")
    found = filter_audit.audit_text_filters(docs, labels)
    assert found.groupBy("part").count().orderBy("part").collect() == [("", 600), ("de", 600)]
    assert found.where("part = '' and filter_order = 'EDCBA' and good_lost = 1").collect()[0].step == 5
    assert filter_audit.audit_text_filters(docs.limit(0), labels).count() == 0
