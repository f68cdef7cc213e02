"""Kept hashes are those of a plain search of every window, and find every long shared passage."""

import random

from pyspark.sql import functions as F

from stationflow.llm.winnowing import as_text, fingerprint, kept_hashes, likeness


def plain_positions(text, gram, window):
    """The rightmost of the smallest hashes in every window, by the hashes of single runs."""
    hashes = [kept_hashes(text[i:i + gram], gram, 1)[1][0] for i in range(max(1, len(text) - gram + 1))]
    window = min(window, len(hashes))
    return sorted({max(range(s, s + window), key=lambda i: (-hashes[i], i))
                   for s in range(len(hashes) - window + 1)})


def test_keeps_rightmost_smallest_of_each_window():
    rnd = random.Random(5)
    for text in ["a", "ab" * 40, "x" * 90, "naïve 漢字 𝄞 " * 9,
                 *("".join(rnd.choices("abc ", k=rnd.randint(1, 200))) for _ in range(40))]:
        for gram, window in ((5, 8), (3, 1), (4, 7)):
            assert kept_hashes(text, gram, window)[0].tolist() == plain_positions(text, gram, window)


def test_finds_every_shared_passage_of_guaranteed_length():
    rnd = random.Random(6)
    def noise(n):
        return "".join(rnd.choices("abcdefgh ", k=n))
    for _ in range(50):
        passage = noise(5 + 8 - 1)
        a, b = (noise(rnd.randint(0, 60)) + passage + noise(rnd.randint(0, 60)) for _ in range(2))
        at = {h: p for p, h in zip(*kept_hashes(a, 5, 8))}
        shared = [(at[h], p) for p, h in zip(*kept_hashes(b, 5, 8)) if h in at]
        assert any(a[p:p + 5] == b[q:q + 5] for p, q in shared)


def test_odd_texts(spark):
    whole = " ".join(f"word{i}" for i in range(300))
    rows = [(None, ""), ("", "x"), ("short", "short"), (whole, whole[:-100] + "y" * 100),
            (whole, whole[::-1]), ("long " * 100_000, "long " * 100_000)]
    a, b = fingerprint(F.col("text")), fingerprint(F.col("other"))
    found = spark.createDataFrame([(*r, 1) for r in rows], "text string, other string, hash int") \
        .select(a.alias("a"), b.alias("b")).select(
            as_text(F.col("a")).alias("print"), likeness(F.col("a"), F.col("b")).alias("like")).collect()
    assert [r.like for r in found[:3]] == [1.0, 0.0, 1.0]
    assert 0.9 < found[3].like < 1 and found[4].like < 0.05 and found[5].like == 1
    assert found[0].print == found[1].print == "" and found[2].print.startswith("0:")
    assert found[3].print == found[4].print
    assert spark.createDataFrame([], "text string").select(a).collect() == []
