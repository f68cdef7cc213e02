"""Fingerprints and groups equal those of a plain comparison of all pairs."""

import random
from itertools import combinations

import numpy as np
import pytest
import xxhash

from stationflow.llm import simhash
from stationflow.llm.components import local_roots, smallest_reachable


def plain_fingerprint(text):
    words = (text or "").encode().lower().split()
    shingles = [b" ".join(words[i:i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_groups(prints, radius):
    """Smallest id reachable for each id, linking all pairs within the radius."""
    group = {i: i for i in prints}
    links = [(a, b) for a, b in combinations(prints, 2)
             if (prints[a] ^ prints[b]).bit_count() <= radius]
    changed = True
    while changed:
        changed = False
        for a, b in links:
            low = min(group[a], group[b])
            changed |= group[a] != low or group[b] != low
            group[a] = group[b] = low
    return group


def invented():
    rnd = random.Random(9)
    texts = [None, "", " \n", "One two", "one TWO", "a b c d", "long " * 30_000]
    for _ in range(12):
        words = ["".join(rnd.choices("abcdefgh", k=5)) for _ in range(rnd.randint(80, 400))]
        for _ in range(rnd.randint(1, 12)):
            near = list(words)
            near[rnd.randrange(len(near))] = "changed"
            texts.append(" ".join(near))
    return {i + 10: t for i, t in enumerate(texts)}


@pytest.mark.parametrize("most", [1024, 8])
def test_groups_like_brute_force(spark, monkeypatch, most):
    monkeypatch.setattr(simhash, "MOST_AT_ONCE", most)
    texts = invented()
    docs = spark.createDataFrame([(i, t, 1) for i, t in texts.items()] + [(None, "one two", 1)],
                                 "doc_id long, text string, fingerprint int")
    rows = simhash.near_duplicate_groups(docs).collect()
    prints = {i: plain_fingerprint(t) for i, t in texts.items()}
    expected = plain_groups(prints, 4)
    assert len(rows) == len(texts) + 1
    assert len(set(expected.values())) < len(texts) / 2
    for r in rows:
        if r.doc_id is None:
            assert r.component_id == expected[13]
        else:
            assert r.fingerprint % 2 ** 64 == prints[r.doc_id]
            assert r.component_id == expected[r.doc_id]


def test_one_of_each_group_stays(spark):
    texts = invented()
    # Made-up clashes: ids with two texts, and repeated rows.
    other = "another text under an id that stands for one already"
    rows = [*texts.items(), (12, other), (20, other + " twice"), (15, texts[15])]
    docs = spark.createDataFrame([(i, t, n, "x") for n, (i, t) in enumerate(rows)],
                                 "doc_id long, text string, n int, checksum string")
    kept = simhash.keep_one_of_each(docs).collect()
    prints = {n: plain_fingerprint(t) for n, (_, t) in enumerate(rows)}
    groups = plain_groups(prints, 4)
    assert sorted(groups[r.n] for r in kept) == sorted(set(groups.values()))
    for r in kept:
        assert r.doc_id == min(rows[n][0] for n in prints if groups[n] == groups[r.n])
    again = simhash.keep_one_of_each(docs.repartition(5, "n")).collect()
    assert {(r.doc_id, r.text) for r in kept} == {(r.doc_id, r.text) for r in again}


def test_no_rows(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert simhash.near_duplicate_groups(docs).count() == 0


@pytest.mark.parametrize("n", [100, 10**6, 10**9, 10**12])
def test_near_fingerprints_share_blocks(n):
    rnd, masks = random.Random(1), simhash.shared_blocks(n, 4)
    for _ in range(300):
        a = rnd.getrandbits(64)
        b = a
        for bit in rnd.sample(range(64), 4):
            b ^= 1 << bit
        assert any(a & m == b & m for m in masks)


def test_components_of_a_long_chain(spark):
    links = [(i, i + 1) for i in range(0, 40)] + [(100, 99), (99, 101), (7, 7), (None, 5)]
    rows = smallest_reachable(spark.createDataFrame(links, "x long, y long")).collect()
    assert {r.node: r.component for r in rows} == \
        {**{i: 0 for i in range(41)}, 99: 99, 100: 99, 101: 99}
    a, b = np.array([5, 3, 1, 7]), np.array([3, 1, 0, 8])
    assert local_roots(9, a, b).tolist() == [0, 0, 2, 0, 4, 0, 6, 7, 7]
