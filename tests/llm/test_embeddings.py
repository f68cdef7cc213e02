"""Searches and links between embeddings equal those of a comparison of all pairs."""

import numpy as np
import pytest

from stationflow.llm import embedding_dedup, neighbours

SCHEMA = "vec_id long, embedding array<float>, label string, block string"
ODD = [None, [], [0.0] * 16, [float("nan")] + [1.0] * 15, [float("inf")] + [1.0] * 15,
       [None] + [1.0] * 15]


def invented(n=900, seed=3):
    """Vectors in tight groups, some exact copies, some rows without a usable vector."""
    rnd = np.random.default_rng(seed)
    centres = rnd.normal(size=(n // 6, 16))
    vectors = centres[rnd.integers(0, len(centres), n)] + rnd.normal(size=(n, 16)) * 0.2
    vectors[n // 2:n // 2 + 40] = vectors[0]
    rows = [(i, [float(x) for x in np.float32(v)], "ab"[i % 2] if i % 11 else None, "b")
            for i, v in enumerate(vectors)]
    return rows + [(n + i, v, "a", None) for i, v in enumerate(ODD)]


def cosines(rows):
    x = np.array([r[1] for r in rows])
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    return x @ x.T


def usable(rows):
    return [r for r in rows if r[1] and None not in r[1] and np.isfinite(r[1]).all() and any(r[1])]


@pytest.mark.parametrize("slack", [1.0, 0.8])
def test_neighbours(spark, slack):
    rows = invented()
    table = spark.createDataFrame(rows, SCHEMA)
    found = {}
    for r in neighbours.nearest(table, table.where("vec_id % 10 = 0"), k=5, slack=slack) \
            .orderBy("query_id", "rank").collect():
        found.setdefault(r.query_id, []).append(r.vec_id)
    able, right = usable(rows), 0
    near = np.round(cosines(able), 12)
    queries = [i for i, r in enumerate(able) if r[0] % 10 == 0]
    assert set(found) == {able[i][0] for i in queries}
    for i in queries:
        best = sorted((-near[i, j], able[j][0]) for j in range(len(able)) if j != i)[:5]
        right += len({b for _, b in best} & set(found[able[i][0]]))
        assert slack < 1 or found[able[i][0]] == [b for _, b in best]
    assert right >= 0.9 * 5 * len(queries)


def test_few_candidates_and_repeated_rows(spark):
    rows = [(1, [1.0, 0.0], "a", ""), (1, [1.0, 0.0], "a", ""), (2, [1.0, 1.0], "a", ""),
            (None, [1.0, 1.0], "a", ""), (3, [1.0, 1.0, 1.0], "a", "")]
    table = spark.createDataFrame(rows, SCHEMA)
    found = neighbours.nearest(table, table, k=5).collect()
    assert sorted((r.query_id, r["rank"], r.vec_id, round(r.score, 6)) for r in found) == \
        [(1, 1, 2, 0.707107), (2, 1, 1, 0.707107)]
    linked = embedding_dedup.link_near_vectors(table).collect()
    assert sorted(map(tuple, linked)) == [(1, 0, 1, True), (2, 0, 2, True), (3, 0, 3, True)]


@pytest.mark.parametrize("most", [embedding_dedup.MOST_AT_ONCE, 16])
def test_links(spark, monkeypatch, most):
    """The small limit deals crowded windows out in parts."""
    monkeypatch.setattr(embedding_dedup, "MOST_AT_ONCE", most)
    monkeypatch.setattr(embedding_dedup, "WINDOW", 64)
    rows = invented()
    found = {r.vec_id: r for r in
             embedding_dedup.link_near_vectors(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert set(found) == {r[0] for r in rows}
    able = [r for r in usable(rows) if r[2]]
    linked = cosines(able) >= 0.93
    labels = np.array([r[2] for r in able])
    linked &= labels[:, None] == labels
    np.fill_diagonal(linked, False)
    component = np.arange(len(able))
    for _ in able:
        lower = np.where(linked, component, len(able)).min(axis=1)
        component = np.minimum(component, lower)
    for r, n_links, c in zip(able, linked.sum(axis=1), component):
        got = found.pop(r[0])
        assert (got.n_links, got.component_id, got.kept) == (n_links, able[c][0], r[0] == able[c][0])
    assert all(r.n_links == 0 and r.component_id == i for i, r in found.items())


def test_empty_table(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert neighbours.nearest(none, none).count() == 0
    assert embedding_dedup.link_near_vectors(none).count() == 0
