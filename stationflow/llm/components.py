"""Connected components of links, by contracting the graph until no link is left."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stationflow.storage import materialize


def local_roots(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For nodes 0 to n-1, the smallest node reachable over the links (a, b)."""
    root = np.arange(n)
    while len(a):
        low = np.minimum(root[a], root[b])
        new = root.copy()
        np.minimum.at(new, root[a], low)
        np.minimum.at(new, root[b], low)
        new = new[new][root]
        if (new == root).all():
            break
        root = new
        apart = root[a] != root[b]
        a, b = a[apart], b[apart]
    while (root[root] != root).any():
        root = root[root]
    return root


def smallest_reachable(links: DataFrame) -> DataFrame:
    """``node`` and ``component``, the smallest node reachable, for every linked node.

    ``links`` has two columns of ids, in either order and repeated at will; rows
    with a null are no links.  In each round every node joins the one of lowest rank
    among itself and its neighbours.  Ranks are random and new in each round, so even
    long chains shrink by a good share each time and few rounds suffice.  Each round's
    table is kept in the session's checkpoint folder.
    """
    a, b = links.columns
    rest = materialize(links.select(F.least(a, b).alias("a"), F.greatest(a, b).alias("b"))
                       .where("a < b").distinct())
    steps = []
    while not rest.isEmpty():
        ranked = lambda node: F.struct(F.xxhash64(F.lit(len(steps)), node).alias("rank"),
                                       F.col(node).alias("node"))
        both = rest.unionByName(rest.select(F.col("b").alias("a"), F.col("a").alias("b")))
        parent = materialize(both.groupBy("a").agg(F.min(ranked("b")).alias("near"))
                             .select(F.col("a").alias("node"),
                                     F.least("near", ranked("a"))["node"].alias("parent")))
        steps.append(parent)
        moved = rest.join(parent.toDF("a", "to_a"), "a").join(parent.toDF("b", "to_b"), "b")
        rest = materialize(moved.select(F.least("to_a", "to_b").alias("a"),
                                        F.greatest("to_a", "to_b").alias("b"))
                           .where("a < b").distinct())
    if not steps:
        return rest.select(F.col("a").alias("node"), F.col("b").alias("component"))
    found = steps[0].toDF("node", "end")
    for parent in steps[1:]:
        found = found.join(parent.toDF("end", "next"), "end", "left") \
            .select("node", F.coalesce("next", "end").alias("end"))
    found = materialize(found)
    smallest = found.groupBy("end").agg(F.min("node").alias("component"))
    return found.join(smallest, "end").select("node", "component")
