"""Near-duplicate embeddings by sorted passes over random projections.

A pass hashes each vector to the signs of some random projections and orders the
vectors by these bits.  Near vectors mostly agree on the leading bits, so they lie
in one window of the order: a run of equal leading bits, short for most vectors.
Every pair within a window is compared exactly, and links found in any pass count.
Windows that many near copies fill are dealt out in parts, never cut short.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stationflow.llm.components import local_roots, smallest_reachable
from stationflow.llm.meetings import deal_out
from stationflow.llm.vectors import matrix, unit, usable
from stationflow.storage import materialize

#: Vectors that a window should hold on average, and most that are compared at once.
WINDOW, MOST_AT_ONCE = 256, 1024
#: Share of pairs just at the threshold that all passes together may miss.
MISSED = 1e-4
SEED = 20


def plan_passes(n: int, threshold: float) -> tuple[int, int]:
    """Leading bits that make windows of ``n`` vectors short, and the passes these need."""
    bits = max(1, math.ceil(math.log2(max(2, n / WINDOW))))
    agree = (1 - math.acos(threshold) / math.pi) ** bits
    return bits, math.ceil(math.log(MISSED) / math.log1p(-agree))


def _codes(passes: int, bits: int):
    """Each vector's leading bits in every pass, as one number per pass."""
    def of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            table = pa.Table.from_batches([batch])
            size = np.diff(table["vector"].combine_chunks().offsets.to_numpy())
            codes = np.zeros((len(size), passes), dtype=np.int64)
            for d in np.unique(size):  # vectors of one length share their projections
                rows = np.flatnonzero(size == d)
                planes = np.random.default_rng([SEED, d]).normal(size=(d, passes * bits))
                signs = unit(matrix(table["vector"].take(pa.array(rows)))) @ planes > 0
                codes[rows] = signs.reshape(-1, passes, bits) @ (1 << np.arange(bits)[::-1])
            flat = pa.array(codes.ravel())
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.ListArray.from_arrays(
                    np.arange(0, codes.size + 1, passes, dtype=np.int32), flat)],
                [*batch.schema.names, "codes"])
    return of


def _compare_windows(threshold: float):
    """Per vector the links first seen in this pass, and one link towards its component."""
    def compare(table: pa.Table) -> pa.Table:
        meeting = table["meeting"].to_numpy()
        order = np.argsort(meeting, kind="stable")
        edges = np.flatnonzero(np.diff(meeting[order])) + 1
        ids, part = table["vec_id"].to_numpy(), table["part"].to_numpy()
        turn, across = table["turn"].to_numpy(), table["across"].to_numpy(zero_copy_only=False)
        codes = table["codes"].combine_chunks().flatten().to_numpy().reshape(len(ids), -1)
        vectors = table["vector"].combine_chunks()
        out = []
        for rows in np.split(order, edges):
            if len(rows) < 2:
                continue
            x = unit(matrix(pa.chunked_array([vectors.take(pa.array(rows))])))
            a, b = np.nonzero(np.triu(x @ x.T >= threshold, 1))
            root = local_roots(len(rows), a, b)
            now = turn[rows[0]]
            new = ~(codes[rows[a], :now] == codes[rows[b], :now]).any(axis=1)
            if across[rows].any():
                new &= part[rows[a]] != part[rows[b]]
            links = np.bincount(a[new], minlength=len(rows)) + np.bincount(b[new], minlength=len(rows))
            told = np.flatnonzero((links > 0) | (root != np.arange(len(rows))))
            out.append((ids[rows[told]], links[told], ids[rows[root[told]]]))
        joined = [np.concatenate([*c, np.array([], np.int64)]) for c in (zip(*out) if out else [()] * 3)]
        return pa.table(dict(zip(("vec_id", "links", "near"), joined)))
    return compare


def link_near_vectors(vectors: DataFrame, threshold: float = 0.93) -> DataFrame:
    """``vec_id``, ``n_links``, ``component_id`` and ``kept`` for every vector.

    ``vectors`` needs ``vec_id``, ``embedding`` and ``label``.  Two vectors link when
    their labels are equal and not null and their cosine, in double precision, is at
    least ``threshold``.  ``n_links`` counts a vector's links, ``component_id`` is the
    smallest id reachable over links, itself included, and ``kept`` marks the vector
    with that id.  Vectors that are null, all zero, or hold a null or non-finite part
    link with nothing.  Repeated rows of one id are one vector, the smallest of them.
    """
    single = vectors.where("vec_id is not null") \
        .select(F.col("vec_id").cast("long"), F.struct("embedding", "label").alias("v")) \
        .groupBy("vec_id").agg(F.min("v").alias("v")).select("vec_id", "v.*")
    able = single.where(usable(F.col("embedding")) & F.col("label").isNotNull())
    largest, total = able.groupBy("label").count().agg(F.max("count"), F.sum("count")).first()
    bits, passes = plan_passes(largest or 0, threshold)
    coded = able.select("vec_id", F.col("label").cast("string"), F.col("embedding").alias("vector"))
    kind = coded.schema["vector"].dataType.simpleString()
    coded = coded.mapInArrow(_codes(passes, bits),
                             f"vec_id long, label string, vector {kind}, codes array<long>")
    windows = coded.select("vec_id", "vector", "codes", "label", F.posexplode("codes").alias("turn", "code")) \
        .withColumn("key", F.xxhash64("turn", "label", "code", F.size("vector"))).drop("label", "code")
    met = deal_out(windows, "vec_id", MOST_AT_ONCE)
    buckets = max(8, (total or 0) * passes // 1000)
    found = materialize(met.groupBy(F.pmod("meeting", F.lit(buckets)).alias("bucket"))
                        .applyInArrow(_compare_windows(threshold), "vec_id long, links long, near long"))
    reached = smallest_reachable(found.select("vec_id", "near"))
    counted = found.groupBy("vec_id").agg(F.sum("links").alias("n_links"))
    return single.select("vec_id").join(counted, "vec_id", "left") \
        .join(reached.withColumnRenamed("node", "vec_id"), "vec_id", "left") \
        .select("vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"),
                F.coalesce("component", "vec_id").alias("component_id")) \
        .withColumn("kept", F.col("vec_id") == F.col("component_id"))
