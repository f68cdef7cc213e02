"""Near-duplicate documents by SimHash fingerprints, compared exactly in tiles.

Fingerprints within the radius of each other agree fully on some of the equal
blocks that the 64 bits are cut into.  So only fingerprints that share such blocks
meet, and there they are compared tile by tile with exclusive-or and bit counts.
Within a meeting, fingerprints are ordered by how many bits they have set, and
tiles whose counts lie further apart than the radius are skipped.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate, combinations

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stationflow.llm.components import local_roots, smallest_reachable
from stationflow.llm.meetings import deal_out
from stationflow.storage import materialize

SEED = 42
TILE = 512
#: Fingerprints that should share a block's value on average, and most that meet at once.
MEETING, MOST_AT_ONCE = 64, 1024


def fingerprint_of(text: str | None, shingle: int = 4) -> int:
    """A bit is 1 if it is set in over half the hashes of the text's word shingles."""
    words = (text or "").encode("utf-8").lower().split()
    if not words:
        return 0
    data = b" ".join(words)
    if len(words) <= shingle:
        return xxhash.xxh64_intdigest(data, SEED)
    ends = [e - 1 for e in accumulate(len(w) + 1 for w in words)]
    starts = [0, *(e + 1 for e in ends)]
    digest = xxhash.xxh64_digest
    hashes = b"".join([digest(data[s:e], SEED) for s, e in zip(starts, ends[shingle - 1:])])
    n, total = len(hashes) // 8, np.zeros(64, dtype=np.int64)
    bits = np.unpackbits(np.frombuffer(hashes, dtype=np.uint8)).reshape(n, 64)
    for at in range(0, n, 255):  # sums of up to 255 bits fit the bytes they lie in
        total += bits[at:at + 255].view(np.uint64).sum(0, dtype=np.uint64).view(np.uint8)
    return int.from_bytes(np.packbits(2 * total > n).tobytes(), "big")


def fingerprints(text: Column, shingle: int = 4) -> Column:
    """The fingerprint of each text, as a signed 64-bit number; 0 for a text without words."""

    @F.pandas_udf("long")
    def of(texts: pd.Series) -> pd.Series:
        found = np.array([fingerprint_of(t, shingle) for t in texts], dtype=np.uint64)
        return pd.Series(found.view(np.int64))

    return of(text)


def shared_blocks(n: int, radius: int) -> list[int]:
    """Bit masks such that any two fingerprints within the radius agree under one of them.

    The bits are cut into more blocks than can differ; a mask holds all but
    ``radius`` of them.  More fingerprints get more and larger masks.
    """
    for blocks in range(radius + 1, 65):
        edges = [round(64 * i / blocks) for i in range(blocks + 1)]
        masks = [sum(((1 << (edges[i + 1] - edges[i])) - 1) << edges[i] for i in chosen)
                 for chosen in combinations(range(blocks), blocks - radius)]
        if n <= MEETING << min(m.bit_count() for m in masks) or blocks >= radius + 4:
            return masks
    return [(1 << 64) - 1]


def near_pairs(prints: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Index pairs of fingerprints, sorted by bit count, that differ in at most ``radius`` bits."""
    counts = np.bitwise_count(prints)
    left, right = [], []
    for i in range(0, len(prints), TILE):
        for j in range(i, len(prints), TILE):
            if int(counts[j]) - int(counts[min(i + TILE, len(prints)) - 1]) > radius:
                break
            apart = np.bitwise_count(prints[i:i + TILE, None] ^ prints[None, j:j + TILE])
            a, b = np.nonzero(apart <= radius)
            later = a + i < b + j
            left.append(a[later] + i)
            right.append(b[later] + j)
    return np.concatenate(left), np.concatenate(right)


def _links(first: DataFrame, radius: int, n: int) -> DataFrame:
    """Links between documents whose fingerprints are near, enough to connect all such."""
    masks = [int(np.uint64(m).astype(np.int64)) for m in shared_blocks(n, radius)]
    keys = F.array(*[F.xxhash64(F.lit(i), F.col("fingerprint").bitwiseAND(F.lit(m)))
                     for i, m in enumerate(masks)])
    spread = deal_out(first.select("fingerprint", "first", F.explode(keys).alias("key")),
                      "fingerprint", MOST_AT_ONCE).select("fingerprint", "first", "meeting")
    buckets = max(8, n * len(masks) // 2000)

    def compare(table: pa.Table) -> pa.Table:
        prints = table["fingerprint"].to_numpy().view(np.uint64)
        ids, meeting = table["first"].to_numpy(), table["meeting"].to_numpy()
        order = np.lexsort((np.bitwise_count(prints), meeting))
        prints, ids, meeting = prints[order], ids[order], meeting[order]
        edges = np.flatnonzero(np.diff(meeting, prepend=meeting[0] - 1, append=meeting[-1] - 1))
        a, b = [], []
        for start, end in zip(edges[:-1].tolist(), edges[1:].tolist()):
            if end - start > 1:
                x, y = near_pairs(prints[start:end], radius)
                if len(x):
                    root = local_roots(end - start, x, y)
                    moved = np.flatnonzero(root != np.arange(end - start))
                    a.append(ids[start + moved])
                    b.append(ids[start + root[moved]])
        return pa.table({"a": np.concatenate([*a, np.array([], np.int64)]),
                         "b": np.concatenate([*b, np.array([], np.int64)])})

    return spread.groupBy(F.pmod("meeting", F.lit(buckets)).alias("bucket")) \
        .applyInArrow(compare, "a long, b long")


def near_duplicate_groups(docs: DataFrame, shingle: int = 4, radius: int = 4) -> DataFrame:
    """``doc_id``, ``fingerprint`` and ``component_id`` of every document.

    Documents link when their fingerprints differ in at most ``radius`` bits;
    ``component_id`` is the smallest id reachable over links, itself included.
    Texts without words have fingerprint 0 and link like any other.  Repeated rows
    come out as often as they go in.  A row without an id belongs to the component
    of documents with its very fingerprint, and has none if there are none.
    """
    rows = materialize(docs.select(F.col("doc_id").cast("long"),
                                   fingerprints(F.col("text"), shingle).alias("fingerprint")))
    first = materialize(rows.groupBy("fingerprint").agg(F.min("doc_id").alias("first"))
                        .where("first is not null"))
    reached = smallest_reachable(_links(first, radius, first.count()))
    component = F.coalesce("component", "first").alias("component_id")
    groups = first.join(reached, first["first"] == reached["node"], "left") \
        .select("fingerprint", component)
    return rows.join(groups, "fingerprint", "left").select("doc_id", "fingerprint", "component_id")


def keep_one_of_each(docs: DataFrame, shingle: int = 4, radius: int = 4) -> DataFrame:
    """One document of every group of near duplicates, with all its columns.

    It is the one of smallest id and, of those, smallest checksum of id and text.  Of rows
    that repeat both id and text one stays.  Different texts under one id are documents of
    their own, and a null text is an empty one.  Documents without an id can't be told
    apart, so all of them stay.
    """
    named = docs.where("doc_id is not null")
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    checksum = F.md5(F.concat_ws(" ", F.col("doc_id").cast("string"), text))
    rows = materialize(named.select("doc_id", checksum.alias("checksum"),
                                    fingerprints(F.col("text"), shingle).alias("fingerprint")))
    # Fingerprints are linked by themselves: an id may stand for several of them.
    prints = materialize(rows.select("fingerprint", F.col("fingerprint").alias("first")).distinct())
    reached = smallest_reachable(_links(prints, radius, prints.count()))
    chosen = rows.join(reached, rows["fingerprint"] == reached["node"], "left") \
        .groupBy(F.coalesce("component", "fingerprint")) \
        .agg(F.min(F.struct("doc_id", "checksum"))["checksum"].alias("checksum"))
    kept = named.select(checksum.alias("checksum"), F.struct("*").alias("document")) \
        .join(chosen, "checksum", "left_semi").dropDuplicates(["checksum"]).select("document.*")
    return kept.unionByName(docs.where("doc_id is null"))
