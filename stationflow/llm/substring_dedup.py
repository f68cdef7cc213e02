"""Removing passages that earlier documents, or the same one, hold already.

Comparing every window of words with every other would move the whole corpus many
times over.  Instead, short anchors are hashed at the positions of a difference
cover only: whatever the two places of a repeated window, some offset into it is a
cover position in both, so the two share an anchor.  Windows around shared anchors
alone are then compared in full, each with its first occurrence anywhere.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from stationflow.llm.exchange import among, pack, packed_schema, unpack
from stationflow.llm.words import BASES, Words

#: Difference covers by period: every difference modulo the period is one of two elements.
COVERS = {1: [0], 3: [0, 1], 7: [0, 1, 3], 13: [0, 1, 3, 9], 31: [0, 1, 3, 8, 12, 18]}
DOCS_PER_CHUNK, CHUNKS_PER_BUCKET = 1000, 4


def anchor_plan(window: int) -> tuple[int, int]:
    """The cover's period, and the words in an anchor, for windows of so many words."""
    period = max(p for p in COVERS if 3 * p <= 2 * window or p == 1)
    return period, window - period + 1


def _buckets(keys: np.ndarray, n: int) -> np.ndarray:
    return ((keys >> np.uint64(33)) % np.uint64(n)).astype(np.int32)


def chunk_of(chunks: int) -> Column:
    """The chunk of a document.  The text counts too, as many documents may share or lack an id."""
    return F.pmod(F.xxhash64("doc_id", "text"), F.lit(chunks)).cast("int")


def _number(key: tuple) -> int:
    return key[0].as_py()


def remove_repeats(docs: DataFrame, window: int = 20) -> DataFrame:
    """The documents without repeated passages, with ``n_words`` and ``n_removed``.

    ``docs`` needs ``doc_id`` and ``text``; other columns stay, but for ones named like
    the new ones.  Words are what white space separates.  A word goes if it lies in a run of ``window`` words that also starts earlier: in a
    document of smaller id, or further up in its own.  Runs are judged on the texts
    as given, so what one document loses doesn't save another's copy.  What is left
    keeps its spacing, with a line break where a passage is gone.

    A null text is an empty one.  Documents without an id count as the last ones and
    don't make each other's passages repeats at the same place; neither do rows that
    repeat one id.
    """
    chunks = max(1, -(-docs.count() // DOCS_PER_CHUNK))
    buckets = max(1, chunks // CHUNKS_PER_BUCKET)
    period, anchor = anchor_plan(window)
    cover = np.isin(np.arange(period), COVERS[period])
    others = [c for c in docs.columns if c not in ("doc_id", "text", "n_words", "n_removed")]
    kept = {f"kept_{i}": c for i, c in enumerate(others)}
    chunked = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"),
                          *[F.col(f"`{c}`").alias(k) for k, c in kept.items()],
                          chunk_of(chunks).alias("chunk"))

    def anchors_of(words: Words) -> tuple[np.ndarray, np.ndarray]:
        at = words.windows(anchor)
        at = at[cover[words.place[at] % period]]
        return at, words.window_hashes(at, anchor, BASES[0])

    def tell_anchors(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        keys, counts = np.unique(anchors_of(Words(table))[1], return_counts=True)
        return pack("chunk", _number(key), _buckets(keys, buckets),
                    {"keys": keys, "often": counts > 1})

    def find_shared(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        told = unpack(table, {"keys": "u8", "often": "?"})
        order = np.argsort(told["keys"], kind="stable")
        keys = told["keys"][order]
        same = keys[1:] == keys[:-1]
        shared = told["often"][order].copy()
        shared[1:] |= same
        shared[:-1] |= same
        return pack("bucket", _number(key), told["chunk"][order][shared], {"keys": keys[shared]})

    def tell_windows(key: tuple[pa.Scalar, ...], table: pa.Table, shared: pa.Table) -> pa.Table:
        words = Words(table)
        at, hashes = anchors_of(words)
        known = np.sort(unpack(shared, {"keys": "u8"})["keys"])
        hits = np.zeros(len(words.hashes) + 1, dtype=np.int64)
        hits[at[among(hashes, known)] + 1] = 1
        hits = np.cumsum(hits)
        starts = words.windows(window)
        starts = starts[hits[starts + period] > hits[starts]]
        one, two = (words.window_hashes(starts, window, b) for b in BASES)
        ids, place = words.ids[words.doc[starts]], words.place[starts]
        order = np.lexsort((place, ids, two, one))
        first = order[np.flatnonzero(np.diff(one[order], prepend=one[order][:1] + np.uint64(1)))]
        return pack("chunk", _number(key), _buckets(one[first], buckets), {
            "one": one[first], "two": two[first], "ids": ids[first],
            "place": place[first].astype(np.int32)})

    def find_later(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        told = unpack(table, {"one": "u8", "two": "u8", "ids": "i8", "place": "i4"})
        order = np.lexsort((told["place"], told["ids"], told["two"], told["one"]))
        one, two = told["one"][order], told["two"][order]
        ids, place = told["ids"][order], told["place"][order]
        new = np.ones(len(order), dtype=bool)
        new[1:] = (one[1:] != one[:-1]) | (two[1:] != two[:-1])
        first = np.flatnonzero(new)[np.cumsum(new) - 1]
        # Rows of one id, or of none, may lie in several chunks: the same place is no repeat.
        later = (ids != ids[first]) | (place != place[first])
        return pack("bucket", _number(key), told["chunk"][order][later], {"one": one[later]})

    def cut(key: tuple[pa.Scalar, ...], table: pa.Table, later: pa.Table) -> pa.Table:
        words = Words(table)
        starts = words.windows(window)
        hashes = words.window_hashes(starts, window, BASES[0])
        ids, place = words.ids[words.doc[starts]], words.place[starts]
        again = among(hashes, np.sort(unpack(later, {"one": "u8"})["one"]))
        ranked = np.sort(hashes)
        twice = np.flatnonzero(among(hashes, ranked[1:][ranked[1:] == ranked[:-1]]))
        order = twice[np.lexsort((place[twice], ids[twice], hashes[twice]))]
        run = np.diff(hashes[order], prepend=hashes[order][:1] + np.uint64(1)) != 0
        first = order[np.flatnonzero(run)[np.cumsum(run) - 1]] if len(order) else order
        again[order] |= (ids[order] != ids[first]) | (place[order] != place[first])
        edges = np.zeros(len(words.hashes) + 1, dtype=np.int64)
        np.add.at(edges, starts[again], 1)
        np.add.at(edges, starts[again] + window, -1)
        gone = np.cumsum(edges)[:-1] > 0
        removed = np.bincount(words.doc[gone], minlength=len(words.sizes))
        texts = pa.array(words.without(gone), pa.binary()).cast(pa.string())
        return pa.table({"doc_id": table["doc_id"], "text": texts,
                         **{k: table[k] for k in kept}, "n_words": words.sizes, "n_removed": removed.astype(np.int64)})

    ask = chunked.groupBy("chunk")
    shared = ask.applyInArrow(tell_anchors, packed_schema(["keys", "often"])) \
        .groupBy("bucket").applyInArrow(find_shared, packed_schema(["keys"]))
    later = ask.cogroup(shared.groupBy("chunk")) \
        .applyInArrow(tell_windows, packed_schema(["one", "two", "ids", "place"])) \
        .groupBy("bucket").applyInArrow(find_later, packed_schema(["one"]))
    schema = StructType(chunked.schema.fields[:-1]).add("n_words", "long").add("n_removed", "long")
    return ask.cogroup(later.groupBy("chunk")).applyInArrow(cut, schema).withColumnsRenamed(kept)
