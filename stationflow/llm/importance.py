"""Drawing documents that look like a target text, by importance resampling.

Features are words and pairs of neighbouring words, hashed into buckets by CRC-32.  A
bucket's gain is how much likelier it is in the target than in the corpus; documents are
drawn by their mean gain plus Gumbel noise, without replacement.

Most features of a text come from few words and pairs.  These, the head of the
vocabulary, are found over the whole corpus and sent to every task: words with the state
of their checksum, from which a pair's checksum continues, and pairs with their bucket.
All other features, the tail, are checksummed where they occur.  The head only saves
work: bucket totals and weights are exact whatever it holds.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stationflow.llm.words import BASES, Words
from stationflow.storage import materialize

#: Most words and pairs in the head; each takes 12 bytes in every task.
HEAD_WORDS, HEAD_PAIRS = 1 << 16, 1 << 18
#: Bytes of text that are worked on at once, but for a text that is longer by itself.
SLICE = 1 << 22
#: Bytes from which on a word is checksummed by itself.
LONG = 64
#: Words hold the digits, a-z and all characters beyond ASCII.
APART = ~np.isin(np.arange(256), [*range(0x30, 0x3A), *range(0x61, 0x7B), *range(0x80, 0x100)])


def _crc_steps() -> np.ndarray:
    steps = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        steps = np.where(steps & 1, steps >> 1 ^ np.uint32(0xEDB88320), steps >> 1)
    return steps


#: CRC-32 of a single byte, by the value it is combined with.
CRC = _crc_steps()


def continue_crc(crc: np.ndarray, data: np.ndarray, starts: np.ndarray,
                 ends: np.ndarray) -> np.ndarray:
    """CRC-32 of each text behind ``crc`` once the bytes from its start to its end follow."""
    state = ~crc
    size = ends - starts
    left = np.flatnonzero((size > 0) & (size < LONG))
    at, end, value = starts[left], ends[left], state[left]
    while len(left):
        value = CRC[(value ^ data[at]) & np.uint32(255)] ^ value >> np.uint32(8)
        at = at + 1
        more = at < end
        state[left[~more]] = value[~more]
        left, at, end, value = left[more], at[more], end[more], value[more]
    found = ~state
    for i in np.flatnonzero(size >= LONG).tolist():
        found[i] = zlib.crc32(data[starts[i]:ends[i]], int(crc[i]))
    return found


class Head:
    """Values of frequent keys.  Each key has one slot, where the more frequent one wins."""

    def __init__(self, keys: np.ndarray, values: np.ndarray):
        """``keys`` come with the most frequent first."""
        size = 1 << max(8, 2 * len(keys) - 1).bit_length()
        self.low = np.uint64(size - 1)
        self.keys = np.arange(1, size + 1, dtype=np.uint64)  # no key belongs where it lies
        self.values = np.zeros(size, dtype=np.uint32)
        at, first = np.unique(keys & self.low, return_index=True)
        self.keys[at], self.values[at] = keys[first], values[first]

    def find(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Values of the keys, and which of them (the tail) are not here."""
        at = keys & self.low
        return self.values[at], np.flatnonzero(self.keys[at] != keys)


class Heads(NamedTuple):
    """Checksums of frequent words, and of frequent pairs."""
    words: Head
    pairs: Head


NO_HEADS = Heads(*(Head(np.zeros(0, np.uint64), np.zeros(0, np.uint32)) for _ in range(2)))


class Features:
    """Checksums of all words and neighbouring pairs of the texts in a table."""

    def __init__(self, docs: pa.Table, heads: Heads):
        words = self.texts = Words(docs, lower=True, apart=APART)
        self.words, tail = heads.words.find(words.hashes)
        self.words[tail] = continue_crc(np.zeros(len(tail), np.uint32), words.data,
                                        words.starts[tail], words.ends[tail])
        #: Words that another one of the same text follows.
        self.lefts = words.windows(2)
        self.keys = words.hashes[self.lefts] * np.uint64(BASES[0]) + words.hashes[self.lefts + 1]
        self.pairs, tail = heads.pairs.find(self.keys)
        right = self.lefts[tail] + 1
        state = ~self.words[right - 1]
        blank = ~(CRC[(state ^ np.uint32(0x20)) & np.uint32(255)] ^ state >> np.uint32(8))
        self.pairs[tail] = continue_crc(blank, words.data, words.starts[right], words.ends[right])


def _slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """The rows of all batches in tables of about ``SLICE`` bytes of text."""
    for batch in batches:
        sizes = pc.binary_length(batch.column("text")).fill_null(0).to_numpy(zero_copy_only=False)
        part = np.cumsum(sizes) // SLICE
        edges = np.flatnonzero(np.diff(part, prepend=-1, append=-1)) if len(part) else []
        for start, end in zip(edges[:-1], edges[1:]):
            yield pa.Table.from_batches([batch.slice(start, end - start)])


def _texts(docs: DataFrame) -> DataFrame:
    return docs.select(F.lit(None).cast("long").alias("doc_id"), F.col("text").cast("string"))


def find_heads(docs: DataFrame, most_words: int = HEAD_WORDS, most_pairs: int = HEAD_PAIRS) -> Heads:
    """The most frequent words and pairs of all texts, with their checksums.

    A slice of text names those that make up at least one in ``most_words`` (or
    ``most_pairs``) of it.  Whatever is that frequent overall is so in some slice, so
    none is missed, and no slice names more than the head can hold.
    """

    def frequent(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in _slices(batches):
            found = Features(table, NO_HEADS)
            for pair, keys, crcs, most in ((False, found.texts.hashes, found.words, most_words),
                                           (True, found.keys, found.pairs, most_pairs)):
                keys, first, counts = np.unique(keys, return_index=True, return_counts=True)
                often = np.flatnonzero((counts * most >= counts.sum()) & (counts > 1))
                yield pa.record_batch({
                    "pair": np.full(len(often), pair), "key": keys[often].view(np.int64),
                    "crc": crcs[first[often]].astype(np.int64), "n": counts[often]})

    counted = materialize(_texts(docs).mapInArrow(frequent, "pair boolean, key long, crc long, n long")
                          .groupBy("pair", "key", "crc").agg(F.sum("n").alias("n")))
    heads = []
    for pair, most in ((False, most_words), (True, most_pairs)):
        top = counted.where(F.col("pair") == pair).orderBy(F.desc("n"), "key").limit(most) \
            .select("key", "crc").toArrow()
        heads.append(Head(top["key"].to_numpy().view(np.uint64), top["crc"].to_numpy().astype(np.uint32)))
    return Heads(*heads)


def bucket_totals(docs: DataFrame, buckets: int, heads: Heads = NO_HEADS) -> DataFrame:
    """How many features of all texts fall into each ``bucket``: ``n``, where there are any."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, dtype=np.int64)
        for table in _slices(batches):
            found = Features(table, heads)
            for crcs in (found.words, found.pairs):
                total += np.bincount(crcs % np.uint32(buckets), minlength=buckets)
        some = np.flatnonzero(total)
        yield pa.record_batch({"bucket": some, "n": total[some]})

    return _texts(docs).mapInArrow(count, "bucket long, n long") \
        .groupBy("bucket").agg(F.sum("n").alias("n"))


def bucket_gains(source: DataFrame, target: DataFrame, buckets: int) -> np.ndarray:
    """Each bucket's gain: 1000 times the log of its share in the target over that in the source.

    Both are totals by bucket.  One is added to every count; gains are rounded down.
    """
    both = source.sparkSession.range(buckets).withColumnRenamed("id", "bucket") \
        .join(source.withColumnRenamed("n", "s"), "bucket", "left") \
        .join(target.withColumnRenamed("n", "t"), "bucket", "left").fillna(0, ["s", "t"])
    all_s, all_t = both.agg(F.sum("s").cast("double"), F.sum("t").cast("double")).first()
    s, t = F.col("s").cast("double"), F.col("t").cast("double")
    gain = F.floor(1000 * F.log((t + 1) * F.lit(all_s + buckets) / ((s + 1) * F.lit(all_t + buckets))))
    return both.select("bucket", gain.alias("gain")).orderBy("bucket").toArrow()["gain"].to_numpy()


def weigh(docs: DataFrame, gains: np.ndarray, heads: Heads = NO_HEADS) -> DataFrame:
    """doc_id, n_words, n_features and weight: the mean gain of its features, rounded down."""

    def over(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in _slices(batches):
            found = Features(table, heads)
            texts, n = found.texts, table.num_rows
            pairs = np.maximum(texts.sizes - 1, 0)
            total = np.zeros(n, dtype=np.int64)
            for crcs, sizes in ((found.words, texts.sizes), (found.pairs, pairs)):
                sums = np.append(0, np.cumsum(gains[crcs % np.uint32(len(gains))]))
                ends = np.cumsum(sizes)
                total += sums[ends] - sums[ends - sizes]
            features = texts.sizes + pairs
            yield pa.record_batch({
                "doc_id": table["doc_id"].combine_chunks(), "n_words": texts.sizes,
                "n_features": features, "weight": total // np.maximum(features, 1)})

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")) \
        .mapInArrow(over, "doc_id long, n_words long, n_features long, weight long")


def gumbel_noise(doc_id: Column, seed: int) -> Column:
    """1000 times Gumbel noise, rounded down, from a digest of the seed and the id."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(doc_id.cast("string"), F.lit(""))), 256)
    unit = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / 4294967296.0
    return F.floor(-1000 * F.log(-F.log(unit)))


def rank_highest(scored: DataFrame, eligible: Column, percent: int) -> DataFrame:
    """Adds ``rank``, from 1, to the highest ``score`` values of the eligible rows; null for others.

    So many percent of the eligible rows are ranked, rounded down.  Ties go to the smaller
    ``doc_id``.  Rows are numbered within their score only; the numbers of rows with higher
    scores come from the counts of distinct scores, which are few.
    """
    rows = materialize(scored.withColumn("eligible", F.coalesce(eligible, F.lit(False))))
    counts = rows.where("eligible").groupBy("score").agg(F.count("*").alias("n"))
    drawn = percent * rows.where("eligible").count() // 100
    above = counts.select("score", (F.sum("n").over(Window.orderBy(F.desc("score"))) - F.col("n"))
                          .alias("above"), F.lit(True).alias("eligible"))
    within = F.row_number().over(Window.partitionBy("eligible", "score").orderBy(
        F.col("doc_id").asc_nulls_last(), *[c for c in scored.columns if c not in ("doc_id", "score")]))
    placed = rows.where("eligible").withColumn("within", within) \
        .join(above.drop("eligible"), "score") \
        .withColumn("rank", (F.col("above") + F.col("within")).cast("long")) \
        .withColumn("rank", F.when(F.col("rank") <= drawn, F.col("rank")))
    return placed.select(*scored.columns, "rank").unionByName(
        rows.where("not eligible").select(*scored.columns, F.lit(None).cast("long").alias("rank")))


def resample(docs: DataFrame, target: DataFrame, percent: int = 25, least_words: int = 20,
             buckets: int = 10_000, seed: int = 7) -> DataFrame:
    """Weigh every document by its likeness to the texts of ``target`` and draw some.

    Of the documents with at least ``least_words`` words, ``percent`` of a hundred are
    drawn.  Words are runs of digits, letters a-z (A-Z are lower-cased) and characters
    beyond ASCII.  Returns doc_id, n_words, n_features, weight, score (weight and noise)
    and rank in the order of drawing, null for documents not drawn.  A null text has no
    words and weighs 0.  Repeated rows each take part.
    """
    heads = find_heads(docs)
    gains = bucket_gains(bucket_totals(docs, buckets, heads), bucket_totals(target, buckets), buckets)
    score = F.col("weight") + gumbel_noise(F.col("doc_id"), seed)
    scored = weigh(docs, gains, heads).withColumn("score", score)
    return rank_highest(scored, F.col("n_words") >= least_words, percent)
