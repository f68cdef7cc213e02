"""Scoring texts with a context-tree model of their bytes.

Each byte is predicted as eight binary decisions.  For every decision, a tree holds
counts of its outcomes after each context of up to ``DEPTH`` bytes back, across words
and to the start of the text.  Context-tree weighting mixes the Krichevsky-Trofimov
estimates of all depths, each node weighing its own estimate against those of its
longer contexts by how well either would have coded the training text.

Only distinct byte sequences and their counts travel between tasks.  A sequence is its
context and the byte after it.  The three bytes next to that byte choose the task that
holds the trees below them; the few contexts shorter than that are mixed on the driver.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stationflow.llm.words import BLOCK, Words
from stationflow.storage import materialize

#: Bytes of context, and how many of them, the latest ones, choose a sequence's bucket.
DEPTH, NEAR = 8, 3
DOCS_PER_CHUNK, CHUNKS_PER_BUCKET = 4000, 2
#: With 256 buckets or more, what the bucket leaves open of a sequence fits 64 bits.
LEAST_BUCKETS, MOST_BUCKETS = 257, 65521
BUCKETS_PER_PARTITION = 8
TOLD = "chunk int, bucket int, n int, keys binary, counts binary"
ANSWERS = "chunk int, bucket int, n int, answers binary"
SCORES = ("doc_id long, held_out boolean, n_tokens long, n_known long, base_score double, "
          "score double, bits_per_byte double")


def log_gamma(x: np.ndarray) -> np.ndarray:
    """Logarithm of the gamma function for x of 0.5 or more, by Stirling's series at x + 8."""
    y = x + 8
    shifted = np.log(x)
    for k in range(1, 8):
        shifted = shifted + np.log(x + k)
    return (y - 0.5) * np.log(y) - y + 0.5 * np.log(2 * np.pi) + 1 / (12 * y) \
        - 1 / (360 * y ** 3) + 1 / (1260 * y ** 5) - shifted


#: Most counts are small: log_gamma of n + 0.5 and of n + 1 for them.
SMALL = 4096
TABLES = {add: log_gamma(np.arange(SMALL) + add) for add in (0.5, 1.0)}


def _log_gamma_of(counts: np.ndarray, add: float) -> np.ndarray:
    found = TABLES[add][np.minimum(counts, SMALL - 1)]
    large = np.flatnonzero(counts >= SMALL)
    if len(large):
        found[large] = log_gamma(counts[large] + add)
    return found


def log_kt(zeros: np.ndarray, ones: np.ndarray) -> np.ndarray:
    """Log-probability of so many zeros and ones under the Krichevsky-Trofimov estimate."""
    return _log_gamma_of(zeros, 0.5) + _log_gamma_of(ones, 0.5) \
        - _log_gamma_of(zeros + ones, 1.0) - np.log(np.pi)


class Level(NamedTuple):
    """Nodes of one depth: outcome counts, log of the mixed probability, own estimate's weight."""
    zeros: np.ndarray
    ones: np.ndarray
    mixed: np.ndarray
    own: np.ndarray


def weighed(zeros: np.ndarray, ones: np.ndarray, longer: np.ndarray) -> Level:
    """Nodes whose longer contexts give the training text the log-probability ``longer``."""
    own = log_kt(zeros, ones)
    mixed = np.logaddexp(own, longer) - np.log(2)
    return Level(zeros, ones, mixed, np.exp(own - np.log(2) - mixed))


class Chances(NamedTuple):
    """The chance of a one at nodes, as far as contexts up to their depth tell it.

    It is ``settled`` plus ``rest`` times what the longer contexts say.
    """
    settled: np.ndarray
    rest: np.ndarray

    def below(self, up: np.ndarray, level: Level) -> Chances:
        """The same one byte of context further; ``up`` gives the parent of each node."""
        rest = self.rest[up]
        own = (level.ones + 0.5) / (level.zeros + level.ones + 1)
        return Chances(self.settled[up] + rest * level.own * own, rest * (1 - level.own))


class Subtrees:
    """The trees below the nearest bytes of context, from one bucket's distinct sequences."""

    def __init__(self, keys: np.ndarray, counts: np.ndarray, bucket: int, buckets: int):
        self.near = (keys >> np.uint64(48)).astype(np.int64) * buckets + bucket
        self.keys, self.counts, self.ups = [keys], [counts], []
        for _ in range(DEPTH - NEAR):  # one byte of context less each time
            last = self.keys[-1] & np.uint64(255)
            keys, up = np.unique(self.keys[-1] >> np.uint64(16) << np.uint64(8) | last,
                                 return_inverse=True)
            self.near = self.near[_firsts(up, len(keys))]
            self.keys.append(keys)
            self.counts.append(np.bincount(up, self.counts[-1], len(keys)).astype(np.int64))
            self.ups.append(up)

    def levels(self, step: int) -> tuple[list[Level], list[np.ndarray], np.ndarray, np.ndarray]:
        """The nodes of one of the eight decisions, longest contexts first.

        Also the parent of each node, the node of each sequence, and for each of the
        last level's nodes its context without the farthest byte, and the decision.
        """
        levels: list[Level] = []
        parents: list[np.ndarray] = []
        for depth, (keys, counts) in enumerate(zip(self.keys, self.counts)):
            before = keys >> np.uint64(8 - step)
            first = np.flatnonzero(np.diff(before, prepend=~before[:1]))
            node = np.repeat(np.arange(len(first)), np.diff(first, append=len(keys)))
            bit = (keys >> np.uint64(7 - step) & np.uint64(1)).astype(np.int64)
            ones = np.add.reduceat(counts * bit, first)
            zeros = np.add.reduceat(counts, first) - ones
            if depth:
                parents.append(node[self.ups[depth - 1][below]])
                longer = np.bincount(parents[-1], levels[-1].mixed, len(first))
                levels.append(weighed(zeros, ones, longer))
            else:
                leaf = node
                levels.append(Level(zeros, ones, log_kt(zeros, ones), np.ones(len(first))))
            below = first
        decision = 1 << step | (keys[first] & np.uint64(255)).astype(np.int64) >> (8 - step)
        return levels, parents, leaf, self.near[first] >> 8 << 8 | decision

    def sums(self) -> pa.Table:
        """What the contexts one byte shorter than the trees' roots need to know of them."""
        out = []
        for step in range(8):
            levels, _, _, above = self.levels(step)
            nodes, at = np.unique(above, return_inverse=True)
            out.append([nodes, *(np.bincount(at, x, len(nodes)) for x in levels[-1][:3])])
        return pa.table(dict(zip(("node", "zeros", "ones", "mixed"), map(np.concatenate, zip(*out)))))

    def log10_chances(self, nodes: np.ndarray, top: Chances) -> np.ndarray:
        """Log10-probability of each sequence's last byte after the others.

        ``top`` has the chances at the contexts above the trees, in the order of ``nodes``.
        """
        total = np.zeros(len(self.keys[0]))
        for step in range(8):
            levels, parents, leaf, above = self.levels(step)
            chances = top.below(np.searchsorted(nodes, above), levels[-1])
            for up, level in zip(parents[::-1], levels[-2::-1]):
                chances = chances.below(up, level)
            one = self.keys[0] >> np.uint64(7 - step) & np.uint64(1) == 1
            total += np.log10(np.where(one, chances.settled[leaf], 1 - chances.settled[leaf]))
        return total


def top_chances(nodes: np.ndarray, zeros: np.ndarray, ones: np.ndarray,
                mixed: np.ndarray) -> Chances:
    """The chances at the contexts above the subtrees, from sums over these.

    ``nodes`` ascend and hold the context, its latest byte first, and the decision.
    """
    levels, ups = [weighed(zeros, ones, mixed)], []
    for _ in range(NEAR - 1):
        nodes, up = np.unique(nodes >> 16 << 8 | nodes & 255, return_inverse=True)
        zeros, ones = (np.bincount(up, x, len(nodes)).astype(np.int64) for x in (zeros, ones))
        levels.append(weighed(zeros, ones, np.bincount(up, levels[-1].mixed, len(nodes))))
        ups.append(up)
    chances = Chances(np.zeros(1), np.ones(1)).below(np.zeros(len(nodes), dtype=np.int64), levels[-1])
    for up, level in zip(ups[::-1], levels[-2::-1]):
        chances = chances.below(up, level)
    return chances


def _firsts(group: np.ndarray, n: int) -> np.ndarray:
    """An item of each of ``n`` groups."""
    first = np.empty(n, dtype=np.int64)
    first[group] = np.arange(len(group))
    return first


class Asked(NamedTuple):
    """The distinct keys that a chunk has in one bucket, and where they come from."""
    bucket: int
    keys: np.ndarray
    #: All items in the order of their keys, and where each key's items start.
    items: np.ndarray
    starts: np.ndarray

    def spread(self, values: np.ndarray) -> np.ndarray:
        """The keys' values, for each of ``items``."""
        return np.repeat(values, np.diff(self.starts, append=len(self.items)))


def _by_bucket(bucket: np.ndarray, buckets: int,
               keys_of: Callable[[np.ndarray], np.ndarray]) -> Iterator[Asked]:
    """The distinct keys of the items in each bucket; larger bucket numbers are left out."""
    # Bucket and item number, sorted in place as one number, need half of argsort's memory.
    both = np.arange(len(bucket), dtype="<u8")
    both.view("<u2")[3::4] = bucket
    both.sort()
    order = both.view("<i4")[::2]
    ends = np.searchsorted(both, np.arange(1, buckets + 1, dtype=np.uint64) << np.uint64(48))
    for b, (start, end) in enumerate(zip(np.append(0, ends[:-1]), ends)):
        if end > start:
            items = order[start:end]
            keys = keys_of(items)
            rank = np.argsort(keys)
            keys = keys[rank]
            starts = np.flatnonzero(np.diff(keys, prepend=~keys[:1]))
            yield Asked(b, keys[starts], items[rank], starts)


def sequences(docs: pa.Table, buckets: int) -> tuple[np.ndarray, np.ndarray, Iterator[Asked]]:
    """Bytes per text, the text of each place in the chunk, and the sequences by bucket.

    A text is its words, A-Z lower-cased, each with a blank behind it, and one more
    blank as its end mark.  Zeros stand before it.
    """
    texts = [b" ".join([*(t or b"").lower().split(), b"", b""])
             for t in docs["text"].cast(pa.large_binary()).to_pylist()]
    sizes = np.array([len(t) for t in texts], dtype=np.int64)
    data = np.frombuffer(b"".join(x for t in texts for x in (bytes(DEPTH), t)), np.uint8)
    # Read as one number, the bytes before a place have the latest as the highest.
    context = np.ndarray(len(data) - DEPTH, "<u8", data, strides=(1,))
    doc = np.repeat(np.arange(len(texts), dtype=np.int32), sizes + DEPTH)[DEPTH:]
    bucket = np.empty(len(context), dtype=np.uint16)
    for at in range(0, len(bucket), BLOCK):
        bucket[at:at + BLOCK] = (context[at:at + BLOCK] >> np.uint64(40)) % np.uint64(buckets)
    # The zeros before all texts but the first are only context.
    gaps = np.cumsum(sizes + DEPTH)[:-1] - DEPTH
    bucket[(gaps[:, None] + np.arange(DEPTH)).ravel()] = buckets

    def keys_of(at: np.ndarray) -> np.ndarray:
        before = context[at]
        near = (before >> np.uint64(40)) // np.uint64(buckets)
        return near << np.uint64(48) | before << np.uint64(24) >> np.uint64(16) | data[at + DEPTH]

    return sizes, doc, _by_bucket(bucket, buckets, keys_of)


def distinct_words(words: Words, buckets: int) -> Iterator[Asked]:
    """The hashes of a chunk's words, by bucket."""
    bucket = (words.hashes >> np.uint64(33)) % np.uint64(buckets)
    return _by_bucket(bucket.astype(np.uint16), buckets, words.hashes.__getitem__)


def _squeeze(values: np.ndarray) -> bytes:
    """Numbers as compressed bytes: all first bytes, then all second ones, and so on."""
    planes = values.view(np.uint8).reshape(len(values), -1).T.tobytes()
    return pa.compress(planes, codec="zstd", asbytes=True)


def _unsqueeze(data: bytes, n: int, kind: str) -> np.ndarray:
    size = np.dtype(kind).itemsize
    planes = pa.decompress(data, n * size, codec="zstd", asbytes=True)
    return np.ascontiguousarray(np.frombuffer(planes, np.uint8).reshape(size, n).T).view(kind).ravel()


class Gathered:
    """What all chunks told one bucket, summed by key."""

    def __init__(self, table: pa.Table):
        self.chunks, self.sizes = table["chunk"], table["n"].to_pylist()
        told = [_unsqueeze(d, n, "u8") for d, n in zip(table["keys"].to_pylist(), self.sizes)]
        self.keys = np.unique(np.concatenate(told))
        self.counts = np.zeros(len(self.keys), dtype=np.int64)
        #: Where each chunk's keys, of which none repeats, lie among all.
        self.at = []
        for keys, d, n in zip(told, table["counts"].to_pylist(), self.sizes):
            self.at.append(np.searchsorted(self.keys, keys).astype(np.int32))
            self.counts[self.at[-1]] += _unsqueeze(d, n, "u4")

    def answer(self, bucket: int, values: np.ndarray) -> pa.Table:
        """Each chunk's answers, in the order of the keys that it told."""
        return pa.table({
            "chunk": self.chunks, "bucket": pa.array([bucket] * len(self.at), pa.int32()),
            "n": pa.array(self.sizes, pa.int32()),
            "answers": pa.array([_squeeze(values[at]) for at in self.at], pa.binary())})


def _pack_docs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The documents of each chunk in a batch as one compressed value: they travel twice."""
    options = pa.ipc.IpcWriteOptions(compression="zstd")
    for batch in batches:
        chunk = batch.column("chunk").to_numpy()
        order = np.argsort(chunk, kind="stable")
        packed = []
        for rows in np.split(order, np.flatnonzero(np.diff(chunk[order])) + 1):
            sink = pa.BufferOutputStream()
            with pa.ipc.new_stream(sink, batch.schema, options=options) as stream:
                stream.write_batch(batch.take(pa.array(rows)))
            packed.append((chunk[rows[0]], sink.getvalue().to_pybytes()))
        numbers, data = zip(*packed)
        yield pa.record_batch([pa.array(numbers, pa.int32()), pa.array(data, pa.binary())],
                              ["chunk", "docs"])


def _unpack_docs(table: pa.Table) -> pa.Table:
    return pa.concat_tables(pa.ipc.open_stream(d).read_all() for d in table["docs"].to_pylist())


def _each_bucket(
        work: Callable[[int, Gathered], pa.Table]
) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Do the work for every bucket of a partition that holds whole buckets."""
    def over(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        full = [b for b in batches if b.num_rows]
        if full:
            table = pa.Table.from_batches(full)
            bucket = table["bucket"].to_numpy()
            for b in np.unique(bucket).tolist():
                yield from work(b, Gathered(table.filter(pa.array(bucket == b)))).to_batches()
    return over


def score_texts(docs: DataFrame, held_out: Column) -> DataFrame:
    """Score every text with models learnt from the documents that are not ``held_out``.

    ``docs`` needs ``doc_id`` and ``text``; ``held_out`` is a condition on its columns
    (null: false).  Tokens are the words of the text, A-Z lower-cased, and one end
    mark.  Returns doc_id, held_out, n_tokens, n_known (tokens that occur in training),
    train_tokens, base_score (log10-probability by word frequencies, adding one to
    each count), score (log10-probability by the context trees) and bits_per_byte (the
    code length of the score over the bytes of words and of one separator for each
    token).  A null text is an empty one: a lone end mark.  Repeated rows each count.
    """
    chunks = max(1, -(-docs.count() // DOCS_PER_CHUNK))
    word_buckets = min(MOST_BUCKETS, max(1, chunks // CHUNKS_PER_BUCKET))
    buckets = min(MOST_BUCKETS, max(LEAST_BUCKETS, chunks // CHUNKS_PER_BUCKET))
    chunked = docs.select(
        F.col("doc_id").cast("long"), F.col("text").cast("string"),
        F.coalesce(held_out, F.lit(False)).alias("held_out"),
        F.pmod(F.xxhash64("doc_id", F.length("text")), F.lit(chunks)).cast("int").alias("chunk"))

    by_chunk = chunked.mapInArrow(_pack_docs, "chunk int, docs binary").groupBy("chunk")

    def tell(key: tuple[pa.Scalar, ...], packed: pa.Table) -> pa.Table:
        table = _unpack_docs(packed)
        learnt = ~table["held_out"].to_numpy(zero_copy_only=False)
        rows = []

        def add(first: int, doc: np.ndarray, groups: Iterator[Asked]) -> None:
            for a in groups:
                counts = np.add.reduceat(learnt[doc[a.items]], a.starts, dtype=np.uint32)
                rows.append((key[0].as_py(), first + a.bucket, len(a.keys),
                             _squeeze(a.keys), _squeeze(counts)))

        words = Words(table, lower=True)
        add(buckets, words.doc, distinct_words(words, word_buckets))
        del words  # before the sequences, which take most memory
        add(0, *sequences(table, buckets)[1:])
        return pa.table([pa.array(c, t) for c, t in zip(zip(*rows), (
            pa.int32(), pa.int32(), pa.int32(), pa.binary(), pa.binary()))],
            ["chunk", "bucket", "n", "keys", "counts"])

    # The partitions written hold whole buckets, so that nothing told is shuffled again, and
    # what was shuffled before doesn't stay on disk beside them.
    partitions = -(-(buckets + word_buckets) // BUCKETS_PER_PARTITION)
    told = materialize(by_chunk.applyInArrow(tell, TOLD).repartition(partitions, "bucket"),
                       free_shuffles=True)
    of_words, of_sequences = told.where(F.col("bucket") >= buckets), told.where(F.col("bucket") < buckets)

    def total(bucket: int, told: Gathered) -> pa.Table:
        return pa.table({"n": [int(told.counts.sum())], "v": [int((told.counts > 0).sum())]})

    n, v = of_words.mapInArrow(_each_bucket(total), "n long, v long").agg(F.sum("n"), F.sum("v")).first()
    # The end mark is one more word, which every text has once.
    ends = chunked.where("not held_out").count()
    n, v = (n or 0) + ends, (v or 0) + (ends > 0)

    def subtree_sums(bucket: int, told: Gathered) -> pa.Table:
        return Subtrees(told.keys, told.counts, bucket, buckets).sums()

    # A node is two bytes of context and a decision, so their number is bounded.
    sums = of_sequences \
        .mapInArrow(_each_bucket(subtree_sums), "node long, zeros double, ones double, mixed double") \
        .groupBy("node").agg(*[F.sum(c).alias(c) for c in ("zeros", "ones", "mixed")]) \
        .orderBy("node").toArrow()
    nodes, zeros, ones, mixed = (c.to_numpy() for c in sums.columns)
    top = top_chances(nodes, zeros.astype(np.int64), ones.astype(np.int64), mixed)

    def answer_words(bucket: int, told: Gathered) -> pa.Table:
        return told.answer(bucket, told.counts)

    def answer_sequences(bucket: int, told: Gathered) -> pa.Table:
        trees = Subtrees(told.keys, told.counts, bucket, buckets)
        return told.answer(bucket, trees.log10_chances(nodes, top).astype(np.float32))

    answers = of_words.mapInArrow(_each_bucket(answer_words), ANSWERS) \
        .unionByName(of_sequences.mapInArrow(_each_bucket(answer_sequences), ANSWERS))

    def score(packed: pa.Table, answered: pa.Table) -> pa.Table:
        table = _unpack_docs(packed)
        found = {b: (d, k) for b, d, k in zip(*(answered[c].to_pylist()
                                                for c in ("bucket", "answers", "n")))}
        words = Words(table, lower=True)
        n_tokens = words.sizes + 1
        # Every text has its end mark, known if training has any text.
        known = np.full(len(n_tokens), int(ends > 0))
        base = np.full(len(n_tokens), np.log10((ends + 1) / (n + v + 1)))
        for a in distinct_words(words, word_buckets):
            counts, of = _unsqueeze(*found[buckets + a.bucket], "i8"), words.doc[a.items]
            known += np.bincount(of[a.spread(counts) > 0], minlength=len(n_tokens))
            base += np.bincount(of, a.spread(np.log10((counts + 1) / (n + v + 1))), len(n_tokens))
        del words  # before the sequences, which take most memory
        sizes, doc, asked = sequences(table, buckets)
        scores = np.zeros(len(sizes))
        for a in asked:
            chances = _unsqueeze(*found[a.bucket], "f4").astype(np.float64)
            scores += np.bincount(doc[a.items], a.spread(chances), len(sizes))
        return pa.table({
            "doc_id": table["doc_id"], "held_out": table["held_out"], "n_tokens": n_tokens,
            "n_known": known, "base_score": base, "score": scores,
            "bits_per_byte": -scores / np.log10(2) / sizes})

    return by_chunk.cogroup(answers.groupBy("chunk")) \
        .applyInArrow(score, SCORES) \
        .withColumn("train_tokens", F.lit(n).cast("long"))
