"""Packing tokenised documents into training sequences by power-of-two pieces.

A document of n tokens is cut into pieces whose lengths are the powers of two
in the binary form of n (as many longest pieces as fit, then each smaller power
at most once).  Every piece is a sequence of its own, so no sequence crosses
documents and none needs padding; a trainer batches sequences of equal length.
"""

from __future__ import annotations

import os
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MAX_CACHED_WORDS = 1_000_000
DOCS_AT_ONCE = 256

PIECES = ("doc_id long, start long, length long, ids binary, doc_tokens long")


class WordIds:
    """Token ids of texts, as little-endian unsigned 32-bit bytes.

    For vocabularies that drop white space, a text's ids are those of its words
    in a row, so each distinct word is tokenised once and then looked up.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer
        self._tokenizer = Tokenizer.from_file(path)
        special = self._tokenizer.get_added_tokens_decoder()
        self._mark_id, mark = max(special.items())
        self._mark = mark.content
        self._known: dict[bytes, bytes] = {}

    def _one(self, text: str) -> bytes:
        return array("I", self._tokenizer.encode(text, add_special_tokens=False).ids).tobytes()

    def _learn(self, words: set[bytes]) -> None:
        # A special token between the words isolates them within one call.
        texts = {w: w.decode("utf-8") for w in words}
        plain = [w for w, t in texts.items() if self._mark not in t]
        for w in words.difference(plain):
            self._known[w] = self._one(texts[w])
        if plain:
            joined = self._mark.join(texts[w] for w in plain)
            ids = np.array(self._tokenizer.encode_batch_fast(
                [joined], add_special_tokens=False)[0].ids, dtype="<u4")
            ends = np.append(np.flatnonzero(ids == self._mark_id), len(ids)).tolist()
            data, at = ids.tobytes(), 0
            for w, end in zip(plain, ends, strict=True):
                self._known[w] = data[4 * at:4 * end]
                at = end + 1

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """The ids of each text; a null text is an empty one."""
        split = [(t or "").encode("utf-8").replace(b"\n", b" ").split(b" ") for t in texts]
        new = set().union(*split).difference(self._known)
        if new:
            if len(self._known) + len(new) > MAX_CACHED_WORDS:
                self._known.clear()
                new = set().union(*split)
            self._learn(new)
        return [b"".join(map(self._known.__getitem__, words)) for words in split]


_ENCODERS: dict[str, WordIds] = {}


def word_ids(path: str) -> WordIds:
    """The encoder of a vocabulary file, kept between the tasks of one worker process."""
    if path not in _ENCODERS:
        _ENCODERS[path] = WordIds(path)
    return _ENCODERS[path]


def binary_pieces(n_tokens: int, max_length: int) -> Iterator[tuple[int, int]]:
    """(start, length) of the pieces of a document, longest first."""
    start, length = 0, max_length
    while start < n_tokens:
        while length > n_tokens - start:
            length //= 2
        yield start, length
        start += length


def pack_documents(docs: DataFrame, tokenizer_path: str, end_id: int = 1,
                   max_length: int = 2048) -> DataFrame:
    """One row per piece of every document's tokens, each piece a whole sequence.

    ``docs`` needs ``doc_id`` and ``text``; other columns are not read.  The
    token stream of a document is its text's ids and then ``end_id``, so a null
    or empty text gives one piece holding ``end_id`` alone.  Repeated rows are
    packed as often as they occur; a null id is carried along.

    Returns doc_id, start (tokens of the document before the piece), length (a
    power of two up to ``max_length``, itself one), ids (little-endian unsigned
    32-bit), doc_tokens, sequence_id (unique) and offset (always 0).  Nothing is
    shuffled: documents are cut where they are read.
    """
    if max_length < 1 or max_length & (max_length - 1):
        raise ValueError("max_length must be a power of two")
    end = array("I", [end_id]).tobytes()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_ids(tokenizer_path)
        for batch in batches:
            for at in range(0, batch.num_rows, DOCS_AT_ONCE):
                part = batch.slice(at, DOCS_AT_ONCE)
                rows: list[tuple] = []
                for doc_id, ids in zip(part.column(0).to_pylist(),
                                       encoder.encode(part.column(1).to_pylist())):
                    ids += end
                    n = len(ids) // 4
                    rows += [(doc_id, s, k, ids[4 * s:4 * (s + k)], n)
                             for s, k in binary_pieces(n, max_length)]
                columns = list(zip(*rows))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(
                        columns, (pa.int64(), pa.int64(), pa.int64(), pa.binary(), pa.int64()))],
                    ["doc_id", "start", "length", "ids", "doc_tokens"])

    pieces = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")) \
        .mapInArrow(cut, PIECES)
    return pieces.select("*", F.monotonically_increasing_id().alias("sequence_id"),
                         F.lit(0).cast("long").alias("offset"))


def write_by_length(pieces: DataFrame, path: str) -> None:
    """Write sequences into one folder per length, the buckets a trainer draws batches from."""
    pieces.write.partitionBy("length").parquet(path)


def default_tokenizer(name: str) -> str:
    """Path of a vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)
