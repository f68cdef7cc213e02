"""The words of many texts at once, as positions and hashes instead of Python strings."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

#: Odd numbers whose powers tell the places in a hashed sequence apart.
BASES = (0x9E3779B97F4A7C15, 0xD1B54A32D192ED03)
#: Stands for a missing id: such documents come last.
NO_ID = np.iinfo(np.int64).max
#: Bytes, or words, that are hashed at once.
BLOCK = 1 << 20
BLANKS = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])
BYTE_CODES = np.random.default_rng(5).integers(1 << 64, size=256, dtype=np.uint64)
LOWER = np.frombuffer(bytes(range(256)).lower(), dtype=np.uint8)


def span_hashes(items: np.ndarray, starts: np.ndarray, ends: np.ndarray, base: int) -> np.ndarray:
    """A hash of the items (bytes or hashes) from each start to its end; starts ascend.

    Items times falling powers of the base are summed once.  A span's own sum is the
    difference of two such sums, times the rising power of its start.
    """
    found = np.empty(len(starts), dtype=np.uint64)
    at = 0
    while at < len(starts):
        to = max(at + 1, int(np.searchsorted(starts, starts[at] + BLOCK)))
        low, n = starts[at], int(ends[to - 1] - starts[at])
        part = items[low:low + n]
        falling = np.multiply.accumulate(np.full(n, pow(base, -1, 1 << 64), dtype=np.uint64))
        rising = np.multiply.accumulate(np.full(n, base, dtype=np.uint64))
        sums = np.zeros(n + 1, dtype=np.uint64)
        np.cumsum((BYTE_CODES[part] if part.dtype == np.uint8 else part) * falling, out=sums[1:])
        start, end = starts[at:to] - low, ends[at:to] - low
        found[at:to] = (sums[end] - sums[start]) * rising[start]
        at = to
    return (found ^ (found >> np.uint64(32))) * np.uint64(BASES[0])


class Words:
    """All words of a chunk of documents in a row: where they lie in the texts, and hashes.

    Words are what white space separates, or other bytes that ``apart`` marks; ``lower``
    turns A-Z into a-z.
    """

    def __init__(self, docs: pa.Table, lower: bool = False, apart: np.ndarray = BLANKS):
        texts = pa.concat_arrays(docs["text"].cast(pa.large_binary()).fill_null(b"").chunks)
        _, offsets, data = texts.buffers()
        self.edges = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
        self.data = np.frombuffer(data or b"", np.uint8)
        if lower:
            self.data = LOWER[self.data]
        low, high = self.edges[0], self.edges[-1]
        inside = ~apart[self.data[low:high]]
        # A word also starts, or ends, where its document does.
        cut = self.edges[(self.edges > low) & (self.edges < high)] - low
        begins, closes = inside.copy(), inside.copy()
        begins[1:] &= ~inside[:-1]
        closes[:-1] &= ~inside[1:]
        begins[cut], closes[cut - 1] = inside[cut], inside[cut - 1]
        self.starts, self.ends = np.flatnonzero(begins) + low, np.flatnonzero(closes) + low + 1
        self.hashes = span_hashes(self.data, self.starts, self.ends, BASES[1])
        self.ids = docs["doc_id"].fill_null(NO_ID).to_numpy()
        self.first = np.searchsorted(self.starts, self.edges)
        self.sizes = np.diff(self.first)
        self.doc = np.repeat(np.arange(len(texts)), self.sizes)
        self.place = np.arange(len(self.starts)) - self.first[self.doc]

    def windows(self, size: int) -> np.ndarray:
        """Where a window of so many words starts within one document."""
        return np.flatnonzero(self.place + size <= self.sizes[self.doc])

    def window_hashes(self, at: np.ndarray, size: int, base: int) -> np.ndarray:
        """Hashes of the windows that start at the given places."""
        return span_hashes(self.hashes, at, at + size, base)

    def without(self, gone: np.ndarray) -> list[bytes]:
        """The texts without the words marked; a line break stands where a passage was inside."""
        data, texts = self.data.tobytes(), []
        for i in range(len(self.sizes)):
            a, b = self.first[i], self.first[i + 1]
            if gone[a:b].any():
                turns = a + np.flatnonzero(np.diff(gone[a:b], prepend=True, append=True))
                texts.append(b"\n".join(data[s:e] for s, e in zip(
                    self.starts[turns[::2]].tolist(), self.ends[turns[1::2] - 1].tolist())))
            else:
                texts.append(data[self.edges[i]:self.edges[i + 1]])
        return texts
