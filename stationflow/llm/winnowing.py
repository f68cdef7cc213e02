"""Fingerprints of texts by winnowing, which find any long passage that two texts share.

Every run of ``gram`` characters has a rolling hash.  Of each ``window`` of neighbouring
runs the smallest hash is kept, the rightmost of equal ones, with its position.  Two
texts that share a passage of ``gram + window - 1`` characters or more hold a whole
window in common, and so keep the same hash of it.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from stationflow.llm.words import BASES, span_hashes

GRAM, WINDOW = 12, 32
KEPT = "array<struct<position: int, hash: long>>"


def kept_hashes(text: str, gram: int = GRAM, window: int = WINDOW) -> tuple[np.ndarray, np.ndarray]:
    """Positions, ascending, and 32-bit hashes that the fingerprint of a text keeps.

    A text shorter than a run is a run by itself; one shorter than a window is one window.
    """
    codes = np.frombuffer(text.encode("utf-32-le"), np.uint32).astype(np.uint64)
    if not len(codes):
        return np.zeros(0, np.int32), np.zeros(0, np.int64)
    gram = min(gram, len(codes))
    starts = np.arange(len(codes) - gram + 1)
    hashes = span_hashes(codes + np.uint64(1), starts, starts + gram, BASES[0]) >> np.uint64(32)
    # Smallest first means smallest hash and, of equal ones, furthest to the right.
    last = np.uint64(0xFFFFFFFF)
    least = hashes << np.uint64(32) | last - starts.astype(np.uint64)
    width, window = 1, min(window, len(least))
    while width < window:
        step = min(width, window - width)
        least = np.minimum(least[:-step], least[step:])
        width += step
    kept = least[np.flatnonzero(np.diff(least, prepend=~least[:1]))]
    return (last - (kept & last)).astype(np.int32), (kept >> np.uint64(32)).astype(np.int64)


def fingerprint(text: Column, gram: int = GRAM, window: int = WINDOW) -> Column:
    """What winnowing keeps of each text: an array of positions and hashes.

    A null text is an empty one and has an empty fingerprint.  Equal texts have equal ones.
    """

    @F.arrow_udf(KEPT)
    def of(texts: pa.Array) -> pa.Array:
        kept = [kept_hashes(t or "", gram, window) for t in texts.to_pylist()]
        ends = np.cumsum([0, *(len(p) for p, _ in kept)], dtype=np.int32)
        positions, hashes = (np.concatenate(c) if c else np.zeros(0) for c in (
            [p for p, _ in kept], [h for _, h in kept]))
        return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.StructArray.from_arrays(
            [pa.array(positions, pa.int32()), pa.array(hashes, pa.int64())], ["position", "hash"]))

    return of(text)


def as_text(kept: Column) -> Column:
    """A fingerprint as text: each position in decimal and hash in hexadecimal."""
    return F.array_join(F.transform(kept, lambda k: F.concat(
        k["position"].cast("string"), F.lit(":"), F.lower(F.hex(k["hash"])))), " ")


def likeness(one: Column, other: Column) -> Column:
    """The share, from 0 to 1, that two fingerprints have in common of their distinct hashes.

    It is close to the share of text in common, wherever that stands.  Two empty
    fingerprints are alike; an empty one is unlike any other.
    """
    a, b = F.array_distinct(one["hash"]), F.array_distinct(other["hash"])
    both = F.size(a) + F.size(b)
    return F.when(both == 0, 1.0).otherwise(2.0 * F.size(F.array_intersect(a, b)) / both)
