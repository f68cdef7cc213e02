"""Asking one question about many keys at once: columns of numbers as packed bytes.

Chunks of documents hold far more distinct keys (hashes of words or passages) than
Spark rows are good for.  So a chunk sends each bucket of keys one row of packed
columns, and the bucket, which sees a key's rows from every chunk, answers alike.
A key reaches its bucket once per chunk, so keys common to all documents are no
burden to any task.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

import numpy as np
import pyarrow as pa


def packed_schema(names: Sequence[str]) -> str:
    """Schema of rows with packed columns."""
    return ", ".join(["chunk int", "bucket int", *(f"{n} binary" for n in names)])


def pack(owner: str, own: int, other: np.ndarray, columns: Mapping[str, np.ndarray]) -> pa.Table:
    """One row for each value of ``other``, holding the items that have it.

    ``owner`` names the column, ``chunk`` or ``bucket``, that is ``own`` in every
    row; ``other`` gives the value of the other one for each item.
    """
    order = np.argsort(other, kind="stable")
    sorted_other = other[order]
    starts = np.flatnonzero(np.diff(sorted_other, prepend=-1))
    ends = np.append(starts[1:], len(order)).tolist()
    to = pa.array(sorted_other[starts].astype(np.int32))
    own_column = pa.array(np.full(len(starts), own, dtype=np.int32))
    out = {"chunk": own_column, "bucket": to} if owner == "chunk" else \
        {"chunk": to, "bucket": own_column}
    for name, values in columns.items():
        data, size = values[order].tobytes(), values.dtype.itemsize
        out[name] = pa.array([data[s * size:e * size] for s, e in zip(starts.tolist(), ends)],
                             pa.binary())
    return pa.table(out)


def unpack(table: pa.Table, types: Mapping[str, str]) -> dict[str, np.ndarray]:
    """The items of all rows: their chunks, and the packed columns by name and type."""
    out = {n: np.frombuffer(b"".join(table[n].to_pylist()), dtype=t) for n, t in types.items()}
    first, kind = next(iter(types.items()))
    sizes = [len(b) // np.dtype(kind).itemsize for b in table[first].to_pylist()]
    return {"chunk": np.repeat(table["chunk"].to_numpy(), sizes), **out}


def among(values: np.ndarray, known: np.ndarray) -> np.ndarray:
    """Which hashes occur in the sorted array ``known``."""
    found = np.zeros(len(values), dtype=bool)
    if len(known):
        # Most hashes miss this table of low bits and need no search.
        low = np.uint64((1 << 20) - 1)
        seen = np.zeros(1 << 20, dtype=bool)
        seen[known & low] = True
        maybe = np.flatnonzero(seen[values & low])
        at = np.minimum(np.searchsorted(known, values[maybe]), len(known) - 1)
        found[maybe] = known[at] == values[maybe]
    return found
