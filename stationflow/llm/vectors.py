"""Embedding columns as packed bytes, checked once so that searches can rely on them."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def usable(vector: Column) -> Column:
    """True for vectors that have a direction: no null or non-finite part, not all zero."""
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf"))
    return F.coalesce(F.forall(vector, finite) & F.exists(vector, lambda x: x != 0), F.lit(False))


def usable_vectors(vectors: DataFrame) -> DataFrame:
    """``vec_id`` and ``vector`` of usable vectors; of several with one id, the smallest."""
    return vectors.where("vec_id is not null").where(usable(F.col("embedding"))) \
        .groupBy(F.col("vec_id").cast("long").alias("vec_id")) \
        .agg(F.min("embedding").alias("vector"))


def matrix(column) -> np.ndarray:
    """An Arrow column of equally long vectors as rows of a matrix, in double precision."""
    flat = column.combine_chunks()
    return flat.flatten().to_numpy().astype(np.float64).reshape(len(flat), -1)


def unit(rows: np.ndarray) -> np.ndarray:
    """Each row at length one; scaled first, so that no square over- or underflows."""
    rows = rows / np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.sqrt((rows * rows).sum(axis=1, keepdims=True))
