"""Bounded samples of labelled documents, for fitting small models."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def fold(doc_id: Column, folds: int) -> Column:
    """A document's fold: the checksum of its id as text, modulo ``folds``."""
    return F.crc32(doc_id.cast("string")) % folds


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, max_rows: int,
                    held_out_fold: tuple[int, int] | None = None) -> DataFrame:
    """``text`` and ``label`` of at most ``max_rows`` labelled documents.

    Which rows are taken depends on a hash of the id alone.  The ids taken are few
    enough to send to every task, so texts are not shuffled.  Rows of the fold
    ``(folds, k)`` are left out, as are null ids, labels and texts.
    """
    usable = labels.where(F.col("doc_id").isNotNull() & F.col(label).isNotNull())
    if held_out_fold:
        folds, k = held_out_fold
        usable = usable.where(fold(F.col("doc_id"), folds) != k)
    taken = usable.select("doc_id", F.col(label).cast("int").alias("label")) \
        .orderBy(F.xxhash64("doc_id"), "doc_id", "label").limit(max_rows)
    return docs.where("text is not null").select("doc_id", "text") \
        .join(F.broadcast(taken), "doc_id").select("text", "label")
