"""From raw documents to training sequences: filter, deduplicate and pack a corpus.

Each stage is a function of (spark, docs, data_dir) and works on what the stage
before it kept.  Between stages the documents are written as Parquet in the shared
folder, so a lost executor never costs more than the stage at hand.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stationflow.llm import packing, quality_rules, simhash, substring_dedup, toxicity
from stationflow.llm.queries import HELD_OUT_FOLD
from stationflow.sources.tables import read_table
from stationflow.storage import job_dir


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The documents that a severity model, fitted on the labelled ones, doesn't reject."""
    model = toxicity.fit_severity(docs, read_table(spark, data_dir, "labels"))
    return docs.where(toxicity.severity(F.col("text"), model) < toxicity.REJECT_AT)


def drop_poor(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The documents that rules learnt from labelled ones call good."""
    model = quality_rules.fit_rules(docs, read_table(spark, data_dir, "labels"),
                                    held_out_fold=HELD_OUT_FOLD)
    whole = docs.select("text", F.struct("*").alias("document"))
    return quality_rules.score_quality(whole, model).where("good").select("document.*")


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near duplicates, the one of smallest id."""
    return simhash.keep_one_of_each(docs, shingle=4, radius=4)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Every document without the passages that earlier text holds already."""
    others = [c for c in docs.columns if c not in ("doc_id", "text")]
    cut = substring_dedup.remove_repeats(docs.select("doc_id", "text", F.struct(*others).alias("others")))
    return cut.select("doc_id", "text", "others.*") \
        .withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) \
        .select(docs.columns)


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The documents' tokens as sequences whose lengths are powers of two."""
    return packing.pack_documents(docs, packing.default_tokenizer("word_bpe_49k.json"))


STAGES = [
    ("toxicity", drop_toxic),
    ("quality", drop_poor),
    ("near_duplicates", drop_near_copies),
    ("repeated_passages", cut_repeated_passages),
    ("packing", pack),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """The training sequences of ``documents`` after all stages."""
    folder = job_dir(spark, "corpus_pipeline")
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        path = os.path.join(folder, name)
        kept = stage(spark, docs, data_dir)
        if stage is pack:
            packing.write_by_length(kept, path)
        else:
            kept.write.parquet(path)
        # The folders' names give lengths back as the last column, of another type.
        docs = spark.read.parquet(path).select(
            *[F.col(f"`{f.name}`").cast(f.dataType).alias(f.name) for f in kept.schema])
    return docs
