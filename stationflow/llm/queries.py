"""Corpus queries over a data folder: each applies one operator to a whole table.

The operators return texts, spans and ids; these queries derive from them the
compact columns that reports and comparisons need.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stationflow.llm import (context_trees, embedding_dedup, filter_audit, importance, neighbours,
                             packing, pieces, quality_rules, simhash, substring_dedup, toxicity,
                             url_filter)
from stationflow.llm.labels import fold
from stationflow.sources.tables import read_table


def pack_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each token of every document lies in the packed training sequences."""
    pieces = packing.pack_documents(read_table(spark, data_dir, "documents"),
                                    packing.default_tokenizer("word_bpe_49k.json"))
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"),
                         "doc_tokens", "sequence_id", "offset")


#: Site rules of the crawl, as host, path and verdict.
URL_RULES = (url_filter.Rule("net", "/", "block"), url_filter.Rule("example.net", "/en/", "allow"),
             url_filter.Rule("example.com", "/de/", "block"), url_filter.Rule("org", "/fr/", "allow"))


def judge_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which crawled pages to keep, by the site rules and else by the url's likeness to them."""
    judged = url_filter.judge_urls(
        read_table(spark, data_dir, "pages").select("page_id", "url"), URL_RULES)
    return judged.select("page_id", "host", "path", "rule", "verdict", "score")


#: Quality labels of this fold, by checksum of the document's id, are never learnt from.
HELD_OUT_FOLD = (5, 0)


def score_corpus_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """How good each document's text is, by rules learnt from labelled documents."""
    docs = read_table(spark, data_dir, "documents")
    model = quality_rules.fit_rules(docs, read_table(spark, data_dir, "labels"),
                                    held_out_fold=HELD_OUT_FOLD)
    folds, k = HELD_OUT_FOLD
    return quality_rules.score_quality(docs.select("doc_id", "text"), model).select(
        "doc_id", (fold(F.col("doc_id"), folds) == k).alias("held_out"),
        F.col("quality").alias("score"), F.col("good").cast("int").alias("predicted"))


def grade_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """How severely toxic each document is, and whether to reject it."""
    docs = read_table(spark, data_dir, "documents")
    model = toxicity.fit_severity(docs, read_table(spark, data_dir, "labels"))
    return toxicity.grade_documents(docs.select("doc_id", "text"), model) \
        .select("doc_id", "severity", "toxic")


def encode_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sentence-piece ids of every document, and whether decoding them restores the text."""
    model = packing.default_tokenizer("piece_bpe_32k.model")
    encoded = read_table(spark, data_dir, "documents") \
        .select("doc_id", "text", pieces.encode_pieces(F.col("text"), model).alias("ids"))
    restored = pieces.decode_pieces(F.col("ids"), model) == F.coalesce("text", F.lit(""))
    return encoded.select("doc_id", "ids", F.size("ids").alias("n_ids"), restored.alias("restored"))


def remove_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each document repeats earlier passages, and a digest of what is left."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    cut = substring_dedup.remove_repeats(docs)
    words = F.btrim(F.regexp_replace("text", r"[\x20\x09-\x0D]+", " "), F.lit(" "))
    return cut.select("doc_id", "n_words", "n_removed", F.sha2(words, 256).alias("kept_sha256"))


def group_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint of every document and the group of near duplicates it belongs to."""
    groups = simhash.near_duplicate_groups(read_table(spark, data_dir, "documents"))
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
                         "component_id")


def score_corpus_likelihood(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely each text is under models of the corpus, a seventh of which they never saw."""
    return context_trees.score_texts(read_table(spark, data_dir, "documents"),
                                     fold(F.col("doc_id"), 7) == 2)


def search_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five nearest embeddings of every fiftieth one, among all others."""
    vectors = read_table(spark, data_dir, "embeddings")
    return neighbours.nearest(vectors, vectors.where("vec_id % 50 = 0"), k=5)


def link_near_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate embeddings of equal label: each one's links, group and whether it stays."""
    return embedding_dedup.link_near_vectors(read_table(spark, data_dir, "embeddings"))


def audit_filter_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each text filter removes from each language, in every order of running them."""
    return filter_audit.audit_text_filters(read_table(spark, data_dir, "documents"),
                                           read_table(spark, data_dir, "labels"))


def resample_towards_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much each document looks like the benchmark's texts, and the quarter drawn by that."""
    drawn = importance.resample(read_table(spark, data_dir, "documents"),
                                read_table(spark, data_dir, "benchmark"))
    return drawn.select("doc_id", "n_features", "weight", "score", "rank")
