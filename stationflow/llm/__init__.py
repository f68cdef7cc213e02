"""Preparing text corpora for language-model training: filtering, scoring,
deduplication, tokenising and packing, each as Spark jobs over whole tables."""
