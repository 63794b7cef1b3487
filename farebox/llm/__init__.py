"""Preparing text corpora for language-model training: filtering, deduplication,
decontamination, mixing, sharding, extraction and search over Spark tables."""
