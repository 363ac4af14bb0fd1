"""Preparing text corpora for language-model training: sharding, duplicate
removal, decontamination, filtering, formatting and tokenisation as Spark jobs."""
