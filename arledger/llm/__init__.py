"""Preparing text corpora for language-model training: deduplication, quality,
extraction, decontamination, sharding, packing and token files, all as Spark jobs.

Nothing else in the library imports this package.
"""
