"""Preparation of text corpora for language-model training: deduplication, filtering, scans, counts, packing."""
