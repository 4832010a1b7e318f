"""Preparing text corpora for language-model training: mixing, filtering, deduplication and archives."""
