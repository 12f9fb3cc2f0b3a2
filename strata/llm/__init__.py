"""Preparing text corpora for language-model training: deduplication, filtering, mixing, packing and chat rendering."""
