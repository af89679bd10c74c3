"""Preparing text corpora for language models: scoring, filtering, deduplication,
mixing, tokenising and packing documents at scale."""
