"""Preparing text corpora for training language models: scoring, extraction,
de-duplication, mixing, tokenising, web archives and exact vector search."""
