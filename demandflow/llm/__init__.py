"""Operators for preparing language-model training data: search, deduplication,
filtering, extraction, mixing, sharding and tokenization of text corpora."""
