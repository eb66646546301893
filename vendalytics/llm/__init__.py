"""Operators that prepare text corpora, web archives and vectors for model training."""
