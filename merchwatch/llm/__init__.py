"""Operators that prepare text corpora and embeddings for training language models.

Every operator takes a DataFrame and returns one. Nothing else in merchwatch imports this package.
"""
