"""Operators that prepare text corpora, pages and embeddings for model training.

Each module holds one operator over plain DataFrames; ``queries`` applies them
to the stored tables.
"""
