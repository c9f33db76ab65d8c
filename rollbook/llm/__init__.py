"""Operators that prepare a text corpus for training language models.

Each takes a DataFrame of documents with a `text` column, plus an integer `doc_id` where a unique
identifier is required. Nothing else in the library depends on this package.
"""
