"""Operators that prepare text for training language models.

Each module holds one operator with a general interface (DataFrames in,
DataFrames out) and the query that applies it to the ``documents`` or
``embeddings`` table of a folder.
"""
