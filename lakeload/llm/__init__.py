"""Operators that prepare text for training language models.

Each module holds one operator and the job that applies it to a folder of
tables (``documents``, ``pages``, ``benchmark``, ``labels``, ``embeddings``).
Nothing else in the library imports this package.
"""
