"""Preparing text corpora for language-model training.

One module per operation.  Each has a general operator that takes DataFrames
and parameters, and a thin query that applies it to a folder of delivered
tables (``documents``, ``pages``, ``labels``, ``embeddings``).
"""
