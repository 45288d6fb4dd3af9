"""Preparing text corpora and embeddings for language-model training.

Each module is one operator over DataFrames; ``queries`` applies them to a
folder of tables.  Nothing outside this package imports it.
"""
