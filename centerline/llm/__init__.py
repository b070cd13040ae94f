"""Preparing text corpora for language-model training.

Each module holds one operator over DataFrames of documents, vectors or
conversations; ``queries`` applies them to stored tables.
"""
