"""Operators that turn a corpus of documents into language-model training data.

Each module holds one operator over plain DataFrames; ``queries`` applies them to the tables
``documents``, ``labels`` and ``embeddings`` of a folder. Operators read only the columns they
name, so extra columns never clash with their results.
"""
