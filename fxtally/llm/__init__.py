"""Preparation of text corpora for training language models.

Each module holds one operator over a table of documents or chat turns.
Nothing else in the package imports this one.
"""
