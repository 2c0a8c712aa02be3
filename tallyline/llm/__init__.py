"""Preparation of text corpora for language-model training.

Each module holds one operator over a table of documents (or embeddings) and
the query that runs it over the tables of one folder.  Nothing else in the
library imports this package.
"""
