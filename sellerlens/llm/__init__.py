"""Preparation of text corpora for language-model training.

Each module holds one operator on a ``documents`` table (``doc_id``, ``text``
and any further columns) or on crawled ``pages``; ``queries`` runs them over
a folder of tables. Nothing outside this package imports it.
"""
