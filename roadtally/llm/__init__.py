"""Operators that prepare a text corpus for training language models.

They take and return DataFrames of documents, which have at least ``doc_id`` (an integer) and ``text``.
``queries`` applies each of them to a folder of tables. Nothing else in the library depends on this package.
"""
