"""Operators that turn a crawled document collection into training data for language models.

Every operator is a function from DataFrames to DataFrames with its own parameters; ``jobs`` names
the ready-made runs over a folder of tables. The collection is a table ``documents`` with at least
``doc_id`` (unique, never null) and ``text``.
"""
