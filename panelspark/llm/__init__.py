"""Operators that turn a corpus of documents into training data for language models.

Nothing else in the library depends on this package. `jobs` applies each operator to a directory of tables.
"""
