"""Operators that turn a raw text corpus into training data for language models.

Nothing else in the library depends on this package. Unless documented otherwise, each operator
takes documents with the columns ``doc_id`` and ``text``, returns one row per input row, and
overwrites any input column with the same name as an output column.
"""
