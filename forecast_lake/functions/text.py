"""Exact string predicates. Nothing is trimmed, case-folded or normalised."""

from pyspark.sql import Column


def matches_fully(text: Column, pattern: str) -> Column:
    """Check whether all of ``text`` matches. Unlike ``$``, this rejects a trailing newline."""
    return text.rlike(rf"\A(?:{pattern})\z")


def is_blank(text: Column) -> Column:
    """Check whether ``text`` is null or empty."""
    return text.isNull() | (text == "")
