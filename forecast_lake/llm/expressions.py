"""Column expressions shared by the text operators."""

import json
import string
from collections.abc import Callable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

ASCII_WHITESPACE = " \t\n\x0b\x0c\r"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def text_or_empty(column_name: str = "text") -> Column:
    """Cast a column to string, replacing nulls with the empty string."""
    return F.coalesce(F.col(column_name).cast("string"), F.lit(""))


def split_into_words(text: Column) -> Column:
    """Split text into words on ASCII whitespace."""
    return F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0)


def split_into_lines(text: Column) -> Column:
    """Split text on line feeds, keeping empty lines."""
    return F.split(text, "\n")


def trimmed(text: Column) -> Column:
    """Strip leading and trailing ASCII whitespace."""
    return F.btrim(text, F.lit(ASCII_WHITESPACE))


def lower_ascii(text: Column) -> Column:
    """Lowercase A-Z, leaving all other characters unchanged."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once even if ``body`` uses it inside a loop."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def constant_array(values: Sequence, element_type: str) -> Column:
    """Build a large array from a single literal instead of one expression per element."""
    return F.from_json(F.lit(json.dumps(list(values))), f"array<{element_type}>")


def assign_fold(id_column: str, n_folds: int) -> Column:
    """Assign a deterministic, zero-based fold number for holding documents out of training."""
    return F.crc32(F.col(id_column).cast("string").cast("binary")) % n_folds
