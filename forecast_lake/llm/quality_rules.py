"""Rule-based quality filtering, using only DataFrame operations.

Two rules apply per document: a minimum length and a limit on repetition. The third works across
documents: boilerplate lines shared by many documents of a host are removed, and a document that
consisted mostly of such lines is rejected.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forecast_lake.llm import site_lines
from forecast_lake.llm.expressions import (
    ASCII_WHITESPACE,
    let,
    split_into_lines,
    text_or_empty,
    trimmed,
    split_into_words,
)
from forecast_lake.llm.joins import unique_column_name, row_key, enrich_rows

SYMBOLS = "#*$%&|<>"
STATISTICS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
_REPEAT_WINDOW_WORDS = 3


@dataclass(frozen=True)
class QualityThresholds:
    """Thresholds for the quality rules. A value exactly at its threshold passes."""

    min_words: int = 50
    max_repeated_percent: int = 50
    # Short lines are menus and notices; a long one is more likely to be quoted content.
    short_line_words: int = 20
    max_short_line_documents: int = 8
    max_line_documents: int = 32
    max_removed_percent: int = 50


def apply_quality_rules(
    docs: DataFrame,
    host: str = "source",
    limits: QualityThresholds = QualityThresholds(),
) -> DataFrame:
    """Evaluate the quality rules for each document and remove its host's boilerplate lines.

    Adds the ``text_statistics``, ``base_failed`` (too short or repetitive), ``clean_text``,
    ``n_lines_removed``, ``n_words_removed``, ``depleted`` (too much removed) and ``kept``. Lines
    are compared after lowercasing, replacing numbers with 0 and collapsing whitespace.

    A null or empty text has no words, is rejected, and is copied unchanged to ``clean_text``. Null
    hosts are grouped as one host. Rows with the same id, host and text count as one document and
    get the same result.
    """
    lines = site_lines.hash_lines(docs, host, normalise_line)
    max_documents = F.when(
        F.col("words") <= limits.short_line_words, limits.max_short_line_documents
    ).otherwise(limits.max_line_documents)
    boilerplate = site_lines.count_documents_per_line(lines).filter(
        F.col("documents") > max_documents
    )
    stats_col = unique_column_name(docs, "_measured")

    def build_result_columns(removal: Column) -> dict[str, Column]:
        statistics = {name: F.col(stats_col)[name].cast("long") for name in STATISTICS}
        n_words = statistics["n_words"]
        n_words_removed = F.coalesce(removal["words"], F.lit(0))
        is_repetitive = (
            100 * statistics["n_repeat_words"] > limits.max_repeated_percent * n_words
        )
        base_failed = (n_words < limits.min_words) | is_repetitive
        exceeds_removal_limit = (
            100 * n_words_removed > limits.max_removed_percent * n_words
        )
        return statistics | {
            "base_failed": base_failed,
            "clean_text": site_lines.remove_lines(F.col("text"), removal["positions"]),
            "n_lines_removed": site_lines.count_positions(removal["positions"]),
            "n_words_removed": n_words_removed,
            "depleted": exceeds_removal_limit,
            "kept": ~base_failed & ~exceeds_removal_limit,
        }

    docs = docs.withColumn(stats_col, text_statistics(text_or_empty()))
    removals = site_lines.find_lines_to_remove(lines, boilerplate)
    return enrich_rows(
        docs, row_key(host, "text"), removals, build_result_columns
    ).drop(stats_col)


def normalise_line(line: Column) -> Column:
    """Trim and lowercase a line, replace each number with 0, and collapse whitespace."""
    collapsed = F.regexp_replace(trimmed(line), r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]", " ")
    return F.lower(F.regexp_replace(collapsed, "[0-9]+", "0"))


def text_statistics(text: Column) -> Column:
    """Return a struct of the ``STATISTICS`` for a non-null text.

    ``word_chars`` counts the characters in words, ``n_dup_lines`` the non-blank lines that
    duplicate an earlier line, and ``n_repeat_words`` the words covered by a repeated trigram.
    """
    non_blank_lines = F.filter(split_into_lines(text), lambda line: trimmed(line) != "")
    n_dup_lines = let(
        non_blank_lines, lambda lines: F.size(lines) - F.size(F.array_distinct(lines))
    )
    return let(
        split_into_words(text),
        lambda words: F.struct(
            F.size(words).alias("n_words"),
            F.length(F.translate(text, ASCII_WHITESPACE, "")).alias("word_chars"),
            F.regexp_count(text, F.lit(f"[{SYMBOLS}]")).alias("n_symbols"),
            n_dup_lines.alias("n_dup_lines"),
            F.when(F.size(words) > _REPEAT_WINDOW_WORDS, _count_repeated_words(words))
            .otherwise(0)
            .alias("n_repeat_words"),
        ),
    )


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by a repeated n-gram, using sorting to stay fast on long texts.

    Each n-gram's hash and start position are packed into one integer, and sorting these finds the
    candidates. Only those are sorted again by their words, which rules out hash collisions.
    """

    def get_ngram(start: Column) -> list[Column]:
        return [words[start + offset] for offset in range(_REPEAT_WINDOW_WORDS)]

    def unpack_ngram(packed: Column) -> Column:
        start = packed.bitwiseAND(2**31 - 1).cast("int")
        return F.struct(
            F.concat_ws(" ", *get_ngram(start)).alias("words"), start.alias("start")
        )

    def count_covered_words(starts: Column) -> Column:
        increments = F.transform(
            starts,
            lambda start, i: F.least(
                F.get(starts, i + 1) - start, F.lit(_REPEAT_WINDOW_WORDS)
            ),
        )
        return F.aggregate(increments, F.lit(0), lambda acc, x: acc + x)

    packed_ngrams = F.transform(
        F.sequence(F.lit(0), F.size(words) - _REPEAT_WINDOW_WORDS),
        lambda start: F.shiftleft(F.xxhash64(*get_ngram(start)), 31) + start,
    )
    candidates = _items_with_duplicate_key(
        packed_ngrams, lambda packed: F.shiftright(packed, 31)
    )
    repeated = _items_with_duplicate_key(
        F.transform(candidates, unpack_ngram), lambda ngram: ngram["words"]
    )
    return let(F.sort_array(repeated["start"]), count_covered_words)


def _items_with_duplicate_key(
    items: Column, key_fn: Callable[[Column], Column]
) -> Column:
    """Return the items whose key is not unique. ``key_fn`` must return a prefix of the sort key."""

    def find_duplicates(sorted_items: Column) -> Column:
        return F.filter(
            sorted_items,
            lambda item, i: (key_fn(item) == key_fn(F.get(sorted_items, i - 1)))
            | (key_fn(item) == key_fn(F.get(sorted_items, i + 1))),
        )

    return let(F.sort_array(items), find_duplicates)
