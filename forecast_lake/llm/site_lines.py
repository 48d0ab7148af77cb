"""Find, count and remove lines that repeat across a host's documents."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forecast_lake.llm.expressions import let, split_into_lines
from forecast_lake.llm.joins import hash_columns, salted_join, row_key
from forecast_lake.scratch import materialize


def hash_lines(
    docs: DataFrame, host_column: str, normalize: Callable[[Column], Column]
) -> DataFrame:
    """Materialize one narrow row for each line that is non-empty after normalization.

    Each row has the document ``key``, the ``site`` and ``line`` hashes, the line's zero-based
    ``position``, and its count of space-separated ``words``.
    """
    keyed_docs = docs.select(
        row_key(host_column, "text").alias("key"),
        hash_columns(host_column).alias("site"),
        "text",
    )
    normalized = F.transform(
        split_into_lines(F.col("text")), lambda line: normalize(line)
    )
    lines = keyed_docs.select(
        "key", "site", F.posexplode(normalized).alias("position", "line")
    )
    space_count = F.octet_length("line") - F.octet_length(F.replace("line", F.lit(" ")))
    return materialize(
        lines.filter(F.col("line") != "").withColumns(
            {"words": space_count + 1, "line": F.xxhash64("line")}
        )
    )


def count_documents_per_line(lines: DataFrame) -> DataFrame:
    """Return the counts of ``words`` and distinct ``documents`` per ``site`` and ``line``."""
    distinct_lines = lines.select("site", "line", "words", "key").distinct()
    return distinct_lines.groupBy("site", "line").agg(
        F.max("words").alias("words"), F.count("*").alias("documents")
    )


def find_lines_to_remove(lines: DataFrame, boilerplate: DataFrame) -> DataFrame:
    """Return the ``positions`` and total ``words`` of boilerplate lines per affected ``key``."""
    boilerplate = materialize(boilerplate.select("site", "line", "documents"))
    matches = salted_join(
        lines, boilerplate, ["site", "line"], count="documents", spread=F.col("key")
    )
    distinct_matches = (
        matches.select("key", "position", "words").repartition("key").distinct()
    )
    return materialize(
        distinct_matches.groupBy("key").agg(
            F.collect_list("position").alias("positions"), F.sum("words").alias("words")
        )
    )


def remove_lines(text: Column, positions: Column) -> Column:
    """Remove the lines at ``positions``, or return the text unchanged if ``positions`` is null."""

    def join_remaining_lines(lines: Column) -> Column:
        remaining_positions = F.array_except(
            F.sequence(F.lit(0), F.size(lines) - 1), positions
        )
        return F.array_join(
            F.transform(remaining_positions, lambda position: lines[position]), "\n"
        )

    return F.when(positions.isNull(), text).otherwise(
        let(split_into_lines(text), join_remaining_lines)
    )


def count_positions(positions: Column) -> Column:
    """Return the number of line positions, or 0 if ``positions`` is null."""
    return F.coalesce(F.array_size(positions), F.lit(0)).cast("long")
