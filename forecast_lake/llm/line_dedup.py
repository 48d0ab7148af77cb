"""Boilerplate removal based on per-site line frequency, using only DataFrame operations."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forecast_lake.llm import site_lines
from forecast_lake.llm.expressions import trimmed
from forecast_lake.llm.joins import salted_join, row_key, enrich_rows
from forecast_lake.scratch import materialize


def drop_boilerplate(
    docs: DataFrame, host: str = "source", max_ratio: float = 0.02, min_pages: int = 5
) -> DataFrame:
    """Drop lines from ``text`` that appear on more than ``max_ratio`` of their host's pages.

    This removes menus, footers and notices that recur within a site, but keeps quotations spread
    thinly across many sites. A line must also appear on at least ``min_pages`` pages, since every
    line has a high ratio on a tiny site. Lines are trimmed for comparison. Adds ``n_lines_dropped``.

    Blank lines are always kept, and entirely blank pages are not counted. Null and empty texts are
    returned unchanged; a page containing only boilerplate becomes empty. Null hosts are grouped as
    one host. Rows with the same id, host and text count as one page and are cleaned identically. A
    line with a ratio of exactly ``max_ratio`` is kept.
    """
    lines = site_lines.hash_lines(docs, host, trimmed)
    page_counts = (
        lines.select("site", "key")
        .distinct()
        .groupBy("site")
        .agg(F.count("*").alias("pages"))
    )
    frequent_lines = site_lines.count_documents_per_line(lines).filter(
        F.col("documents") >= min_pages
    )
    line_stats = salted_join(
        frequent_lines,
        materialize(page_counts),
        ["site"],
        count="pages",
        spread=F.col("line"),
    )
    boilerplate = line_stats.filter(F.col("documents") / F.col("pages") > max_ratio)
    return enrich_rows(
        docs,
        row_key(host, "text"),
        site_lines.find_lines_to_remove(lines, boilerplate),
        lambda removals: {
            "text": site_lines.remove_lines(F.col("text"), removals["positions"]),
            "n_lines_dropped": site_lines.count_positions(removals["positions"]),
        },
    )
