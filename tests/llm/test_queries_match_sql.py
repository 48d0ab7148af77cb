"""Check that columns expressible in SQL match DuckDB's results on the same tables."""

from importlib.resources import files

import duckdb
import pytest

from forecast_lake.llm import queries
from tests.duck import assert_same_table


@pytest.mark.parametrize(
    ("query", "statement"),
    [
        (queries.quality_rules, "text_statistics"),
        (queries.line_dedup, "text_without_boilerplate"),
        (queries.balanced_shards, "byte_balanced_shards"),
        (queries.url_verdicts, "longest_url_rule"),
    ],
)
def test_query_matches_reference_sql(spark, corpus_dir, query, statement):
    with duckdb.connect() as connection:
        for table in ("documents", "pages"):
            connection.read_parquet(f"{corpus_dir}/{table}.parquet").create_view(table)
        sql = files("forecast_lake.llm").joinpath(f"sql/{statement}.sql").read_text()
        expected = connection.sql(sql).to_arrow_table()
    assert_same_table(query(spark, corpus_dir).select(*expected.column_names), expected)
