"""Test that the set-based upsert matches applying revisions sequentially, regardless of batching."""

from collections import Counter, defaultdict
from datetime import date

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from forecast_lake.operators import revisions
from forecast_lake.operators.revisions import DATE_LOCATION_KEY, ORIGIN_SCHEMA
from forecast_lake.schemas import MEASURES, ddl
from forecast_lake.session import create_small_dataframe
from tests.samples import MAX, MIN, NOON, collect_row_counts

KEY_SCHEMA = {"at_date": "date", "lon": "double", "lat": "double"}
REVISION_SCHEMA = {**KEY_SCHEMA, "element": "string", "value": "int", **ORIGIN_SCHEMA}
FACT_SCHEMA = {
    **KEY_SCHEMA,
    **MEASURES,
    **dict.fromkeys(["min_origin", "max_origin"], f"struct<{ddl(ORIGIN_SCHEMA)}>"),
}

REVISIONS_STRATEGY = st.lists(
    st.fixed_dictionaries(
        {
            "at_date": st.just(date(2024, 9, 10)),
            "lon": st.sampled_from([139.75, 139.7500001, 141.0]),
            "lat": st.just(35.5),
            "element": st.sampled_from([MIN, MAX]),
            "value": st.none() | st.integers(-50, 50),
            "basetime": st.sampled_from([20240909020000, 20240909080000]),
            "validtime": st.sampled_from([20240910000000, 20240910090000]),
            "arrival_id": st.integers(-2, 9),
            "pos": st.integers(0, 9),
            "fetched_at": st.just(NOON),
            "clock": st.just(revisions.ArrivalClock.STAGED_FEED.value),
        }
    ),
    min_size=8,
    max_size=30,
    unique_by=lambda row: (row["arrival_id"], row["pos"]),
)


def upsert_sequentially(rows, order):
    facts = defaultdict(lambda: {MIN: None, MAX: None})
    for row in sorted(rows, key=lambda revision: [revision[field] for field in order]):
        facts[tuple(row[column] for column in KEY_SCHEMA)][row["element"]] = row[
            "value"
        ]
    return Counter((*key, *measures.values()) for key, measures in facts.items())


@pytest.mark.parametrize(
    "order", [revisions.ORDER_BY_ISSUE, revisions.ORDER_BY_ARRIVAL]
)
@settings(max_examples=8, deadline=None, derandomize=True)
@given(rows=REVISIONS_STRATEGY, split_index=st.integers(0, 12))
def test_out_of_order_and_replayed_batches_match_sequential_upsert(
    spark, order, rows, split_index
):
    facts_df = create_small_dataframe(spark, FACT_SCHEMA)
    for batch in (rows[:split_index], rows[split_index:], rows[:split_index]):
        batch_df = create_small_dataframe(
            spark,
            REVISION_SCHEMA,
            [tuple(map(row.get, REVISION_SCHEMA)) for row in batch],
        )
        latest_df = revisions.get_latest_revisions(batch_df, order, whole_origin=True)
        facts_df = revisions.upsert_latest_revisions(
            facts_df, latest_df, DATE_LOCATION_KEY, unless_outranked=order
        )
    assert collect_row_counts(facts_df, *KEY_SCHEMA, *MEASURES) == upsert_sequentially(
        rows, order
    )
