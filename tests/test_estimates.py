"""Tests comparing approximate aggregations with exact results."""

from collections import defaultdict
from contextlib import suppress
from datetime import datetime, timedelta

import pytest

from forecast_lake.analytics.estimates import estimate_shard_sizes
from forecast_lake.plans import climate, forecasts, migration
from forecast_lake.plans.inputs import read_store_facts
from tests.archive_model import real_day
from tests.samples import read_rows


@pytest.fixture(params=["data_dir", "odd_dir"])
def folder(request):
    return request.getfixturevalue(request.param)


def assert_quantiles(values, estimates, probabilities, slack):
    assert list(estimates) == sorted(estimates)
    for estimate, probability in zip(estimates, probabilities, strict=True):
        assert estimate in values
        assert sum(value < estimate for value in values) <= (probability + slack) * len(
            values
        )
        assert sum(value <= estimate for value in values) >= (
            probability - slack
        ) * len(values)


def test_approx_lake_size_is_within_tolerance(spark, folder):
    keys_by_scope = defaultdict(list)
    for file_id, day, point_id, *_ in read_rows(folder, "shard_temperature"):
        for scope in (str(file_id), "all") if real_day(day) else ():
            keys_by_scope[scope].append((day, point_id))

    rows = migration.approx_lake_size(spark, folder).collect()

    assert sorted(row.scope for row in rows) == sorted(keys_by_scope)
    for scope, row_count, approx_facts, approx_points in rows:
        assert row_count == len(keys_by_scope[scope])
        assert approx_facts == pytest.approx(
            len(set(keys_by_scope[scope])), rel=0.05, abs=2
        )
        assert approx_points == pytest.approx(
            len({point for _, point in keys_by_scope[scope]}), rel=0.05, abs=2
        )


def test_approx_lake_size_is_within_tolerance_at_high_cardinality(spark):
    facts_df = spark.range(900_000).selectExpr(
        "id div 300000 AS file_id", "'20240101' AS at_date", "id % 400000 AS point_id"
    )
    totals = estimate_shard_sizes(facts_df).filter("scope = 'all'").first()
    assert [totals.approx_facts, totals.approx_points] == pytest.approx(
        [400_000] * 2, rel=0.02
    )


def test_approx_temperature_quantiles_are_within_tolerance(spark, folder):
    values = defaultdict(list)
    for fact in read_store_facts(spark, folder).collect():
        for measure in ("min_temp", "max_temp"):
            if fact[measure] is not None:
                values[fact.at_date.replace(day=1), measure].append(fact[measure])

    rows = climate.approx_temperature_quantiles(spark, folder).collect()

    assert sorted(row[:2] for row in rows) == sorted(values)
    for month, measure, count, *estimates in rows:
        assert count == len(values[month, measure])
        assert_quantiles(
            values[month, measure], estimates, (0.05, 0.5, 0.95), slack=0.01
        )


def test_approx_arrival_delays_are_within_tolerance(spark, folder):
    delays = defaultdict(list)
    for _, fetched_at, basetime, *_ in read_rows(folder, "forecast_feed"):
        with suppress(ValueError):
            if len(basetime) == 14 and basetime.isdigit():
                issued_at = datetime.fromisoformat(f"{basetime[:8]}T{basetime[8:]}")
                delays[issued_at.date()].append(
                    (fetched_at - issued_at) // timedelta(seconds=1)
                )

    rows = forecasts.approx_arrival_delays(spark, folder).collect()

    assert sorted(row.issue_date for row in rows) == sorted(delays)
    for day, count, max_delay, *estimates in rows:
        assert (count, max_delay) == (len(delays[day]), max(delays[day]))
        assert_quantiles(delays[day], estimates, (0.5, 0.9, 0.99), slack=0.005)
