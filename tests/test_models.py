"""Tests comparing models with simple baselines, using holdout dates for predictive models."""

from datetime import date

import numpy as np
import pytest
from pyspark.sql import functions as F

from forecast_lake.analytics import climate, revision_models
from forecast_lake.plans import forecasts
from forecast_lake.plans.inputs import read_store_facts
from forecast_lake.scratch import materialize
from forecast_lake.sources.feed import readings
from forecast_lake.sources.tables import read_table
from tests.duck import assert_same_table

SPLIT_DATE = date(2024, 8, 15)
CELL_KEY_COLUMNS = ["at_date", "lon", "lat", "element"]
FACT_SCHEMA = {
    "at_date": "date",
    "point_id": "bigint",
    "min_temp": "int",
    "max_temp": "int",
}
PREDICTORS = {
    "predicted_final": revision_models.predict_final_values,
    "probability": revision_models.predict_large_revisions,
}


def load_revised_cells(spark, input_dir):
    feed_df = read_table(spark, input_dir, "forecast_feed")
    return materialize(revision_models.get_first_and_final_values(readings(feed_df)))


@pytest.fixture(scope="module")
def split_cells(spark, data_dir):
    """Return the training and holdout cells, computed with pandas."""
    readings_pdf = readings(read_table(spark, data_dir, "forecast_feed")).toPandas()
    sorted_pdf = readings_pdf.sort_values(
        ["basetime", "validtime", "arrival_id", "pos"]
    )
    cells_pdf = sorted_pdf.groupby(CELL_KEY_COLUMNS, as_index=False).agg(
        first_value=("value", "first"),
        final_value=("value", "last"),
        issues=("basetime", "nunique"),
    )
    cells_pdf = cells_pdf[cells_pdf.issues > 1].assign(
        change=lambda pdf: pdf.final_value - pdf.first_value
    )
    cells_pdf["revised"] = cells_pdf.change.abs() >= 3
    return (
        cells_pdf[cells_pdf.at_date < SPLIT_DATE],
        cells_pdf[cells_pdf.at_date >= SPLIT_DATE],
    )


def compute_roc_auc(scores, labels):
    scores = np.asarray(scores)
    labels = np.asarray(labels)
    return (np.sign(scores[labels, None] - scores[~labels]).mean() + 1) / 2


def test_bias_model_outperforms_mean_correction_baseline(spark, data_dir, split_cells):
    train_pdf, holdout_pdf = split_cells
    predictions_df = forecasts.forecast_bias_model(spark, data_dir)
    result_pdf = predictions_df.toPandas().sort_values(CELL_KEY_COLUMNS)

    input_columns = [*CELL_KEY_COLUMNS, "first_value", "final_value"]
    assert (
        result_pdf[input_columns].values.tolist()
        == holdout_pdf[input_columns].values.tolist()
    )
    mae = (result_pdf.predicted_final - result_pdf.final_value).abs().mean(skipna=False)
    mean_change = holdout_pdf.element.map(train_pdf.groupby("element").change.mean())
    assert mae < (holdout_pdf.change - mean_change).abs().mean()
    metrics = revision_models.compute_holdout_mae(predictions_df).first()
    assert list(metrics) == pytest.approx(
        [len(holdout_pdf), mae, holdout_pdf.change.abs().mean()]
    )


def test_large_revision_model_outperforms_location_baseline(
    spark, data_dir, split_cells
):
    train_pdf, holdout_pdf = split_cells
    predictions_df = forecasts.large_revision_model(spark, data_dir)
    result_pdf = predictions_df.toPandas().sort_values(CELL_KEY_COLUMNS)

    input_columns = [*CELL_KEY_COLUMNS, "first_value", "revised"]
    assert (
        result_pdf[input_columns].values.tolist()
        == holdout_pdf[input_columns].values.tolist()
    )
    assert result_pdf.probability.between(0, 1).all()
    revision_rates = train_pdf.groupby(["lon", "lat"]).revised.mean()
    baseline_scores = [
        revision_rates.get(coords, 0)
        for coords in zip(holdout_pdf.lon, holdout_pdf.lat)
    ]
    auc = compute_roc_auc(result_pdf.probability, result_pdf.revised)
    assert auc > compute_roc_auc(baseline_scores, holdout_pdf.revised)
    assert revision_models.area_under_roc(predictions_df).first()[0] == pytest.approx(
        auc, abs=1e-3
    )


@pytest.mark.parametrize("output", PREDICTORS)
def test_later_readings_and_other_holdout_cells_do_not_leak_into_predictions(
    spark, data_dir, output
):
    cells_df = load_revised_cells(spark, data_dir)
    date_col = F.col("at_date")
    perturbed_df = cells_df.where(date_col <= SPLIT_DATE).withColumn(
        "final_value",
        F.when(date_col < SPLIT_DATE, F.col("final_value")).otherwise(-40),
    )
    expected_df = (
        PREDICTORS[output](cells_df, SPLIT_DATE)
        .where(date_col == SPLIT_DATE)
        .select(*CELL_KEY_COLUMNS, output)
    )
    assert_same_table(
        PREDICTORS[output](perturbed_df, SPLIT_DATE).select(*CELL_KEY_COLUMNS, output),
        expected_df.toArrow(),
    )


@pytest.mark.parametrize("output", PREDICTORS)
@pytest.mark.parametrize("split_day", [date(2000, 1, 1), date(2024, 3, 11)])
def test_predictions_are_finite_with_small_or_empty_edge_case_training_set(
    spark, odd_dir, output, split_day
):
    cells_df = load_revised_cells(spark, odd_dir).where("year(at_date) > 1")
    predictions = PREDICTORS[output](cells_df, split_day).toPandas()[output]
    assert len(predictions) == cells_df.where(F.col("at_date") >= split_day).count() > 0
    assert np.isfinite(predictions).all()


def test_seasonal_curves_match_least_squares(spark, data_dir, frame):
    constant_series = [
        (date(2023, month, day), -1, None, 7)
        for month in (3, 4, 5)
        for day in range(1, 21)
    ]
    short_series = [(day, -2, *measures) for day, _, *measures in constant_series[1:]]
    facts_df = read_store_facts(spark, data_dir).union(
        frame(FACT_SCHEMA, constant_series + short_series)
    )

    expected = {}
    for point_id, series in (
        facts_df.toPandas().dropna(subset="max_temp").groupby("point_id")
    ):
        days = np.array([(day - date(2024, 1, 1)).days for day in series.at_date])
        angle = 2 * np.pi * days / 365.25
        design_matrix = np.column_stack(
            [np.ones_like(angle), np.cos(angle), np.sin(angle)]
        )
        coefficients = np.linalg.lstsq(design_matrix, series.max_temp)[0]
        rmse = np.sqrt(np.mean((design_matrix @ coefficients - series.max_temp) ** 2))
        if len(series) >= 60:
            expected[point_id] = pytest.approx(
                [len(series), *coefficients, rmse], rel=0, abs=1e-9
            )

    assert {
        row[0]: list(row[1:]) for row in climate.fit_seasonal_curves(facts_df).collect()
    } == expected


@pytest.mark.parametrize(("tables", "min_days"), [("data_dir", 30), ("odd_dir", 9)])
def test_zones_use_nearest_centroid_and_are_no_worse_than_quantile_bins(
    request, spark, tables, min_days
):
    facts_df = read_store_facts(spark, request.getfixturevalue(tables))
    per_point = (
        facts_df.toPandas().dropna().groupby("point_id")[["min_temp", "max_temp"]]
    )
    means_pdf = per_point.mean()[per_point.size() >= min_days]

    zones_pdf = (
        climate.cluster_temperature_zones(facts_df, min_days=min_days)
        .toPandas()
        .sort_values("point_id")
    )

    features = zones_pdf[["mean_min", "mean_max"]].to_numpy()
    centroids = zones_pdf[["centre_min", "centre_max"]].to_numpy()
    assert list(zones_pdf.point_id) == list(means_pdf.index)
    np.testing.assert_allclose(features, means_pdf)
    assert set(zones_pdf.zone) <= set(range(5))
    assert (
        len(zones_pdf.drop_duplicates(["zone", "centre_min", "centre_max"]))
        == zones_pdf.zone.nunique()
    )
    squared_distances = ((features[:, None] - centroids) ** 2).sum(axis=2)
    np.testing.assert_allclose(
        squared_distances.diagonal(), squared_distances.min(axis=1)
    )
    quantile_bins = np.array_split(
        features[np.argsort(features[:, 0], kind="stable")], 5
    )
    assert squared_distances.trace() <= sum(
        ((group - group.mean(axis=0)) ** 2).sum() for group in quantile_bins
    )


def test_points_are_their_own_centroids_when_fewer_than_zones(frame):
    facts_df = frame(
        FACT_SCHEMA,
        [(SPLIT_DATE, 1, 0, 10), (SPLIT_DATE, 2, 5, 20), (SPLIT_DATE, 3, 5, 20)],
    )
    zones = climate.cluster_temperature_zones(facts_df, min_days=1).collect()
    assert len(zones) == 3
    assert all(
        (row.mean_min, row.mean_max) == (row.centre_min, row.centre_max)
        for row in zones
    )


@pytest.mark.parametrize("score", PREDICTORS)
def test_predictions_are_stable_across_similar_training_set_sizes(
    spark, data_dir, score
):
    cells_df = load_revised_cells(spark, data_dir)
    is_training = F.col("at_date") < SPLIT_DATE
    train_df = cells_df.where(is_training).orderBy(*CELL_KEY_COLUMNS)
    smaller_set_scores, larger_set_scores = (
        PREDICTORS[score](
            train_df.limit(size).union(cells_df.where(~is_training)), SPLIT_DATE
        )
        .toPandas()
        .sort_values(CELL_KEY_COLUMNS)[score]
        .to_numpy()
        for size in (199, 201)
    )
    assert train_df.count() > 201
    assert 0 < np.median(np.abs(smaller_set_scores - larger_set_scores)) < 0.03
