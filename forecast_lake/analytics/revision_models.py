"""Models that predict how the first issue of a forecast will be revised.

A *cell* is a (day, place, element) key that was issued at least twice. The models train on cells
before a split day and score the rest, using only the training data and each cell's own first
reading. A regularised model is fitted regardless of the training set size. Fitting is skipped in
favour of a baseline prediction only when the training labels have no variance.
"""

from datetime import date

from pyspark.ml import Estimator
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from forecast_lake.functions.geometry import PLACE
from forecast_lake.functions.measures import ELEMENTS, MAX_ELEMENT
from forecast_lake.functions.times import hours_between, to_time
from forecast_lake.operators.revisions import ORDER_BY_ISSUE, CELL_KEY
from forecast_lake.scratch import materialize
from forecast_lake.sources.parquet import with_sized_shuffles

LARGE_REVISION = 3

# Regularisation strength as an equivalent number of cells, so its effect shrinks as the data grows.
_REGULARIZATION_CELLS = 50
# Weight of the prior, in cells, when smoothing per-place averages towards the global average.
_PRIOR_CELLS = 4
# Integer outliers such as 999 pass validation. These clipping bounds, in degrees, protect the fit.
_MAX_ABS_TEMPERATURE = 60
_MAX_ABS_DIFFERENCE = 12
_MAX_LEAD_DAYS = 10


def get_first_and_final_values(readings: DataFrame) -> DataFrame:
    """Return each cell's ``first_value``, ``final_value`` and first-issue ``lead_hours``."""
    issue_struct = F.struct(*ORDER_BY_ISSUE, "value")
    first, final = F.col("first"), F.col("final")
    per_cell = with_sized_shuffles(readings).groupBy(*CELL_KEY)
    cells = per_cell.agg(
        F.min(issue_struct).alias("first"), F.max(issue_struct).alias("final")
    )
    return cells.filter(first.basetime < final.basetime).select(
        *CELL_KEY,
        first.value.alias("first_value"),
        final.value.alias("final_value"),
        hours_between(to_time(first.basetime), to_time(first.validtime)).alias(
            "lead_hours"
        ),
    )


def predict_final_values(cells: DataFrame, split_day: date) -> DataFrame:
    """Estimate the final value of each cell from ``split_day`` on, as ``predicted_final``.

    A linear model with per-element coefficients adjusts the first issue using the place's mean
    revision, the lead time and the anomaly from the place's mean, since anomalous values tend to
    revert to the mean.
    """
    features_df, global_stats = _add_place_features(cells, split_day)
    if not global_stats["varies"]:
        scored = features_df.filter(~F.col("is_training")).withColumn(
            "score", F.col("element_bias")
        )
    else:
        features = _element_interactions(
            F.col("place_bias"), F.col("anomaly"), F.col("lead_days")
        )
        model = GeneralizedLinearRegression(
            family="gaussian", regParam=_regularization_param(global_stats)
        )
        scored = _fit_and_score(features_df, model, features, F.col("revision"))
    predicted = F.round(F.col("first_value") + F.col("score"), 3).alias(
        "predicted_final"
    )
    return scored.select(*CELL_KEY, "first_value", "final_value", predicted)


def predict_large_revisions(cells: DataFrame, split_day: date) -> DataFrame:
    """Predict the ``probability`` that a cell is ``revised`` by at least three degrees.

    Cells from ``split_day`` on are scored by a logistic regression on the place's revision history,
    the lead time and the first value's anomaly from the place's mean.
    """
    features_df, global_stats = _add_place_features(cells, split_day)
    if global_stats["large"] in (0, 1):
        scored = features_df.filter(~F.col("is_training")).withColumn(
            "score", F.col("plain_share")
        )
    else:
        anomaly = F.col("anomaly")
        features = [
            F.col("place_share"),
            F.log1p("place_size"),
            *_element_interactions(
                F.col("place_bias"), anomaly, F.abs(anomaly), F.col("lead_days")
            ),
        ]
        model = GeneralizedLinearRegression(
            family="binomial", regParam=_regularization_param(global_stats)
        )
        scored = _fit_and_score(features_df, model, features, F.col("large"))
    return scored.select(
        *CELL_KEY,
        "first_value",
        (F.col("large") == 1).alias("revised"),
        F.col("score").alias("probability"),
    )


def compute_holdout_mae(predictions: DataFrame) -> DataFrame:
    """Compute the mean absolute error of ``predict_final_values`` and the first-issue baseline."""
    final = F.col("final_value").cast("double")
    return predictions.agg(
        F.count("*").alias("cell_count"),
        F.avg(F.abs(final - F.col("predicted_final"))).alias("model_error"),
        F.avg(F.abs(final - F.col("first_value"))).alias("first_issue_error"),
    )


def area_under_roc(predictions: DataFrame) -> DataFrame:
    """Compute the ROC AUC of ``predict_large_revisions``; null unless both classes are present.

    Probabilities are rounded to four decimals, which limits the curve to 10,001 thresholds.
    """
    revised = F.col("revised")
    buckets = predictions.groupBy(F.round("probability", 4).alias("level")).agg(
        F.count_if(revised).cast("double").alias("hits"),
        F.count_if(~revised).cast("double").alias("misses"),
    )
    initial_value = F.struct(
        *[F.lit(0.0).alias(name) for name in ("area", "hits", "misses")]
    )
    auc = F.aggregate(
        F.sort_array(F.collect_list(F.struct("level", "hits", "misses"))),
        initial_value,
        lambda acc, bucket: F.struct(
            (acc.area + bucket.hits * (acc.misses + bucket.misses / 2)).alias("area"),
            (acc.hits + bucket.hits).alias("hits"),
            (acc.misses + bucket.misses).alias("misses"),
        ),
        lambda acc: F.try_divide(acc.area, acc.hits * acc.misses),
    )
    return buckets.agg(auc.alias("area_under_roc"))


def _add_place_features(cells: DataFrame, split_day: date) -> tuple[DataFrame, dict]:
    """Return the cells with per-place features, plus global statistics, from the training set.

    Training cells use leave-one-out aggregates of their place's history to avoid target leakage.
    """
    revision = F.col("final_value").cast("double") - F.col("first_value")
    outcomes = {
        "cells": F.lit(1.0),
        "level": _clip(F.col("final_value"), _MAX_ABS_TEMPERATURE),
        "revision": _clip(revision, _MAX_ABS_DIFFERENCE),
        "size": _clip(F.abs(revision), _MAX_ABS_DIFFERENCE),
        "large": (F.abs(revision) >= LARGE_REVISION).cast("double"),
    }
    element = F.col("element")
    is_training = F.col("at_date") < F.lit(split_day)
    cells = materialize(cells).withColumns({**outcomes, "is_training": is_training})
    training = cells.filter(is_training)

    stats_row = training.agg(
        F.count("*").alias("cells"),
        (F.min("revision") < F.max("revision")).alias("varies"),
        F.avg("size").alias("size"),
        F.avg("large").alias("large"),
        *[F.avg(F.when(element == name, revision)).alias(name) for name in ELEMENTS],
    ).first()
    global_stats = {name: value or 0.0 for name, value in stats_row.asDict().items()}

    place_stats = (
        training.groupBy(*PLACE, "element")
        .agg(*[F.sum(name).alias(f"element_{name}") for name in outcomes])
        .withColumns(
            {
                f"both_{name}": F.sum(f"element_{name}").over(
                    Window.partitionBy(*PLACE)
                )
                for name in ("cells", "size", "large")
            }
        )
    )

    def leave_one_out_sum(scope: str, name: str) -> Column:
        own_value = F.when(is_training, F.col(name)).otherwise(0.0)
        return F.coalesce(f"{scope}_{name}", F.lit(0.0)) - own_value

    def smoothed_mean(scope: str, name: str, prior: Column | float) -> Column:
        weight = leave_one_out_sum(scope, "cells") + _PRIOR_CELLS
        return (leave_one_out_sum(scope, name) + _PRIOR_CELLS * prior) / weight

    element_bias = F.coalesce(
        *[F.when(element == name, global_stats[name]) for name in ELEMENTS]
    )
    place_mean = F.try_divide(
        leave_one_out_sum("element", "level"), leave_one_out_sum("element", "cells")
    )
    anomaly = F.zeroifnull(F.col("first_value") - place_mean)
    unsmoothed_rate = F.try_divide(
        leave_one_out_sum("both", "large"), leave_one_out_sum("both", "cells")
    )
    features_df = cells.join(place_stats, [*PLACE, "element"], "left").withColumns(
        {
            "element_bias": element_bias,
            "place_bias": smoothed_mean(
                "element", "revision", _clip(element_bias, LARGE_REVISION)
            ),
            "place_size": smoothed_mean("both", "size", global_stats["size"]),
            "place_share": smoothed_mean("both", "large", global_stats["large"]),
            "plain_share": F.zeroifnull(unsmoothed_rate),
            "anomaly": _clip(anomaly, _MAX_ABS_DIFFERENCE),
            "lead_days": _clip(F.col("lead_hours") / 24, _MAX_LEAD_DAYS),
        }
    )
    return features_df, global_stats


def _fit_and_score(
    features_df: DataFrame, estimator: Estimator, features: list[Column], label: Column
) -> DataFrame:
    """Fit on the training cells and return the holdout cells with the model's ``score``."""
    vector = array_to_vector(F.col("inputs"))
    examples = features_df.withColumns({"inputs": F.array(*features), "label": label})
    training = materialize(examples.filter("is_training").select("inputs", "label"))
    model = estimator.fit(training.withColumn("features", vector))
    holdout = examples.filter(~F.col("is_training")).withColumn("features", vector)
    return model.transform(holdout).withColumnRenamed("prediction", "score")


def _regularization_param(global_stats: dict) -> float:
    return _REGULARIZATION_CELLS / global_stats["cells"]


def _element_interactions(*features: Column) -> list[Column]:
    """Add an indicator and interaction terms so each element has its own intercept and weights."""
    is_max = (F.col("element") == MAX_ELEMENT).cast("double")
    return [is_max, *features, *[is_max * feature for feature in features]]


def _clip(value: Column, limit: float) -> Column:
    return F.greatest(F.least(value.cast("double"), F.lit(limit)), F.lit(-limit))
