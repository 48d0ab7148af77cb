"""Per-point climate models: seasonal curve fitting and temperature zone clustering."""

import math
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forecast_lake.operators.numbering import add_row_numbers

_DAYS_PER_YEAR = 365.25
_PHASE_ORIGIN = date(2024, 1, 1)


def fit_seasonal_curves(facts: DataFrame, min_days: int = 60) -> DataFrame:
    """Fit an annual sinusoid to each point's daily maxima by least squares.

    The model is ``intercept + cos_weight * cos(angle) + sin_weight * sin(angle)``. It is solved in
    closed form from means and covariances, which are built-in aggregates and more numerically
    stable than raw sums of squares.
    """
    angle = 2 * math.pi * F.datediff("at_date", F.lit(_PHASE_ORIGIN)) / _DAYS_PER_YEAR
    samples = facts.filter(F.isnotnull("max_temp")).select(
        "point_id",
        F.cos(angle).alias("c"),
        F.sin(angle).alias("s"),
        F.col("max_temp").alias("t"),
    )
    pairs = ("cc", "cs", "ss", "ct", "st", "tt")
    moments = samples.groupBy("point_id").agg(
        F.count("*").alias("day_count"),
        *[F.avg(name).alias(name) for name in "cst"],
        *[F.covar_pop(*pair).alias(pair) for pair in pairs],
    )
    cc, cs, ss, ct, st, tt = map(F.col, pairs)
    determinant = cc * ss - cs * cs
    cos_weight = F.try_divide(ct * ss - st * cs, determinant)
    sin_weight = F.try_divide(st * cc - ct * cs, determinant)
    fit = {
        "intercept": F.col("t") - cos_weight * F.col("c") - sin_weight * F.col("s"),
        "cos_weight": cos_weight,
        "sin_weight": sin_weight,
        "rmse": F.sqrt(F.abs(tt - cos_weight * ct - sin_weight * st)),
    }
    return moments.filter(F.col("day_count") >= min_days).select(
        "point_id",
        "day_count",
        *[F.round(value, 9).alias(name) for name, value in fit.items()],
    )


def cluster_temperature_zones(
    facts: DataFrame,
    num_zones: int = 5,
    min_days: int = 30,
    max_iterations: int = 30,
    tolerance: float = 0.005,
) -> DataFrame:
    """Cluster points by their mean minimum and maximum with k-means.

    Clusters are initialized as equal-sized buckets of points ordered from cold to warm. This needs
    no random seed, and since the cost (sum of squared distances) never increases, the result is
    never worse than those buckets. Iteration stops when the relative improvement in cost falls
    below ``tolerance``. Only centroids are collected to the driver.
    """
    means = (
        facts.filter(F.isnotnull("min_temp") & F.isnotnull("max_temp"))
        .groupBy("point_id")
        .agg(
            F.count("*").alias("days"),
            F.avg("min_temp").alias("mean_min"),
            F.avg("max_temp").alias("mean_max"),
        )
        .filter(F.col("days") >= min_days)
    )
    ranked = add_row_numbers(
        means.drop("days"), ["mean_min", "point_id"], "rank", start=0
    )
    assigned = ranked.withColumns(
        {
            "zone": _bucket_for_rank(F.col("rank"), ranked.count(), num_zones),
            "distance": F.lit(math.inf),
        }
    )
    cost = math.inf
    for _ in range(max_iterations):
        zone_stats = assigned.groupBy("zone").agg(
            F.avg("mean_min"), F.avg("mean_max"), F.sum("distance")
        )
        rows = sorted(zone_stats.collect())
        centroids = [(low, high) for _, low, high, _ in rows] or [(0.0, 0.0)]
        assigned = ranked.select("*", _nearest_centroid(centroids).alias("own")).select(
            "*", "own.*"
        )
        previous_cost = cost
        cost = sum(row[-1] for row in rows)
        if cost == 0 or cost > previous_cost * (1 - tolerance):
            break
    return assigned.select(
        "point_id", "mean_min", "mean_max", "zone", "centre_min", "centre_max"
    )


def _bucket_for_rank(rank: Column, num_rows: int, num_buckets: int) -> Column:
    """Map a zero-based rank to a bucket. Sizes differ by at most one, with larger buckets first."""
    size, remainder = divmod(num_rows, num_buckets)
    starts = [index * size + min(index, remainder) for index in range(1, num_buckets)]
    return sum(((rank >= start).cast("int") for start in starts), F.lit(0))


def _nearest_centroid(centroids: list[tuple[float, float]]) -> Column:
    candidates = [
        F.struct(
            ((F.col("mean_min") - low) ** 2 + (F.col("mean_max") - high) ** 2).alias(
                "distance"
            ),
            F.lit(zone).alias("zone"),
            F.lit(low).alias("centre_min"),
            F.lit(high).alias("centre_max"),
        )
        for zone, (low, high) in enumerate(centroids)
    ]
    return F.array_min(F.array(*candidates))
