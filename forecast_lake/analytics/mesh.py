"""Spatial analysis of daily temperatures across the mesh.

Two points are neighbours if their coordinates differ by at most ``radius`` in both longitude and
latitude; longitude does not wrap. Neighbours are computed once from the point table and reused for
all days. Facts whose point is not in that table are ignored.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from forecast_lake.functions.geometry import PLACE
from forecast_lake.functions.measures import HOT_DAY_THRESHOLD
from forecast_lake.operators.proximity import (
    BLOCK_KEY,
    Neighbourhoods,
    find_neighbourhoods,
    find_nearest_points,
    find_points_within_radius,
)
from forecast_lake.schemas import MEASURES
from forecast_lake.scratch import materialize, materialize_with_count
from forecast_lake.session import task_count
from forecast_lake.sources.lake import FACT_KEY
from forecast_lake.sources.parquet import with_sized_shuffles

# In degrees. On a 1/16 degree mesh this covers the eight surrounding points.
NEIGHBOUR_RADIUS = 0.1

_DAY_AND_BLOCK = ["at_date", *BLOCK_KEY]
# Keeps weights finite when a tiny squared distance would underflow to zero.
_MIN_SQUARED_DISTANCE = 1e-280
_DAYS_PER_PACKET = 64
_PACKETS_PER_TASK = 3000
# Tile width in radii. Most neighbours share a tile, and the number of home blocks in it is bounded.
_RADII_PER_TILE = 8


def find_spatial_outliers(
    facts: DataFrame,
    points: DataFrame,
    radius: float = NEIGHBOUR_RADIUS,
    min_neighbours: int = 3,
    min_difference: int = 8,
) -> DataFrame:
    """Find maxima that differ from their neighbours' exact median by at least ``min_difference``.

    A fact can only be that far from the median if it is at least as far from the lowest or highest
    value around its block. This cheap prefilter leaves few candidates that need a median, and value
    counts are computed only around those. All other values are shuffled once as rows and then
    packed into arrays.
    """
    neighbourhoods = find_neighbourhoods(points, radius)
    max_temp = F.col("max_temp")
    non_null_facts = with_sized_shuffles(facts).filter(max_temp.isNotNull())
    sources, links = _build_neighbour_links(
        neighbourhoods, points, radius * _RADII_PER_TILE
    )
    packed = _pack_days(
        non_null_facts.select(*FACT_KEY, max_temp.alias("value")), ["point_id"]
    )
    packets, packet_count = materialize_with_count(packed.join(sources, "point_id"))
    ranges = materialize(
        _compute_neighbour_ranges(packets, packet_count, links).filter(
            F.col("highest").cast("bigint") - F.col("lowest") >= min_difference
        )
    )
    values = materialize(_get_neighbour_values(ranges, packets, links))
    maxima = values.withColumnRenamed("value", "max_temp")
    # These rows are so narrow that size-based partitioning would put millions in each task.
    repartitioned = values.repartition(task_count(values.sparkSession), "point_id")
    value_counts = neighbourhoods.per_block(
        repartitioned, ["at_date", "value"], F.count("*").alias("weight")
    )
    max_deviation = F.greatest(
        *[
            F.abs(max_temp.cast("bigint") - F.col(bound))
            for bound in ("lowest", "highest")
        ]
    )
    neighbour_counts = (
        maxima.join(neighbourhoods.homes(), "point_id")
        .join(ranges, ["at_date", "home"])
        .filter(max_deviation >= min_difference)
        .join(neighbourhoods.in_reach, "point_id")
        .join(value_counts, _DAY_AND_BLOCK)
        .groupBy(*FACT_KEY, "max_temp", "value")
        .agg(
            (F.sum("weight") - (F.col("value") == max_temp).cast("int")).alias("others")
        )
    )
    return (
        neighbour_counts.groupBy(*FACT_KEY, "max_temp")
        .agg(
            F.sum("others").alias("neighbour_count"),
            F.percentile("value", 0.5, F.col("others")).alias("neighbour_median"),
        )
        .filter(F.col("neighbour_count") >= min_neighbours)
        .filter(F.abs(max_temp - F.col("neighbour_median")) >= min_difference)
    )


def impute_missing_maxima(
    facts: DataFrame,
    points: DataFrame,
    radius: float = NEIGHBOUR_RADIUS,
    max_iterations: int = 10,
) -> DataFrame:
    """Impute null maxima with the mean of their neighbours, from the edge of each gap inwards.

    Returns a row per missing value, with the iteration that filled it as ``fill_round``, or nulls
    if it was not filled. An unfilled point had no non-null neighbour before the previous iteration,
    so each iteration after the first reads only the newly filled values instead of all facts.
    """
    neighbourhoods = find_neighbourhoods(points, radius)
    missing = facts.filter(F.isnull("max_temp")).join(points, "point_id", "left_semi")
    unfilled = missing.select(*FACT_KEY)
    frontier = facts.filter(F.isnotnull("max_temp")).select(
        *FACT_KEY, F.col("max_temp").alias("value")
    )
    aggs = F.sum("value").alias("total"), F.count("*").alias("weight")
    filled, frontier_size = [], None
    for iteration in range(1, max_iterations + 1):
        block_sums = neighbourhoods.per_block(
            frontier, ["at_date"], *aggs, row_count=frontier_size
        )
        progress = Observation()
        imputed = materialize(
            unfilled.join(neighbourhoods.in_reach, "point_id")
            .join(block_sums, _DAY_AND_BLOCK, "left")
            .groupBy(*FACT_KEY)
            .agg((F.sum("total") / F.sum("weight")).alias("value"))
            .observe(
                progress, F.count("*").alias("tried"), F.count("value").alias("filled")
            )
        )
        frontier = imputed.filter(F.isnotnull("value"))
        frontier_size = progress.get["filled"]
        unfilled = imputed.filter(F.isnull("value")).drop("value")
        filled.append(frontier.withColumn("fill_round", F.lit(iteration)))
        if frontier_size in (0, progress.get["tried"]):
            break
    return (
        reduce(DataFrame.unionByName, filled)
        .unionByName(unfilled, allowMissingColumns=True)
        .select(*FACT_KEY, "fill_round", F.round("value", 9).alias("filled_max"))
    )


def find_hot_regions(
    facts: DataFrame,
    points: DataFrame,
    threshold: int = HOT_DAY_THRESHOLD,
    radius: float = NEIGHBOUR_RADIUS,
) -> DataFrame:
    """Find each day's connected components of hot points, labelled by their lowest point id."""
    hot_facts = materialize(
        facts.filter(F.col("max_temp") >= threshold).select(
            F.unix_date("at_date").alias("graph"), "point_id", "max_temp"
        )
    )
    labels = find_neighbourhoods(points, radius).connect(hot_facts)
    return (
        hot_facts.join(points, "point_id")
        .join(labels, ["graph", "point_id"], "left")
        .groupBy(
            F.date_from_unix_date("graph").alias("at_date"),
            F.coalesce("component", "point_id").alias("region_id"),
        )
        .agg(
            F.count("*").alias("point_count"),
            F.max("max_temp").alias("peak_temp"),
            F.min("lon").alias("west"),
            F.max("lon").alias("east"),
            F.min("lat").alias("south"),
            F.max("lat").alias("north"),
        )
    )


def match_unknown_places(
    feed: DataFrame, points: DataFrame, radius: float = 0.2
) -> DataFrame:
    """Match each feed location missing from ``points`` to the nearest point within ``radius``."""
    with_coords = feed.filter(F.isnotnull("lon") & F.isnotnull("lat"))
    locations = with_coords.groupBy(*PLACE).agg(F.count("*").alias("feed_rows"))
    unknown = materialize(locations.join(points, list(PLACE), "left_anti"))
    return unknown.join(
        find_nearest_points(unknown, points, radius), list(PLACE), "left"
    ).select(*PLACE, "point_id", "distance", "feed_rows")


def interpolate_at_sites(
    sites: DataFrame,
    facts: DataFrame,
    points: DataFrame,
    radius: float = NEIGHBOUR_RADIUS,
) -> DataFrame:
    """Interpolate each measure per day and distinct site location, and count its source values.

    Uses inverse squared distance weighting over the day's values within the planar ``radius``. A
    value exactly at the site is used as the only source. Sites with no sources produce no row.
    """
    locations = materialize(sites.select(*PLACE).dropna().distinct())
    east, north = F.col("east"), F.col("north")
    weights = materialize(
        find_points_within_radius(locations, points, radius).select(
            *PLACE,
            "point_id",
            ((east == 0) & (north == 0)).alias("at_site"),
            (
                1
                / F.greatest(east * east + north * north, F.lit(_MIN_SQUARED_DISTANCE))
            ).alias("weight"),
        )
    )
    estimates, source_counts = [], []
    for prefix in ("min", "max"):
        value = F.col(f"{prefix}_temp")
        site_value = F.max(F.when(F.col("at_site"), value))
        mean = F.sum(value * F.col("weight")) / F.sum(
            F.when(value.isNotNull(), F.col("weight"))
        )
        estimates.append(
            F.coalesce(site_value, F.round(mean, 9)).alias(f"{prefix}_estimate")
        )
        source_counts.append(
            F.when(site_value.isNull(), F.count(value))
            .otherwise(1)
            .alias(f"{prefix}_sources")
        )
    non_null_facts = facts.filter(F.isnotnull("min_temp") | F.isnotnull("max_temp"))
    packets = materialize(
        _pack_days(non_null_facts.select(*FACT_KEY, *MEASURES), ["point_id"])
    )
    neighbour_values = _join_packets_to_links(packets, weights, ["point_id"], PLACE)
    return neighbour_values.groupBy("at_date", *PLACE).agg(*estimates, *source_counts)


def find_near_duplicate_points(points: DataFrame, tolerance: float = 1e-6) -> DataFrame:
    """Map near-duplicates within ``tolerance`` to their connected component's lowest point id."""
    nodes = points.select(F.lit(0).alias("graph"), "point_id")
    labels = find_neighbourhoods(points, tolerance).connect(nodes)
    duplicates = labels.filter(F.col("point_id") != F.col("component"))
    return points.join(duplicates, "point_id").select(
        "point_id", *PLACE, F.col("component").alias("original_id")
    )


def _build_neighbour_links(
    neighbourhoods: Neighbourhoods, points: DataFrame, tile_size: float
) -> tuple[DataFrame, DataFrame]:
    """Map points to their home block (``source``), and each source and tile to nearby ``homes``."""
    sources = (
        neighbourhoods.homes().groupBy("point_id").agg(F.min("home").alias("source"))
    )
    blocks = (
        neighbourhoods.members.join(sources, "point_id")
        .select(*BLOCK_KEY, "source")
        .distinct()
    )
    tile = F.hash(*[F.rint(F.col(axis) / tile_size) for axis in PLACE])
    tiles = points.groupBy(F.col("point_id").alias("home")).agg(
        F.min(tile).alias("tile")
    )
    return sources, materialize(
        neighbourhoods.around_homes()
        .join(blocks, list(BLOCK_KEY))
        .join(tiles, "home")
        .groupBy("source", "tile")
        .agg(F.collect_set("home").alias("homes"))
    )


def _compute_neighbour_ranges(
    packets: DataFrame, packet_count: int, links: DataFrame
) -> DataFrame:
    """Compute the daily ``lowest`` and ``highest`` value over each home block's linked sources.

    Most sources have a single point, whose packets pass through unchanged. Any additional points
    are pre-aggregated to their min and max, so the work per tile is bounded at any point density.
    """
    is_representative = F.col("point_id") == F.col("source")
    extremes = (
        _unpack(packets.filter(~is_representative))
        .groupBy("source", "at_date")
        .agg(F.array_distinct(F.array(F.min("value"), F.max("value"))).alias("ends"))
        .select("source", "at_date", F.explode("ends").alias("value"))
    )
    source_packets = (
        packets.filter(is_representative)
        .drop("point_id")
        .unionByName(_pack_days(extremes, ["source"]))
    )
    num_partitions = max(
        task_count(packets.sparkSession), packet_count // _PACKETS_PER_TASK
    )
    return (
        _join_packets_to_links(
            source_packets, links, ["source"], ["tile"], num_partitions
        )
        .withColumn("home", F.explode("homes"))
        .groupBy("tile", "period", "at_date", "home")
        .agg(F.min("value").alias("lowest"), F.max("value").alias("highest"))
        .drop("tile")
    )


def _get_neighbour_values(
    ranges: DataFrame, packets: DataFrame, links: DataFrame
) -> DataFrame:
    """Unpack the values linked to each home block in ``ranges``, for the matching dates only."""
    required_days = materialize(
        ranges.join(links.select("source", F.explode("homes").alias("home")), "home")
        .groupBy("source", "period")
        .agg(F.collect_set("at_date").alias("days"))
    )
    return (
        _unpack(packets.join(required_days, ["source", "period"]), but=["days"])
        .filter(F.array_contains("days", F.col("at_date")))
        .select(*FACT_KEY, "value")
    )


def _join_packets_to_links(
    packets: DataFrame,
    links: DataFrame,
    source: Sequence[str],
    target: Sequence[str],
    num_partitions: int | None = None,
) -> DataFrame:
    """Join packets to ``links`` on ``source`` and unpack them for aggregation by day and target.

    A plain join spreads a target's sources across all partitions, so every joined row is held in
    memory and shuffled individually. Here a source's days are shuffled as arrays and unpacked only
    once co-located with the target's other sources. Spark may still split a skewed target unless
    ``num_partitions`` is given, in which case targets are not split and aggregating by target and
    ``period`` needs no further shuffle.
    """
    joined = packets.join(links.hint("merge"), list(source))
    key = [*target, "period"]
    repartitioned = (
        joined.repartition(num_partitions, *key)
        if num_partitions
        else joined.hint("rebalance", *key)
    )
    return _unpack(repartitioned, but=links.columns)


def _pack_days(daily: DataFrame, source: Sequence[str]) -> DataFrame:
    """Pack days into one row (packet) per ``source`` and ``period``, with an array per column."""
    fields = [name for name in daily.columns if name not in source]
    period = F.floor(F.unix_date("at_date") / _DAYS_PER_PACKET)
    return (
        daily.repartition(*source)
        .groupBy(*source, period.alias("period"))
        .agg(F.sort_array(F.collect_list(F.struct(*fields))).alias("days"))
        .select(
            *source, "period", *[F.col("days")[name].alias(name) for name in fields]
        )
    )


def _unpack(packets: DataFrame, but: Sequence[str] = ()) -> DataFrame:
    """Explode packets to one row per day, leaving the array columns listed in ``but`` intact."""
    array_cols = [
        name
        for name, dtype in packets.dtypes
        if dtype.startswith("array") and name not in but
    ]
    other_cols = [name for name in packets.columns if name not in array_cols]
    return packets.select(*other_cols, F.inline(F.arrays_zip(*array_cols)))
