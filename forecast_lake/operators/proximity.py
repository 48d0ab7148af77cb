"""Exact neighbour searches that avoid all-pairs joins in dense areas.

Points are grouped into small square *blocks*, each described by its bounding box and minimum point
id. A grid join matches each location to a bounded number of blocks, however many points they
hold. Most blocks are resolved from their bounding box alone; the rest are split and re-evaluated.
"""

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forecast_lake.functions.geometry import PLACE
from forecast_lake.operators.components import connected_components
from forecast_lake.scratch import materialize

BLOCK_KEY = ("depth", "block")

_MAX_BROADCAST_ROWS = 100_000
_BLOCKS_PER_REACH = 6
_POINTS_PER_PART = 10_000
_SPLITS_PER_AXIS = 4
_AXES = (("lon", "west", "east"), ("lat", "south", "north"))
_BBOX_COLUMNS = ("west", "east", "south", "north")


@dataclass(frozen=True)
class Neighbourhoods:
    """A neighbour index, stored as two tables of ``point_id``, ``depth`` and ``block``.

    ``members`` lists the points of each block. ``in_reach`` lists, for each point, blocks that
    together contain the point itself and each of its neighbours exactly once.
    """

    members: DataFrame
    in_reach: DataFrame

    def per_block(
        self,
        facts: DataFrame,
        group_cols: list[str],
        *aggs: Column,
        row_count: int | None = None,
    ) -> DataFrame:
        """Pre-aggregate point-level rows by block, before they are fanned out to neighbours.

        The result is materialized so that Spark can split the skewed join of a dense block to its
        points. If the facts have a known, small ``row_count``, it is broadcast instead.
        """
        by_block = (
            facts.join(self.members, "point_id")
            .groupBy(*group_cols, *BLOCK_KEY)
            .agg(*aggs)
        )
        if row_count is not None and row_count <= _MAX_BROADCAST_ROWS:
            return F.broadcast(by_block)
        return materialize(by_block)

    def connect(self, nodes: DataFrame) -> DataFrame:
        """Find connected components among ``nodes``, which are ``point_id`` values per ``graph``.

        Nodes that have a neighbour are returned with their component's minimum id as
        ``component``. All points in a block are neighbours of each other, so one edge to the
        block's minimum node replaces edges to all of them.
        """
        block_min_ids = self.per_block(
            nodes, ["graph"], F.min("point_id").alias("other")
        )
        edges = (
            nodes.join(self.in_reach, "point_id")
            .join(block_min_ids, ["graph", *BLOCK_KEY])
            .filter(F.col("other") < F.col("point_id"))
            .select("graph", F.col("point_id").alias("node"), "other")
        )
        return connected_components(edges).withColumnRenamed("node", "point_id")

    def homes(self) -> DataFrame:
        """Return each ``point_id`` with its top-level (depth 0) block as ``home``."""
        top_level = self.members.filter(F.col("depth") == 0)
        return top_level.select("point_id", F.col("block").alias("home"))

    def around_homes(self) -> DataFrame:
        """Return each top-level block (``home``) with the blocks in range of any of its points."""
        return (
            self.in_reach.join(self.homes(), "point_id")
            .select("home", *BLOCK_KEY)
            .distinct()
        )


def find_neighbourhoods(points: DataFrame, max_distance: float) -> Neighbourhoods:
    """Index the points within ``max_distance`` of each other in both longitude and latitude."""
    within = [_max_axis_distance(*axis) <= max_distance for axis in _AXES]
    overlaps = [_min_axis_distance(*axis) <= max_distance for axis in _AXES]

    members = _build_initial_blocks(points, max_distance)
    pairs = _join_on_grid(points, _get_bounding_boxes(members), max_distance)
    members_by_depth, in_reach_by_depth = [], []
    while True:
        depth = F.lit(len(members_by_depth)).alias("depth")
        pairs = materialize(
            pairs.filter(overlaps[0] & overlaps[1]).select(
                "point_id", *PLACE, "block", (within[0] & within[1]).alias("whole")
            )
        )
        members_by_depth.append(members.select("point_id", depth, "block"))
        in_reach_by_depth.append(
            pairs.filter("whole").select("point_id", depth, "block")
        )
        partial_overlaps = pairs.filter(~F.col("whole")).drop("whole")
        if partial_overlaps.isEmpty():
            return Neighbourhoods(
                reduce(DataFrame.unionByName, members_by_depth),
                reduce(DataFrame.unionByName, in_reach_by_depth),
            )
        members, pairs = _split_blocks(members, partial_overlaps)


def find_nearest_points(
    locations: DataFrame, points: DataFrame, radius: float
) -> DataFrame:
    """Return the nearest point's ``point_id`` and planar ``distance`` for each distinct location.

    Ties go to the lowest id; locations with no point within ``radius`` are omitted. A block is
    split only while its bounding box is at least as close as the best match found so far.
    """
    lon, lat = F.col("lon"), F.col("lat")
    first_point_distance = _euclidean_norm(
        lon - F.col("first_lon"), lat - F.col("first_lat")
    )
    bbox_distance = _euclidean_norm(*[_min_axis_distance(*axis) for axis in _AXES])
    has_extent = (F.col("west") < F.col("east")) | (F.col("south") < F.col("north"))

    members = _build_initial_blocks(points, radius)
    pairs = _join_on_grid(
        locations.select(*PLACE), _get_bounding_boxes(members), radius
    )
    best_by_depth = []
    while True:
        pairs = materialize(
            pairs.filter(bbox_distance <= radius).select(
                *PLACE,
                "block",
                first_point_distance.alias("distance"),
                F.when(has_extent, bbox_distance).alias("at_best"),
            )
        )
        best = pairs.groupBy(*PLACE).agg(
            F.min(F.struct("distance", "block")).alias("best")
        )
        best_by_depth.append(best)
        candidates = (
            pairs.filter(F.col("at_best").isNotNull())
            .join(best, list(PLACE))
            .filter(
                F.struct(F.col("at_best").alias("distance"), "block") < F.col("best")
            )
        )
        candidates = materialize(candidates.select(*PLACE, "block"))
        if candidates.isEmpty():
            break
        members, pairs = _split_blocks(members, candidates)

    nearest = (
        reduce(DataFrame.unionByName, best_by_depth)
        .groupBy(*PLACE)
        .agg(F.min("best").alias("best"))
    )
    return nearest.select(
        *PLACE, F.col("best.block").alias("point_id"), "best.distance"
    ).filter(F.col("distance") <= radius)


def find_points_within_radius(
    locations: DataFrame, points: DataFrame, radius: float
) -> DataFrame:
    """Pair each distinct location with every point within ``radius``.

    Rows include the ``point_id`` and its ``east`` and ``north`` offsets. Every pair is returned,
    so nothing can be pre-aggregated by block. Instead, dense blocks are salted into buckets of
    bounded size, and the matching locations are replicated to each bucket.
    """
    members = _build_initial_blocks(points, radius)
    bucket_counts = materialize(
        members.groupBy("block").agg(
            F.ceil(F.count("*") / _POINTS_PER_PART).alias("parts")
        )
    )
    candidates = _join_on_grid(
        locations, _get_bounding_boxes(members).join(bucket_counts, "block"), radius
    ).filter(_euclidean_norm(*[_min_axis_distance(*axis) for axis in _AXES]) <= radius)
    exploded_salt = F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part")
    salted_points = members.join(bucket_counts, "block").select(
        "block",
        F.pmod(F.xxhash64("point_id"), F.col("parts")).alias("part"),
        "point_id",
        *[F.col(axis).alias(f"point_{axis}") for axis in PLACE],
    )
    east, north = (F.col(f"point_{axis}") - F.col(axis) for axis in PLACE)
    return (
        candidates.select(*PLACE, "block", exploded_salt)
        .join(salted_points, ["block", "part"])
        .filter(_euclidean_norm(east, north) <= radius)
        .select(*PLACE, "point_id", east.alias("east"), north.alias("north"))
    )


def _build_initial_blocks(points: DataFrame, max_distance: float) -> DataFrame:
    block_size = max_distance / _BLOCKS_PER_REACH
    root_members = points.withColumn("block", F.lit(0))
    return _reassign_blocks(
        root_members,
        F.rint(F.col("lon") / block_size),
        F.rint(F.col("lat") / block_size),
    )


def _split_blocks(
    members: DataFrame, unresolved_pairs: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split the blocks in ``unresolved_pairs`` and return the child blocks' members and pairs.

    Splits are relative to each block's bounding box, so its outermost points are always separated.
    """
    cell_indices = [
        F.floor(
            F.try_divide(F.col(axis) - F.col(low), F.col(high) - F.col(low))
            * _SPLITS_PER_AXIS
        )
        for axis, low, high in _AXES
    ]
    members_to_split = members.join(
        materialize(unresolved_pairs.select("block").distinct()), "block"
    )
    child_members = _reassign_blocks(
        members_to_split, *[F.coalesce(index, F.lit(0)) for index in cell_indices]
    )
    return child_members, unresolved_pairs.withColumnRenamed("block", "parent").join(
        _get_bounding_boxes(child_members), "parent"
    )


def _reassign_blocks(members: DataFrame, x_index: Column, y_index: Column) -> DataFrame:
    """Assign each point a new block and bounding box, keeping its previous block as ``parent``."""
    cell_key = ["parent", "across", "up"]
    indexed_points = members.select(
        "point_id",
        *PLACE,
        F.col("block").alias("parent"),
        x_index.alias("across"),
        y_index.alias("up"),
    )
    # Spark only splits a skewed join between plain scans, so materialize the bounding boxes first.
    bboxes = materialize(
        indexed_points.groupBy(*cell_key).agg(
            F.min("point_id").alias("block"),
            *[F.min(axis).alias(low) for axis, low, _ in _AXES],
            *[F.max(axis).alias(high) for axis, _, high in _AXES],
        )
    )
    return materialize(indexed_points.join(bboxes, cell_key).drop("across", "up"))


def _get_bounding_boxes(members: DataFrame) -> DataFrame:
    """Return one row per block, with its bounding box and the location of its minimum-id point."""
    first_points = members.filter(F.col("point_id") == F.col("block"))
    return first_points.select(
        "parent",
        "block",
        *_BBOX_COLUMNS,
        F.col("lon").alias("first_lon"),
        F.col("lat").alias("first_lat"),
    )


def _join_on_grid(
    locations: DataFrame, bboxes: DataFrame, max_distance: float
) -> DataFrame:
    """Join each location to all blocks that may have a point in range, using at most four cells."""
    margin = max_distance * (1 + 2 / _BLOCKS_PER_REACH)
    cell_size = 2.01 * margin
    for axis, low, _ in _AXES:
        cells = [
            F.rint((F.col(axis) + offset) / cell_size) + 0.0
            for offset in (-margin, margin)
        ]
        locations = locations.withColumn(
            f"cell_{axis}", F.explode(F.array_distinct(F.array(*cells)))
        )
        bboxes = bboxes.withColumn(f"cell_{axis}", F.rint(F.col(low) / cell_size))
    return locations.join(bboxes, ["cell_lon", "cell_lat"])


def _min_axis_distance(axis: str, low: str, high: str) -> Column:
    return F.greatest(F.col(low) - F.col(axis), F.col(axis) - F.col(high), F.lit(0.0))


def _max_axis_distance(axis: str, low: str, high: str) -> Column:
    return F.greatest(F.col(axis) - F.col(low), F.col(high) - F.col(axis))


def _euclidean_norm(dx: Column, dy: Column) -> Column:
    return F.sqrt(dx * dx + dy * dy)
