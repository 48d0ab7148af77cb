"""Temperature bands as GeoJSON polygons."""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from forecast_lake.session import register_module_by_value, task_count

register_module_by_value(__name__)

MESH_DEGREES = 1 / 16

Cell = tuple[int, int]

# Unit vectors for east, north, west and south, and the cell corner where the edge in each
# direction starts when the cell is traced anticlockwise.
_DIRECTIONS = ((1, 0), (0, 1), (-1, 0), (0, -1))
_EDGE_START_OFFSETS = ((0, 0), (1, 0), (1, 1), (0, 1))

_PATCH_SCHEMA = pa.schema(
    {
        "at_date": pa.date32(),
        "band": pa.int64(),
        "x": pa.int64(),
        "y": pa.int64(),
        "cell_count": pa.int64(),
        "rings": pa.list_(pa.list_(pa.list_(pa.int64()))),
    }
)


def find_out_of_bounds_points(points: DataFrame) -> DataFrame:
    """Return the points whose coordinates are outside the valid range."""
    return points.where(~_has_valid_coordinates())


def build_band_polygons(
    facts: DataFrame,
    points: DataFrame,
    measure: str = "max_temp",
    band_degrees: int = 5,
    mesh_degrees: float = MESH_DEGREES,
    tile_cells: int = 128,
) -> DataFrame:
    """Build one Polygon, including holes, per day and connected patch of a temperature band.

    Points are snapped to mesh cells, and values in the same cell are averaged. A band spans
    ``band_from`` (inclusive) to ``band_to`` (exclusive). ``lon`` and ``lat`` are the centre of the
    patch's first cell, which identifies the patch and can anchor a label. Sea areas and missing
    values are left blank, as are the points returned by ``find_out_of_bounds_points``.

    Patches are clipped to square tiles, as in any tiled map. This bounds both the work per task
    and the polygon size, regardless of a band's extent.
    """
    x, y = (F.floor(F.col(axis) / mesh_degrees + 0.5) for axis in ("lon", "lat"))
    mesh = points.where(_has_valid_coordinates()).select(
        "point_id", x.alias("x"), y.alias("y")
    )
    tile_key = ["at_date", "tile_x", "tile_y"]
    patches = (
        facts.where(F.isnotnull(measure))
        .join(mesh, "point_id")
        .groupBy("at_date", "x", "y")
        .agg(F.floor(F.avg(measure) / band_degrees).alias("band"))
        .withColumns(
            {f"tile_{axis}": F.floor(F.col(axis) / tile_cells) for axis in "xy"}
        )
        .repartition(task_count(facts.sparkSession), *tile_key)
        .groupBy(*tile_key)
        .applyInArrow(_polygonize_tile, from_arrow_schema(_PATCH_SCHEMA))
    )
    rings = F.transform(
        "rings",
        lambda ring: F.transform(
            ring, lambda vertex: F.transform(vertex, lambda n: (n - 0.5) * mesh_degrees)
        ),
    )
    polygon = F.struct(F.lit("Polygon").alias("type"), rings.alias("coordinates"))
    return patches.select(
        "at_date",
        (F.col("x") * mesh_degrees).alias("lon"),
        (F.col("y") * mesh_degrees).alias("lat"),
        (F.col("band") * band_degrees).alias("band_from"),
        ((F.col("band") + 1) * band_degrees).alias("band_to"),
        "cell_count",
        F.to_json(polygon).alias("geometry"),
    )


def _has_valid_coordinates() -> Column:
    return (F.abs("lon") <= 360) & (F.abs("lat") <= 90)


def _polygonize_tile(tile: pa.Table) -> pa.Table:
    day = tile["at_date"][0].as_py()
    xs, ys, bands = (tile[name].to_numpy().tolist() for name in ("x", "y", "band"))
    rows = [
        (day, band, *min(cells), len(cells), list(_trace_rings(cells)))
        for band, cells in _extract_patches(dict(zip(zip(xs, ys), bands)))
    ]
    return pa.table(list(map(list, zip(*rows))), schema=_PATCH_SCHEMA)


def _extract_patches(band_by_cell: dict[Cell, int]) -> Iterator[tuple[int, set[Cell]]]:
    """Yield each band's 4-connected components by flood fill, emptying ``band_by_cell``."""
    while band_by_cell:
        seed, band = band_by_cell.popitem()
        cells = [seed]
        for x, y in cells:
            for dx, dy in _DIRECTIONS:
                if band_by_cell.get(neighbour := (x + dx, y + dy)) == band:
                    del band_by_cell[neighbour]
                    cells.append(neighbour)
        yield band, set(cells)


def _trace_rings(cells: set[Cell]) -> Iterator[list[Cell]]:
    """Yield a patch's exterior ring (anticlockwise), then its holes (clockwise).

    Rings contain only corner vertices. Where the patch touches itself at a corner, the trace turns
    right to avoid a self-intersecting ring.
    """
    edges = {
        (x + start_x, y + start_y, heading)
        for heading, ((dx, dy), (start_x, start_y)) in enumerate(
            zip(_DIRECTIONS, _EDGE_START_OFFSETS)
        )
        for x, y in cells
        if (x + dy, y - dx) not in cells
    }
    visited = set()
    for edge in sorted(edges):
        ring = [edge[:2]]
        while edge not in visited:
            visited.add(edge)
            x, y, heading = edge
            x, y = x + _DIRECTIONS[heading][0], y + _DIRECTIONS[heading][1]
            candidates = ((x, y, (heading + turn) % 4) for turn in (-1, 0, 1))
            edge = next(candidate for candidate in candidates if candidate in edges)
            if edge[2] != heading:
                ring.append((x, y))
        if len(ring) > 1:
            yield ring
