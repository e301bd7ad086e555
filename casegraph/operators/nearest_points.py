"""Exact nearest-neighbour search for geographic points, with no distance limit.

Points are mapped to the unit sphere, where Euclidean distance gives the same ordering as great-circle distance and
the poles and antimeridian need no special handling. They are indexed in a tree of ever finer cubic grid cells, each
with the bounding box of its points and one sample point. All rows descend the tree together, with one join per level.
Each row prunes the cells whose box is further away than its nearest sample so far, so it visits only a few cells in
both dense and sparse areas (Roussopoulos, Kelley and Vincent, "Nearest Neighbor Queries", 1995).
"""

from itertools import pairwise

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    asin,
    col,
    collect_list,
    cos,
    explode,
    floor,
    greatest,
    inline,
    least,
    lit,
    radians,
    sin,
    sqrt,
    struct,
    transform,
)

from casegraph.folders import materialize
from casegraph.functions.text import column
from casegraph.operators.geocoding import EARTH_RADIUS_METRES
from casegraph.operators.joins import skew_safe_join
from casegraph.operators.similarity import tiled_join
from casegraph.operators.spatial import WORLD_BOUNDS

# A level-n cell has a side of 2 ** -n earth radii: the root contains the globe, and leaf cells are about 100 m wide.
GRID_LEVELS = range(-2, 17, 3)

_COORDINATE_COLUMNS = ["longitude", "latitude"]
_AXES = ("x", "y", "z")


def with_nearest_point(rows: DataFrame, points: DataFrame) -> DataFrame:
    """Add the ``nearest`` row of ``points``, as a struct, and its distance in ``metres``.

    Both inputs need ``longitude`` and ``latitude`` as doubles. Ties go to the point with the smallest first column.
    Points with out-of-range coordinates are ignored. Rows with out-of-range coordinates get nulls, as do all rows if
    there are no points. Both inputs are deduplicated by coordinates before the search.
    """
    points_by_location = points.filter(
        WORLD_BOUNDS.holds(*_COORDINATE_COLUMNS)
    ).groupBy(_COORDINATE_COLUMNS)
    first_point = F.min(struct(*map(column, points.columns))).alias("nearest")
    sites = materialize(
        points_by_location.agg(first_point).select(
            _to_unit_vector().alias("site"), "nearest"
        )
    )
    query_points = (
        rows.select(_COORDINATE_COLUMNS)
        .filter(WORLD_BOUNDS.holds(*_COORDINATE_COLUMNS))
        .distinct()
        .withColumn("here", _to_unit_vector())
    )

    indexed_sites = sites.withColumn("cube", _grid_cell(col("site"), GRID_LEVELS[-1]))
    pairs = tiled_join(
        materialize(promising_cubes(query_points, sites)), indexed_sites, "cube"
    )
    squared_distance = _squared_distance(col("here"), col("site")).alias("squared")
    nearest = pairs.groupBy(_COORDINATE_COLUMNS).agg(
        F.min(struct(squared_distance, "nearest")).alias("best")
    )
    metres = 2 * EARTH_RADIUS_METRES * asin(least(sqrt("best.squared") / 2, lit(1.0)))
    joined = skew_safe_join(
        rows,
        nearest.select(*_COORDINATE_COLUMNS, "best.nearest", metres.alias("metres")),
        _COORDINATE_COLUMNS,
        "left",
    )
    return joined.select(*map(column, rows.columns), "nearest", "metres")


def promising_cubes(query_points: DataFrame, sites: DataFrame) -> DataFrame:
    """Pair each query point (``here``) with every leaf cell (``cube``) that may contain its nearest ``site``."""
    tree = materialize(_build_grid_tree(sites))
    position = col("here")
    upper_bound = array_min(
        transform("parts", lambda child: _squared_distance(position, child["example"]))
    )
    candidate_cells = F.filter(
        "parts",
        lambda child: _squared_distance(position, _clamp_to_box(position, child))
        <= col("bound"),
    )
    frontier = query_points.withColumn("cube", _grid_cell(position, GRID_LEVELS[0]))
    for _ in GRID_LEVELS[1:]:
        expanded = skew_safe_join(frontier, tree, "cube").withColumn(
            "bound", upper_bound
        )
        # Prune each cell's children with its local bound first to keep the shuffle by query point small.
        pruned = expanded.withColumn("parts", candidate_cells)
        bounded = pruned.withColumn(
            "bound", F.min("bound").over(Window.partitionBy(_COORDINATE_COLUMNS))
        )
        frontier = bounded.select(
            *query_points.columns, explode(candidate_cells["cube"]).alias("cube")
        )
    return frontier


def _build_grid_tree(sites: DataFrame) -> DataFrame:
    """Return each non-leaf cell (``cube``) with its non-empty children (``parts``), at most 512 per cell."""
    site = col("site")
    parent_child_pairs = (
        struct(_grid_cell(site, parent_level), _grid_cell(site, child_level))
        for parent_level, child_level in pairwise(GRID_LEVELS)
    )
    site_cells = sites.select(
        site, inline(array(*parent_child_pairs)).alias("whole", "cube")
    )
    low, high = (
        struct(*(agg_func(site[axis]).alias(axis) for axis in _AXES))
        for agg_func in (F.min, F.max)
    )
    cells = site_cells.groupBy("whole", "cube").agg(
        low.alias("low"), high.alias("high"), F.min(site).alias("example")
    )
    children = collect_list(struct("cube", "low", "high", "example"))
    return cells.groupBy("whole").agg(children).toDF("cube", "parts")


def _to_unit_vector() -> Column:
    lon, lat = map(radians, _COORDINATE_COLUMNS)
    position = (cos(lat) * cos(lon), cos(lat) * sin(lon), sin(lat))
    return struct(*(value.alias(axis) for value, axis in zip(position, _AXES)))


def _grid_cell(position: Column, level: int) -> Column:
    return array(
        lit(level), *(floor((position[axis] + 1) * 2.0**level) for axis in _AXES)
    )


def _clamp_to_box(position: Column, box: Column) -> dict[str, Column]:
    """Return the point in a bounding box that is nearest to ``position``."""
    return {
        axis: least(greatest(position[axis], box["low"][axis]), box["high"][axis])
        for axis in _AXES
    }


def _squared_distance(left: Column, right: Column | dict[str, Column]) -> Column:
    return sum((left[axis] - right[axis]) ** 2 for axis in _AXES)
