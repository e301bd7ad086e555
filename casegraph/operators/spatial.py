"""Z-order storage of points, so that small bounding box queries read few files, and point-in-box joins.

The world is mapped to a square grid, and a point's *spatial key* interleaves the bits of its column and row. Each
quadrant of the grid, at any depth, is then one contiguous key range. Files are range-partitioned into equal row
counts, so they cover smaller areas where points are dense.
"""

import math
from functools import reduce
from operator import or_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit

from casegraph.folders import materialize
from casegraph.operators.selection import BoundingBox
from casegraph.operators.similarity import tiled_join

WORLD_BOUNDS = BoundingBox(west=-180, east=180, south=-90, north=90)
SPATIAL_KEY_COLUMN = "place"
# A cell of the finest grid is about 60 cm wide at the equator.
GRID_BITS = 26
MAX_RANGES = 32
MIN_FILES = 32
ROWS_PER_FILE = 1_000_000

_CELLS_PER_DEGREE = (2**GRID_BITS - 1) / 360


def compute_spatial_key(
    longitude: str = "longitude", latitude: str = "latitude"
) -> Column:
    """Return the Z-order key of a point within ``WORLD_BOUNDS``."""
    bit_exprs = (
        f"shiftleft({_grid_index_sql(name)} & {1 << bit}, {bit + axis})"
        for axis, name in enumerate((longitude, latitude))
        for bit in range(GRID_BITS)
    )
    return expr(" | ".join(bit_exprs))


def compute_spatial_key_ranges(
    box: BoundingBox, max_ranges: int = MAX_RANGES
) -> list[tuple[int, int]]:
    """Return inclusive spatial key ranges that cover a bounding box with few false positives.

    Cells on the box's boundary are split into quadrants while the merged range count stays within ``max_ranges``.
    """
    if box.west > box.east or box.south > box.north:
        return []
    west, east, south, north = (
        math.floor((min(max(bound, -180), 180) + 180) * _CELLS_PER_DEGREE)
        for bound in box
    )
    inner_ranges, boundary_cells, ranges = [], [(0, 0, 0)], [(0, 4**GRID_BITS - 1)]
    for side in (1 << bit for bit in reversed(range(GRID_BITS))):
        quadrants = [
            (
                x + quadrant % 2 * side,
                y + quadrant // 2 * side,
                start + quadrant * side**2,
            )
            for x, y, start in boundary_cells
            for quadrant in range(4)
        ]
        boundary_cells = []
        for x, y, start in quadrants:
            if west <= x <= east - side + 1 and south <= y <= north - side + 1:
                inner_ranges.append((start, start + side**2 - 1))
            elif west - side < x <= east and south - side < y <= north:
                boundary_cells.append((x, y, start))
        refined = _merge_ranges(
            [
                *inner_ranges,
                *((start, start + side**2 - 1) for _, _, start in boundary_cells),
            ]
        )
        if len(refined) > max_ranges or len(boundary_cells) > 4 * max_ranges:
            break
        ranges = refined
    return ranges


def write_spatially_sorted(
    points: DataFrame, path: str, rows_per_file: int = ROWS_PER_FILE
) -> None:
    """Write rows with a ``longitude`` and ``latitude`` to Parquet, sorted by spatial key, then by the first column.

    The secondary sort key spreads even a heavily skewed location over many files and tasks.
    """
    keyed = materialize(points.withColumn(SPATIAL_KEY_COLUMN, compute_spatial_key()))
    sort_columns = [SPATIAL_KEY_COLUMN, points.columns[0]]
    num_files = max(MIN_FILES, math.ceil(keyed.count() / rows_per_file))
    keyed.repartitionByRange(num_files, *sort_columns).sortWithinPartitions(
        sort_columns
    ).write.parquet(path)


def build_file_index(df: DataFrame) -> DataFrame:
    """Return the row count, key range and bounding box of each file written by :func:`write_spatially_sorted`."""
    aliases = {
        SPATIAL_KEY_COLUMN: ("first_place", "last_place"),
        "longitude": ("west", "east"),
        "latitude": ("south", "north"),
    }
    bounds = (
        agg(name).alias(alias)
        for name, pair in aliases.items()
        for agg, alias in zip((F.min, F.max), pair)
    )
    return df.groupBy("_metadata.file_name").agg(count("*").alias("rows"), *bounds)


class SpatialTable(NamedTuple):
    """A directory written by :func:`write_spatially_sorted`, with its index from :func:`build_file_index`."""

    path: str
    files: DataFrame

    def within(self, box: BoundingBox) -> DataFrame:
        """Return the rows in a bounding box, boundary included. Only overlapping files are read."""
        spark = self.files.sparkSession
        ranges = compute_spatial_key_ranges(box)
        file_names = self.files.filter(self._touches(box)).select("file_name").collect()
        df = spark.read.parquet(
            *(
                (f"{self.path}/{name}" for (name,) in file_names)
                if file_names
                else [self.path]
            )
        )
        in_ranges = reduce(
            or_,
            (
                col(SPATIAL_KEY_COLUMN).between(*bounds)
                for bounds in ranges
                if file_names
            ),
            lit(False),
        )
        return df.filter(in_ranges & box.holds("longitude", "latitude")).drop(
            SPATIAL_KEY_COLUMN
        )

    def reading_report(self, box: BoundingBox) -> DataFrame:
        """Return one row with ``files_read`` and ``rows_read`` for a box, and the total ``files`` and ``rows``."""
        return self.files.withColumn("is_read", self._touches(box)).selectExpr(
            "count_if(is_read) AS files_read",
            "count(*) AS files",
            "zeroifnull(sum(if(is_read, rows, 0))) AS rows_read",
            "zeroifnull(sum(rows)) AS rows",
        )

    @staticmethod
    def _touches(box: BoundingBox) -> Column:
        def overlaps(
            min_column: str, max_column: str, low: float, high: float
        ) -> Column:
            return (col(min_column) <= high) & (col(max_column) >= low)

        key_filters = (
            overlaps("first_place", "last_place", *bounds)
            for bounds in compute_spatial_key_ranges(box)
        )
        overlaps_keys = reduce(or_, key_filters, lit(False))
        return (
            overlaps_keys
            & overlaps("west", "east", *box[:2])
            & overlaps("south", "north", *box[2:])
        )


def box_join(points: DataFrame, boxes: DataFrame, typical_width: float) -> DataFrame:
    """Join ``longitude, latitude`` points to the ``west, east, south, north`` boxes containing them (inclusive).

    The join key is a grid cell at most half the boxes' ``typical_width`` wide. Each point lies in exactly one cell,
    so there are no duplicate pairs. Skewed cells are split into tiles across several tasks.
    """
    shift_bits = max(0, int(typical_width * _CELLS_PER_DEGREE / 2).bit_length() - 1)
    x, y, west, east, south, north = (
        f"shiftright({_grid_index_sql(name)}, {shift_bits})"
        for name in ("longitude", "latitude", *BoundingBox._fields)
    )
    x_cells = boxes.selectExpr("*", f"explode(sequence({west}, {east})) AS _x")
    box_cells = x_cells.selectExpr(
        "*",
        f"explode(transform(sequence({south}, {north}), y -> array(_x, y))) AS _square",
    )
    pairs = tiled_join(
        points.selectExpr("*", f"array({x}, {y}) AS _square"),
        box_cells.drop("_x"),
        "_square",
    )
    return pairs.filter(
        "longitude BETWEEN west AND east AND latitude BETWEEN south AND north"
    )


def _grid_index_sql(column_name: str) -> str:
    """Return SQL for a coordinate's grid index, which is monotonically non-decreasing regardless of rounding."""
    return f"floor(({column_name} + 180) * {_CELLS_PER_DEGREE!r}D)"


def _merge_ranges(ranges: list[tuple[int, int]]) -> list[tuple[int, int]]:
    merged = []
    for start, end in sorted(ranges):
        merged.append(
            (merged.pop()[0] if merged and merged[-1][1] + 1 == start else start, end)
        )
    return merged
