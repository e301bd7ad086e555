"""Row selection: routing, lookback windows, bounding-box filters and deterministic sampling."""

from collections.abc import Mapping
from datetime import date, datetime, time, timedelta
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    count,
    count_if,
    lit,
    shiftrightunsigned,
    try_divide,
    when,
    xxhash64,
)

from casegraph.functions.text import Cell, column


class BoundingBox(NamedTuple):
    """An area between two longitudes and two latitudes, in degrees."""

    west: float
    east: float
    south: float
    north: float

    def holds(self, longitude: Cell, latitude: Cell) -> Column:
        """Check whether a point is inside the box or on its boundary; null if a coordinate is missing."""
        return column(longitude).between(self.west, self.east) & column(
            latitude
        ).between(self.south, self.north)


class LookbackWindow(NamedTuple):
    """An open-ended window starting at midnight ``days`` before ``run_date``, independent of the system clock."""

    run_date: date
    days: int

    @property
    def start(self) -> datetime:
        """The inclusive start of the window, as a naive datetime."""
        return datetime.combine(self.run_date - timedelta(days=self.days), time.min)

    @property
    def start_column(self) -> Column:
        """The window start as a ``timestamp_ntz`` literal."""
        return lit(self.start.isoformat()).cast("timestamp_ntz")


def route(routes: Mapping[str, Column], default_route: str) -> Column:
    """Return the name of the first route whose condition is true, or ``default_route`` if none matches.

    Unlike separate filters, this assigns every row to exactly one route, even when a condition is null.
    """
    return coalesce(
        *(when(condition, name) for name, condition in routes.items()),
        lit(default_route)
    )


def compute_filter_stats(df: DataFrame, condition: Column) -> DataFrame:
    """Compute ``rows_read``, ``rows_kept`` and their ``ratio`` for a filter in a single pass."""
    counts_df = df.agg(
        count("*").alias("rows_read"), count_if(condition).alias("rows_kept")
    )
    return counts_df.withColumn("ratio", try_divide("rows_kept", "rows_read"))


def deterministic_sample(
    df: DataFrame, row_id: Cell, fraction: float, seed: int
) -> DataFrame:
    """Sample each row with probability ``fraction``, based on a hash of its ID and the seed.

    Unlike ``DataFrame.sample``, this does not depend on partitioning or row order, so the sample is
    reproducible across task retries and cluster sizes.
    """
    if not 0 <= fraction <= 1:
        raise ValueError("fraction must be from 0 to 1")
    row_hash = shiftrightunsigned(xxhash64(lit(seed), column(row_id)), 11)
    return df.filter(row_hash < int(fraction * 2**53))


def compute_id_ranges(
    df: DataFrame, id_col: str, at_most: int = 32, num_bins: int = 4096
) -> list[tuple[int, int]]:
    """Return up to ``at_most`` inclusive ranges that cover an integer column's values and skip its largest gaps."""
    min_id, max_id = df.select(F.min(id_col), F.max(id_col)).first()
    if min_id is None:
        return []
    bin_id = call_function("div", col(id_col), lit((max_id - min_id) // num_bins + 1))
    bin_ranges = sorted(
        row[1:]
        for row in df.dropna(subset=id_col)
        .groupBy(bin_id)
        .agg(F.min(id_col), F.max(id_col))
        .collect()
    )
    indices_by_gap = sorted(
        range(1, len(bin_ranges)), key=lambda i: bin_ranges[i - 1][1] - bin_ranges[i][0]
    )
    split_points = [0, *sorted(indices_by_gap[: at_most - 1]), len(bin_ranges)]
    return [
        (bin_ranges[start][0], bin_ranges[end - 1][1])
        for start, end in zip(split_points, split_points[1:])
    ]
