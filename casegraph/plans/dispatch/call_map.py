"""Spatially indexed calls, for map window queries and call counts near addresses."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, struct

from casegraph.functions.numbers import decimal_number
from casegraph.operators.cleaning import with_columns_evaluated_once
from casegraph.operators.joins import skew_safe_join
from casegraph.operators.selection import BoundingBox
from casegraph.operators.spatial import (
    WORLD_BOUNDS,
    SpatialTable,
    box_join,
    build_file_index,
    write_spatially_sorted,
)
from casegraph.operators.versions import newest
from casegraph.plans.dispatch.calls import DEFAULT_BOUNDING_BOX
from casegraph.sources.tables import read_table
from casegraph.store import Store

SPATIAL_CALLS_TABLE = "calls_by_place"
FILE_INDEX = f"{SPATIAL_CALLS_TABLE}.files"
SEARCH_RADIUS_DEGREES = 0.005

_COORDINATE_COLUMNS = ["longitude", "latitude"]


def write_spatial_calls_table(store: Store, source_dir: str) -> None:
    """Write the latest version of each call that has valid coordinates, along with a file index."""
    detail_columns = ["type_id", "cfs_datetime"]
    calls = newest(
        read_table(store.spark, source_dir, "dispatch_calls"),
        *_COORDINATE_COLUMNS,
        *detail_columns,
    )
    parsed = with_columns_evaluated_once(
        calls,
        spot=struct(
            *(decimal_number(name).alias(name) for name in _COORDINATE_COLUMNS)
        ),
    )
    valid_calls = parsed.select("dis_id", "spot.*", *detail_columns).filter(
        WORLD_BOUNDS.holds(*_COORDINATE_COLUMNS)
    )
    with store.load(SPATIAL_CALLS_TABLE) as load:
        path = load.export(
            SPATIAL_CALLS_TABLE,
            lambda output_dir: write_spatially_sorted(valid_calls, output_dir),
        ).result()
        load.put(FILE_INDEX, build_file_index(store.spark.read.parquet(path)))


def open_spatial_call_table(store: Store) -> SpatialTable:
    """Open the stored calls for bounding box queries and their scan statistics."""
    snapshot = store.snapshot()
    return SpatialTable(
        snapshot.export_path(SPATIAL_CALLS_TABLE), snapshot.read(FILE_INDEX)
    )


def calls_in_map_window(
    spark: SparkSession,
    source_dir: str,
    store_dir: str | None = None,
    area: BoundingBox = DEFAULT_BOUNDING_BOX,
) -> DataFrame:
    """Give the calls in a box from those stored by place; ``report.map_window`` tells how many files that read.

    The source is only read if the store has no calls by place yet.
    """
    store = Store(spark, store_dir)
    if FILE_INDEX not in store.snapshot():
        write_spatial_calls_table(store, source_dir)
    calls = open_spatial_call_table(store)
    with store.load("map_window") as load:
        load.put("report.map_window", calls.reading_report(area))
    return calls.within(area)


def calls_around_addresses(
    spark: SparkSession,
    source_dir: str,
    store_dir: str | None = None,
    radius: float = SEARCH_RADIUS_DEGREES,
) -> DataFrame:
    """Write the spatial calls table, and count calls within ``radius`` degrees (per axis) of each gazetteer address.

    ``latest_call`` is the most recently received match. Calls are pre-aggregated by location, and addresses at the
    same location share one bounding box, so a high-volume address costs no more than any other.
    """
    store = Store(spark, store_dir)
    write_spatial_calls_table(store, source_dir)
    locations = spark.read.parquet(open_spatial_call_table(store).path).groupBy(
        _COORDINATE_COLUMNS
    )
    locations = locations.agg(
        count("*").alias("calls"),
        F.max(struct("cfs_datetime", "dis_id")).alias("latest"),
    )

    points = read_table(spark, source_dir, "address_points").filter(
        WORLD_BOUNDS.holds(*_COORDINATE_COLUMNS)
    )
    bounds = (
        col(name) + offset
        for name in _COORDINATE_COLUMNS
        for offset in (-radius, radius)
    )
    addresses = points.select("point_id", *bounds).toDF(
        "point_id", *BoundingBox._fields
    )
    box_columns = BoundingBox._fields
    pairs = box_join(locations, addresses.select(*box_columns).distinct(), 2 * radius)
    box_stats = pairs.groupBy(*box_columns).agg(
        F.sum("calls").alias("calls"), F.max("latest").alias("latest")
    )
    return skew_safe_join(addresses, box_stats, box_columns, "left").selectExpr(
        "point_id", "zeroifnull(calls) AS calls", "latest.dis_id AS latest_call"
    )
