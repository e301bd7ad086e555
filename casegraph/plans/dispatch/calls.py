"""Jobs that return one row per call: merge partial records, resolve duplicates, or filter by bounding box."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import struct, to_date

from casegraph.functions.numbers import decimal_number
from casegraph.operators.hierarchy import find_roots
from casegraph.operators.joins import union_all, with_group_size
from casegraph.operators.records import (
    RecordMapping,
    every,
    first,
    last,
    least,
    row_count,
)
from casegraph.operators.selection import BoundingBox
from casegraph.operators.versions import newest
from casegraph.sources.tables import read_table
from casegraph.store import Store

DEFAULT_BOUNDING_BOX = BoundingBox(west=-118, east=-100, south=30, north=45)


def call_merge_policies(spark: SparkSession, source_dir: str) -> DataFrame:
    """Merge the call and unit records of each call, keeping all dispositions, the last type and the first case number.

    Call rows sort before unit rows, then by row version. A call that appears only in the units table is a stub.
    """
    calls = read_table(spark, source_dir, "dispatch_calls").selectExpr(
        "dis_id",
        "false AS is_unit",
        "upsize_ts",
        "type_id",
        "case_number",
        "clearedby AS disposition",
    )
    units = read_table(spark, source_dir, "dispatch_units").selectExpr(
        "dis_id",
        "true AS is_unit",
        "upsize_ts",
        "type_id",
        "case_num AS case_number",
        "disposition",
        "dispatch_type_id",
    )
    policies = {
        "dispositions": every("disposition"),
        "latest_type": last("type_id"),
        "first_case_number": first("case_number"),
        "records": row_count(),
        "is_stub": least("is_unit"),
    }
    mapping = RecordMapping(
        "calls",
        {"dis_id": "dis_id"},
        policies,
        struct("is_unit", "upsize_ts", "dispatch_type_id"),
    )
    return mapping.apply(
        union_all([calls, units]).filter("dis_id IS NOT NULL").distinct()
    ).rows


def call_parent_roots(spark: SparkSession, source_dir: str) -> DataFrame:
    """Resolve duplicate-of links between calls to the root call, so that each incident is counted once."""
    roots = find_roots(
        newest(read_table(spark, source_dir, "dispatch_calls"), "parentdis_id")
    )
    return with_group_size(roots, "root", "group_size").selectExpr(
        "id AS dis_id", "root AS root_id", "int(depth) AS depth", "status", "group_size"
    )


def calls_in_bounding_box(
    spark: SparkSession,
    source_dir: str,
    store_dir: str | None = None,
    area: BoundingBox = DEFAULT_BOUNDING_BOX,
) -> DataFrame:
    """Parse the calls' string coordinates and export the calls in a bounding box to CSV for display on a map."""
    calls = newest(
        read_table(spark, source_dir, "dispatch_calls"),
        "longitude",
        "latitude",
        "type_id",
        "cfs_datetime",
    )
    calls_in_area = calls.select(
        "dis_id",
        decimal_number("longitude").alias("longitude"),
        decimal_number("latitude").alias("latitude"),
        "type_id",
        to_date("cfs_datetime").alias("call_date"),
    ).filter(area.holds("longitude", "latitude"))
    with Store(spark, store_dir).load("call_map") as load:
        load.put("call_map", calls_in_area)
        stored_calls = load.preview().read("call_map")
        load.export_csv("call_map", stored_calls)
    return stored_calls
