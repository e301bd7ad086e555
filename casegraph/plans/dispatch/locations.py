"""Geocoding for calls without usable coordinates, and reverse geocoding for calls with them."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_prepend,
    coalesce,
    col,
    expr,
    inline,
    isnotnull,
    isnull,
    lit,
    sort_array,
    split,
    struct,
    upper,
    when,
)

from casegraph.folders import materialize
from casegraph.functions.numbers import decimal_number
from casegraph.functions.text import clean, extract_group, collapse_spaces
from casegraph.operators.cleaning import with_columns_evaluated_once
from casegraph.operators.geocoding import (
    LISTED,
    summarize_errors,
    geocode,
    interpolate,
    great_circle_metres,
)
from casegraph.operators.joins import skew_safe_join
from casegraph.operators.nearest_points import with_nearest_point
from casegraph.operators.rejects import NO_MATCH, build_reject, append_rejects
from casegraph.operators.spatial import WORLD_BOUNDS
from casegraph.operators.versions import newest
from casegraph.sources.tables import read_table
from casegraph.store import Store

LOCATIONS = "call_locations"
ERROR_REPORT = "report.call_location_error"
REPORTED, OTHER_CALLS = "reported", "other_calls"
TOLERANCE_METRES = 250.0

_HOUSE_ADDRESS_PATTERN = r"\A(\d[^ /]*+) ([^/]++)\z"


def extract_call_locations(call_versions: DataFrame) -> DataFrame:
    """Return ``dis_id, reported, place, number, street, city`` for the latest version of each call.

    ``reported`` holds the coordinates, or null if either is non-numeric, out of bounds or the placeholder 0.
    ``place`` is a location key: the city followed by the address, or by the sorted streets of an intersection.
    """
    calls = newest(call_versions, "latitude", "longitude", "laddress", "lcity")
    coords = struct(
        *(decimal_number(name).alias(name) for name in ("latitude", "longitude"))
    )
    line, city = (upper(collapse_spaces(clean(name))) for name in ("laddress", "lcity"))
    parsed = with_columns_evaluated_once(calls, spot=coords).select(
        "dis_id", "spot.*", line.alias("line"), city.alias("city")
    )
    has_valid_coords = WORLD_BOUNDS.holds("longitude", "latitude") & expr(
        "latitude != 0 AND longitude != 0"
    )
    streets = sort_array(split("line", " ?/ ?"))
    return parsed.select(
        "dis_id",
        when(has_valid_coords, struct("latitude", "longitude")).alias("reported"),
        when(isnotnull("city"), array_prepend(streets, col("city"))).alias("place"),
        extract_group("line", _HOUSE_ADDRESS_PATTERN, 1).alias("number"),
        extract_group("line", _HOUSE_ADDRESS_PATTERN, 2).alias("street"),
        "city",
    )


def most_common_coordinates(calls: DataFrame) -> DataFrame:
    """Return the most frequently reported coordinates per ``place`` as ``usual``, taking the northernmost on ties."""
    coord_counts = (
        calls.dropna(subset=["place", "reported"]).groupBy("place", "reported").count()
    )
    return coord_counts.groupBy("place").agg(
        F.max(struct("count", "reported"))["reported"].alias("usual")
    )


def call_locations_complete(
    spark: SparkSession, source_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Fill in missing call coordinates from the gazetteer or other calls, and record the method used.

    ``method`` is the first that applies of ``reported``, ``listed``, ``other_calls`` (same address or intersection),
    ``interpolated``, ``nearest`` and ``none``. Calls with ``none`` are also quarantined. Calls with reported
    coordinates are geocoded too, and ``report.call_location_error`` summarises the geocoding error in metres.
    """
    calls = materialize(
        extract_call_locations(read_table(spark, source_dir, "dispatch_calls"))
    )
    with_common_coords = skew_safe_join(
        calls, most_common_coordinates(calls), "place", "left"
    )
    gazetteer = read_table(spark, source_dir, "address_points")
    geocoded = materialize(
        interpolate(with_common_coords, gazetteer, "number", "street", "city", lit(""))
    )

    gazetteer_coords = struct("latitude", "longitude")
    method = (
        when(isnotnull("reported"), REPORTED)
        .when(isnotnull("usual") & (col("method") != LISTED), OTHER_CALLS)
        .otherwise(col("method"))
    )
    coords = coalesce(
        "reported", when(method == OTHER_CALLS, col("usual")), gazetteer_coords
    )
    locations = geocoded.select(
        "dis_id", "place", method.alias("method"), inline(array(coords))
    )
    reject = build_reject(
        "dispatch_calls", col("dis_id"), NO_MATCH, text=array_join("place", ", ")
    )
    errors = geocoded.select(
        "method", great_circle_metres(col("reported"), gazetteer_coords).alias("metres")
    ).dropna()

    store = Store(spark, store_dir)
    with store.load(LOCATIONS) as load:
        load.put(
            LOCATIONS,
            append_rejects(locations, [when(isnull("latitude"), reject)]).drop("place"),
        )
        load.put(ERROR_REPORT, summarize_errors(errors))
    return store.read(LOCATIONS)


def call_nearest_addresses(
    spark: SparkSession, source_dir: str, tolerance: float = TOLERANCE_METRES
) -> DataFrame:
    """Reverse geocode each call that has coordinates, and validate its stated address against them.

    ``point_id`` and ``formatted_address`` identify the nearest gazetteer address, and ``metres`` is its distance.
    If the stated address matches a gazetteer entry (``stated_point``), ``verdict`` is ``agrees`` when
    ``stated_metres`` is within ``tolerance`` and ``conflicts`` otherwise. Intersections and other unmatched
    addresses are ``unlisted``.
    """
    calls = extract_call_locations(
        read_table(spark, source_dir, "dispatch_calls")
    ).dropna(subset="reported")
    gazetteer = read_table(spark, source_dir, "address_points").filter(
        WORLD_BOUNDS.holds("longitude", "latitude")
    )
    geocoded = geocode(calls, gazetteer, "number", "street", "city", lit("")).select(
        "dis_id",
        "reported.*",
        col("point_id").alias("stated_point"),
        great_circle_metres(col("reported"), struct("latitude", "longitude")).alias(
            "stated_metres"
        ),
    )
    points = gazetteer.select("point_id", "formatted_address", "longitude", "latitude")
    verdict = when(isnull("stated_point"), "unlisted").when(
        col("stated_metres") <= tolerance, "agrees"
    )
    return with_nearest_point(materialize(geocoded), points).select(
        "dis_id",
        "nearest.point_id",
        "nearest.formatted_address",
        "metres",
        "stated_point",
        "stated_metres",
        verdict.otherwise("conflicts").alias("verdict"),
    )
