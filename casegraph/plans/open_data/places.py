"""Load airports and geocode addresses."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, format_string, isnull, when

from casegraph.functions.numbers import decimal_number, whole_number
from casegraph.operators.geocoding import (
    POINT_COLUMNS,
    UNPLACED,
    summarize_errors,
    geocode,
    interpolate,
    compute_interpolation_errors,
)
from casegraph.operators.records import RecordMapping, first, last
from casegraph.operators.rejects import (
    NO_MATCH,
    REJECT_COLUMN,
    build_reject,
    append_rejects,
)
from casegraph.plans.steps import replace_from_feed
from casegraph.sources.feeds import FEED_COLUMNS, read_feed, read_feed_files
from casegraph.sources.tables import read_table
from casegraph.store import Store


def airport_mapping() -> RecordMapping:
    """Build the airports mapping, a minimal complete example. Headers must match exactly, including leading spaces."""
    values = {
        "name": last(" Name"),
        "city": last(" City"),
        "country": last(" Country"),
        "iata": last(" IATA"),
        "icao": last(" ICAO"),
        "latitude": last(decimal_number(" Latitude")),
        "longitude": last(decimal_number(" Longitude")),
        "altitude": last(whole_number(" Altitude")),
    }
    return RecordMapping("airports", {"airport_id": "Airport ID"}, values)


def airports_load(
    spark: SparkSession, source_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Load the airports feed into a typed set with normalized column names."""
    return replace_from_feed(Store(spark, store_dir), source_dir, airport_mapping())


def airport_files_load(
    spark: SparkSession, path: str, store_dir: str | None = None
) -> DataFrame:
    """Load airports directly from a CSV file, a directory of CSV files or a glob pattern."""
    store = Store(spark, store_dir)
    store.replace(
        "airports", airport_mapping().apply(read_feed_files(spark, path, "airports"))
    )
    return store.read("airports")


def address_geocode(
    spark: SparkSession, source_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Standardize and geocode each address using the gazetteer.

    Each distinct formatted address becomes a record in the ``places`` set. Unmatched addresses
    stay in the result and are also reported in the quarantine.
    """
    addresses = read_feed(spark, source_dir, "addresses")
    gazetteer = read_table(spark, source_dir, "address_points")
    lookup_results = geocode(
        addresses, gazetteer, "NUMBER", "STREET", "CITY", "POSTCODE"
    ).select("record_id", _address_line().alias("query"), *POINT_COLUMNS, REJECT_COLUMN)
    reject = when(
        isnull("point_id"),
        build_reject("addresses", col("record_id"), NO_MATCH, text=col("query")),
    )
    point = {name: first(name) for name in ("point_id", "latitude", "longitude")}
    mapping = RecordMapping(
        "places",
        {"formatted_address": "formatted_address"},
        point,
        "point_id",
        source="addresses",
    )

    with Store(spark, store_dir).load("addresses") as load:
        load.put("geocoded_addresses", append_rejects(lookup_results, [reject]))
        geocoded = load.preview().read("geocoded_addresses")
        load.replace(mapping.apply(geocoded.filter("point_id IS NOT NULL")))
    return geocoded


def address_interpolate(
    spark: SparkSession, source_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Interpolate addresses missing from the gazetteer from their neighbours, recording the method used for each.

    Results are stored as ``placed_addresses``, and unresolved addresses are also reported in the quarantine. Each
    method's accuracy is measured by leave-one-out validation over the gazetteer's house numbers;
    ``report.interpolation_error`` holds the errors in metres.
    """
    addresses = read_feed(spark, source_dir, "addresses")
    gazetteer = read_table(spark, source_dir, "address_points")
    interpolated = interpolate(
        addresses, gazetteer, "NUMBER", "STREET", "CITY", "POSTCODE"
    )
    reject = build_reject("addresses", col("record_id"), NO_MATCH, text=_address_line())
    with_rejects = append_rejects(
        interpolated, [when(col("method") == UNPLACED, reject)]
    )
    store = Store(spark, store_dir)
    with store.load("placed_addresses") as load:
        load.put(
            "placed_addresses",
            with_rejects.drop("file_name", *FEED_COLUMNS["addresses"]),
        )
        load.put(
            "report.interpolation_error",
            summarize_errors(compute_interpolation_errors(gazetteer)),
        )
    return store.read("placed_addresses")


def _address_line() -> Column:
    return format_string(
        "%s %s %s, %s %s", "NUMBER", "STREET", "UNIT", "CITY", "POSTCODE"
    )
