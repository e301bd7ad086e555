"""Geocoding by joining against a gazetteer instead of making one web request per row."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    asin,
    avg,
    col,
    cos,
    count,
    explode,
    ifnull,
    isnotnull,
    isnull,
    least,
    lit,
    percentile_approx,
    radians,
    sin,
    sqrt,
    struct,
    when,
)

from casegraph.folders import materialize
from casegraph.functions.text import (
    Cell,
    column,
    full_match_or_null,
    empty_to_null,
    null_to_empty,
    collapse_spaces,
    trim,
)
from casegraph.operators.joins import lookup
from casegraph.operators.running import nearest_join, with_neighbours

POINT_COLUMNS = ("point_id", "formatted_address", "latitude", "longitude")
LISTED = "listed"
INTERPOLATED = "interpolated"
NEAREST = "nearest"
UNPLACED = "none"
# Maximum range of house numbers on one street that a single task processes.
HOUSE_NUMBER_BUCKET_WIDTH = 10_000
EARTH_RADIUS_METRES = 6_371_008.8

_STREET_KEY = ["_street", "_city"]
_POSITION_TYPE = "struct<method:string,latitude:double,longitude:double,from_point:bigint,to_point:bigint,gap:int>"


def _normalize_address_part(cell: Cell) -> Column:
    return F.upper(collapse_spaces(trim(null_to_empty(cell))))


def geocode(
    df: DataFrame,
    gazetteer_df: DataFrame,
    house_number: Cell,
    street: Cell,
    city: Cell,
    postcode: Cell,
) -> DataFrame:
    """Add the ``POINT_COLUMNS`` of each row's best match in a table like ``address_points``, or nulls if unmatched.

    House number, street and city must be non-blank and equal, ignoring case and spacing. A row without a postcode
    matches any postcode. Points without coordinates never match, and ties are broken by the lowest ``point_id``.
    Each point is keyed both with and without its postcode, so a single equi-join covers both cases.
    """
    join_keys = ["_number", "_street", "_city", "_postcode"]
    address_parts = (
        _normalize_address_part(name) for name in ("house_number", "street", "city")
    )
    postcodes = explode(
        array_distinct(array(_normalize_address_part("postcode"), lit("")))
    )
    points_df = (
        gazetteer_df.filter("latitude IS NOT NULL AND longitude IS NOT NULL")
        .select(*address_parts, postcodes, *POINT_COLUMNS)
        .toDF(*join_keys, *POINT_COLUMNS)
        .filter("_number != '' AND _street != '' AND _city != ''")
    )
    keyed_df = df.withColumns(
        dict(
            zip(
                join_keys,
                map(_normalize_address_part, (house_number, street, city, postcode)),
            )
        )
    )
    return lookup(keyed_df, points_df, join_keys, order="point_id").drop(*join_keys)


def interpolate(
    df: DataFrame,
    gazetteer_df: DataFrame,
    house_number: Cell,
    street: Cell,
    city: Cell,
    postcode: Cell,
    bucket_width: int = HOUSE_NUMBER_BUCKET_WIDTH,
) -> DataFrame:
    """Geocode with an interpolation fallback, adding ``method, latitude, longitude, from_point, to_point, gap``.

    Rows matched by :func:`geocode` are ``listed``. Unmatched rows with a house number of one to nine digits are
    ``interpolated`` linearly between the nearest lower and higher numbers on the street, regardless of postcode or
    side. If the gazetteer has the exact number, or only lower or only higher ones, the ``nearest`` point is used.
    ``gap`` is the difference from the closest house number. All other rows have the method ``none``.
    """
    geocoded_df = materialize(
        geocode(df, gazetteer_df, house_number, street, city, postcode)
    )
    keyed_df = geocoded_df.withColumns(
        _house(when(isnull("point_id"), column(house_number)), street, city)
    )
    joined_df = nearest_join(
        keyed_df,
        _select_anchor_points(gazetteer_df),
        _STREET_KEY,
        "_house",
        bucket_width,
    )
    listed_position = _position(
        LISTED, col("latitude"), col("longitude"), col("point_id"), gap=0
    )
    anchor_position = _position(
        NEAREST,
        *(col("anchor")[name] for name in ("latitude", "longitude", "point_id")),
        gap=0,
    )
    position = (
        when(isnotnull("point_id"), listed_position)
        .when(isnotnull("anchor"), anchor_position)
        .otherwise(_interpolate_position())
    )
    return joined_df.withColumn("_position", position).select(
        *map(column, df.columns), "_position.*"
    )


def compute_interpolation_errors(
    gazetteer_df: DataFrame, bucket_width: int = HOUSE_NUMBER_BUCKET_WIDTH
) -> DataFrame:
    """Return the leave-one-out interpolation error of each listed house number as ``point_id, method, gap, metres``."""
    anchor = F.min(struct("_house", "point_id", "latitude", "longitude")).alias(
        "anchor"
    )
    anchors_df = (
        _select_anchor_points(gazetteer_df).groupBy(*_STREET_KEY, "_house").agg(anchor)
    )
    held_out_df = with_neighbours(
        anchors_df, _STREET_KEY, "_house", bucket_width
    ).withColumn("guess", _interpolate_position())
    error_metres = great_circle_metres(col("anchor"), col("guess"))
    return held_out_df.select(
        "anchor.point_id", "guess.method", "guess.gap", error_metres.alias("metres")
    )


def summarize_errors(errors_df: DataFrame) -> DataFrame:
    """Return the row count and the mean, median, 95th percentile and maximum error in metres per ``method``."""
    return errors_df.groupBy("method").agg(
        count("*").alias("held_out"),
        avg("metres").alias("mean_metres"),
        percentile_approx("metres", 0.5).alias("median_metres"),
        percentile_approx("metres", 0.95).alias("p95_metres"),
        F.max("metres").alias("max_metres"),
    )


def _house(house_number: Cell, street: Cell, city: Cell) -> dict[str, Column]:
    key_parts = (
        empty_to_null(_normalize_address_part(cell)) for cell in (street, city)
    )
    return {
        **dict(zip(_STREET_KEY, key_parts)),
        "_house": full_match_or_null(house_number, r"\d{1,9}").cast("int"),
    }


def _select_anchor_points(gazetteer_df: DataFrame) -> DataFrame:
    finite_df = gazetteer_df.filter(
        (F.abs("latitude") < float("inf")) & (F.abs("longitude") < float("inf"))
    )
    keyed_df = finite_df.withColumns(_house("house_number", "street", "city"))
    return keyed_df.select(
        *_STREET_KEY, "_house", "point_id", "latitude", "longitude"
    ).dropna()


def _position(
    method: str,
    latitude: Column | None = None,
    longitude: Column | None = None,
    from_point: Column | None = None,
    to_point: Column | None = None,
    gap: Column | int | None = None,
) -> Column:
    return struct(
        *map(lit, (method, latitude, longitude, from_point, to_point, gap))
    ).cast(_POSITION_TYPE)


def _interpolate_position() -> Column:
    """Estimate the position of ``_house`` from its ``below`` and ``above`` anchor points."""
    house_number = col("_house")
    lower = col("below")
    upper = col("above")
    gap = least(house_number - lower["_house"], upper["_house"] - house_number)
    fallback = ifnull(lower, upper)
    fraction = (house_number - lower["_house"]) / (upper["_house"] - lower["_house"])
    coordinates = (
        lower[name] + fraction * (upper[name] - lower[name])
        for name in ("latitude", "longitude")
    )
    interpolated = _position(
        INTERPOLATED, *coordinates, lower["point_id"], upper["point_id"], gap
    )
    nearest = _position(
        NEAREST,
        fallback["latitude"],
        fallback["longitude"],
        fallback["point_id"],
        gap=gap,
    )
    return (
        when(fraction.isNotNull(), interpolated)
        .when(fallback.isNotNull(), nearest)
        .otherwise(_position(UNPLACED))
    )


def great_circle_metres(point_a: Column, point_b: Column) -> Column:
    """Return the haversine distance in metres between two structs with ``latitude`` and ``longitude`` fields."""
    lat_term, lon_term = (
        sin(radians(point_a[name] - point_b[name]) / 2) ** 2
        for name in ("latitude", "longitude")
    )
    haversine = lat_term + lon_term * cos(radians(point_a["latitude"])) * cos(
        radians(point_b["latitude"])
    )
    return 2 * EARTH_RADIUS_METRES * asin(sqrt(haversine))
