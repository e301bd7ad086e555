"""Casts from strings to the datatypes that a catalogue can declare."""

from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    concat,
    isnotnull,
    isnull,
    lit,
    octet_length,
    unbase64,
    when,
)

from casegraph.functions.addresses import trailing_coordinates
from casegraph.functions.codes import flag
from casegraph.functions.dates import (
    iso_date,
    datetime_format_to_regex,
    parse_timestamp,
    time_text,
    to_utc_ntz,
)
from casegraph.functions.identifiers import guid
from casegraph.functions.numbers import decimal_number, whole_number
from casegraph.functions.text import Cell, clean, column, full_match_or_null

_TIME_PATTERN = datetime_format_to_regex("HH:mm:ss") + r"(?:\.\d{1,6})?"
_OFFSET_PATTERN = r"(?:Z|[+-]\d\d:\d\d)"


class SourceFormats(NamedTuple):
    """A source's timestamp format, time zone (or UTC offset) and time-of-day format."""

    instant: str
    zone: str
    time_of_day: str


def _parse_iso_timestamp(cell: Cell) -> Column:
    """Parse an ISO timestamp, assuming UTC if it has no offset."""
    text = full_match_or_null(
        cell,
        f"{datetime_format_to_regex('yyyy-MM-dd')}[T ]{_TIME_PATTERN}{_OFFSET_PATTERN}?",
    )
    return concat(
        text, when(text.rlike(rf"{_OFFSET_PATTERN}\z"), "").otherwise("Z")
    ).try_cast("timestamp")


def _parse_geo_point(cell: Cell) -> Column:
    """Parse ``latitude, longitude`` into a struct; null if either coordinate is out of range."""
    point = trailing_coordinates(
        concat(lit("("), full_match_or_null(cell, "[^()]*?"), lit(")"))
    )
    return when(
        (F.abs(point["latitude"]) <= 90) & (F.abs(point["longitude"]) <= 180), point
    )


def _decode_base64(cell: Cell) -> Column:
    """Decode standard padded Base64, validating it first because Spark's decoder ignores invalid characters."""
    text = full_match_or_null(cell, "[A-Za-z0-9+/]++={0,2}")
    return when(octet_length(text) % 4 == 0, unbase64(text))


# Datatypes with a single accepted string format, so raw values can be validated without knowing their source.
SCALAR_CASTS = {
    "boolean": flag,
    "date": iso_date,
    "double": decimal_number,
    "guid": guid,
    "int16": lambda cell: whole_number(cell, "smallint"),
    "int32": lambda cell: whole_number(cell, "int"),
    "int64": lambda cell: whole_number(cell, "bigint"),
}

# Datatypes whose format varies by source; these casts parse the canonical format that mappings store.
STORED_FORM_CASTS = {
    "binary": _decode_base64,
    "datetimeoffset": _parse_iso_timestamp,
    "geographypoint": _parse_geo_point,
    "timeofday": lambda cell: full_match_or_null(cell, _TIME_PATTERN),
}


def cast_cell(cell: Cell, datatype: str | None) -> Column:
    """Cast a raw value to a datatype in ``SCALAR_CASTS``; null if invalid. Other datatypes remain strings."""
    return SCALAR_CASTS.get((datatype or "").lower(), clean)(cell)


def cast_stored_value(cell: Cell, datatype: str | None) -> Column:
    """Cast a stored property value to any declared datatype; null if invalid."""
    return (SCALAR_CASTS | STORED_FORM_CASTS).get((datatype or "").lower(), clean)(cell)


def cast_source_value(
    cell: Cell, datatype: str | None, formats: SourceFormats
) -> Column:
    """Cast a value to any declared datatype using its source's formats; null if invalid."""
    match (datatype or "").lower():
        case "datetimeoffset":
            return parse_timestamp(cell, formats.instant, zone=formats.zone)
        case "timeofday":
            return time_text(to_utc_ntz(parse_timestamp(cell, formats.time_of_day)))
    return cast_stored_value(cell, datatype)


def is_castable(cell: Cell, datatype: Cell) -> Column:
    """Check whether :func:`cast_cell` accepts a value, given a per-row lower-case datatype. Nulls always pass."""
    checks = (
        when(column(datatype) == name, isnotnull(cast(cell)))
        for name, cast in SCALAR_CASTS.items()
    )
    return isnull(column(cell)) | coalesce(*checks, lit(True))
