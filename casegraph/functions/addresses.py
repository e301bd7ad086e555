"""Parsers for free-text locations, and the address ID shared by dispatch tables."""

from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat_ws,
    format_string,
    ifnull,
    isnotnull,
    lit,
    regexp_extract,
    regexp_replace,
    struct,
    when,
)

from casegraph.functions.names import spaced_upper
from casegraph.functions.numbers import DECIMAL_PATTERN, decimal_number
from casegraph.functions.text import (
    Cell,
    any_non_blank,
    clean,
    column,
    piece,
    replace,
    trim,
)

# Substrings that identify a location as an intersection or a placeholder, neither of which has a street suffix.
SPECIAL_LOCATIONS = ("/", "HOMELESS", "LAT:", "TRANSIENTS", "VARIOUS")


class StreetParts(NamedTuple):
    """The components of a street address. ``name`` includes the suffix."""

    number: Column
    name: Column
    suffix: Column


class Address(NamedTuple):
    """A standardised address. At most one of ``street`` and ``intersection`` is non-null."""

    id: Column
    street: Column
    intersection: Column
    city: Column


def street_parts(address: Cell) -> StreetParts:
    """Split ``123 MAIN ST`` into ``123``, ``MAIN ST`` and ``ST``. Special locations use the full text as the name."""
    text = clean(address)
    has_number = text.rlike(r"\A\d")
    is_special = text.rlike("|".join(SPECIAL_LOCATIONS))
    street_name = trim(regexp_replace(text, r"\A\d[^ ]*+ ", ""))
    return StreetParts(
        when(has_number & ~text.contains("/"), piece(text, " ", 1)),
        when(is_special, text).otherwise(street_name),
        when(~is_special, piece(text, " ", -1)),
    )


def standard_address(
    address: Cell, apartment: Cell, city: Cell, state: Cell, postcode: Cell
) -> Address:
    """Classify an address as a street or an ``A/B`` intersection and derive an ID that ignores spaces.

    Inputs must already be trimmed, with blanks converted to null. The ID is null if all five are null.
    """
    text, comma = column(address), lit(",")
    is_intersection = text.contains("/")
    street = when(~is_intersection, spaced_upper(text))
    intersection = when(is_intersection, replace(text, "/", " & "))
    apartment, city, state, postcode = map(column, (apartment, city, state, postcode))
    key = concat_ws(
        "", street, apartment, comma, city, comma, state, postcode, intersection
    )
    has_value = isnotnull(coalesce(text, apartment, city, state, postcode))
    return Address(when(has_value, replace(key, " ", "")), street, intersection, city)


def address_line(
    template: str, *cells: Cell, missing: str = "null", allow_all_blank: bool = False
) -> Column:
    """Format trimmed values with a ``%s`` template; null if all are blank, unless ``allow_all_blank`` is set."""
    line = format_string(
        template, *(ifnull(clean(cell), lit(missing)) for cell in cells)
    )
    return line if allow_all_blank else when(any_non_blank(*cells), line)


def address_pair(cell: Cell) -> tuple[Column, Column]:
    """Split ``first|second`` into two addresses at the last pipe that has text on both sides."""
    first, second = (
        clean(regexp_extract(trim(cell), r"(?s)\A(.+)\|(.+)", group))
        for group in (1, 2)
    )
    return first, second


def trailing_coordinates(cell: Cell) -> Column:
    """Extract a trailing ``(latitude, longitude)`` as a struct; null unless both values are finite."""
    pattern = rf"\( *+({DECIMAL_PATTERN}) *+, *+({DECIMAL_PATTERN}) *+\)\z"
    latitude, longitude = (
        decimal_number(regexp_extract(trim(cell), pattern, group)) for group in (1, 2)
    )
    point = struct(latitude.alias("latitude"), longitude.alias("longitude"))
    return when(isnotnull(latitude + longitude), point)
