"""Parsers for person and charge descriptions, which often combine several fields in one value."""

from pyspark.sql import Column
from pyspark.sql.functions import ifnull, regexp_extract, substring

from casegraph.functions.text import (
    Cell,
    clean,
    extract_group,
    full_match_or_null,
    trim,
)

_HEIGHT_WEIGHT_PATTERN = r"\A(\d)'(\d{1,3})'' - (\d{1,3}) LBS\.\z"
# The lookahead rejects text with a line break up front; without it, long input would backtrack for minutes.
_CHARGE_PATTERN = r"\A(?=.*+\z).+ - (.+) (.+)\z"


def height_inches(cell: Cell) -> Column:
    """Parse a height in inches from ``509`` (5 ft 9 in) or from a one- or two-digit number of inches."""
    packed_height = extract_group(trim(cell), r"\A(\d{3})")
    feet = substring(packed_height, 1, 1).cast("int")
    inches = substring(packed_height, 2, 2).cast("int")
    return ifnull(feet * 12 + inches, full_match_or_null(cell, r"\d\d?").cast("int"))


def height_and_weight(cell: Cell) -> tuple[Column, Column]:
    """Inches and pounds from ``5'11'' - 180 LBS.``."""
    feet, inches, pounds = (
        extract_group(trim(cell), _HEIGHT_WEIGHT_PATTERN, group).cast("int")
        for group in (1, 2, 3)
    )
    return feet * 12 + inches, pounds


def sex_and_race(cell: Cell) -> tuple[Column, Column]:
    """Split a value such as ``MALE - WHITE`` into sex and race at the last hyphen surrounded by spaces."""
    sex, race = (
        clean(regexp_extract(trim(cell), r"(?s)\A(.*) - (.*)", group))
        for group in (1, 2)
    )
    return sex, race


def statute_and_qualifier(charge: Cell) -> tuple[Column, Column]:
    """``265/13A`` and ``ASSAULT`` from ``A - 265/13A ASSAULT``; the qualifier is the last word only."""
    statute, qualifier = (
        extract_group(trim(charge), _CHARGE_PATTERN, group) for group in (1, 2)
    )
    return statute, qualifier
