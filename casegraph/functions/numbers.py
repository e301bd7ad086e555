"""Strict numeric parsers for manually entered values."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import when

from casegraph.functions.text import Cell, full_match_or_null, piece

DECIMAL_PATTERN = r"[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?"


def whole_number(cell: Cell, width: str = "int") -> Column:
    """Parse optionally signed digits as the integer type ``width``; null for ``2.0`` or an out-of-range value."""
    return full_match_or_null(cell, r"[+-]?\d++").try_cast(width)


def decimal_number(cell: Cell) -> Column:
    """Parse a finite double. Unlike a plain cast, return null for strings such as ``NaN`` or ``1d``."""
    number = full_match_or_null(cell, DECIMAL_PATTERN).cast("double")
    return when(F.abs(number) < float("inf"), number)


def truncated_int(cell: Cell) -> Column:
    """Parse a decimal and truncate it towards zero, for integers that a spreadsheet exported as ``2005.0``."""
    return decimal_number(cell).try_cast("int")


def year_number(cell: Cell) -> Column:
    """Extract the year from either a number or a date ending in ``/yyyy``."""
    return truncated_int(piece(cell, "/", -1))
