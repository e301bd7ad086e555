"""Code lookups and boolean parsing."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import (
    ifnull,
    isnotnull,
    lit,
    lower,
    map_from_arrays,
    regexp_like,
    try_element_at,
    when,
)

from casegraph.functions.text import Cell, clean, column, trim

# Lower-case boolean representations used in agency tables.
BOOLEAN_STRINGS = {
    "1": True,
    "true": True,
    "yes": True,
    "0": False,
    "false": False,
    "no": False,
}


def decode(code: Cell, mapping: Mapping[str, object], default: object = None) -> Column:
    """Look up a code by exact match, returning ``default`` if it is unmapped. Nulls are preserved."""
    lookup = map_from_arrays(lit(list(mapping)), lit(list(mapping.values())))
    value = try_element_at(lookup, column(code))
    return (
        value
        if default is None
        else ifnull(value, when(isnotnull(column(code)), default))
    )


def flag(cell: Cell) -> Column:
    """Parse one of ``BOOLEAN_STRINGS`` (case-insensitive) as a boolean; null for any other value."""
    return decode(lower(trim(cell)), BOOLEAN_STRINGS)


def says_true(cell: Cell) -> Column:
    """Return true for ``true`` (case-insensitive), false for other text and null for blank input."""
    return regexp_like(clean(cell), lit(r"(?i)\Atrue\z"))
