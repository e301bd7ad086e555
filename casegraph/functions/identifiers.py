"""Functions for parsing identifiers and building entity IDs from key columns."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    concat,
    lit,
    lower,
    octet_length,
    regexp_extract,
    regexp_replace,
    sha2,
    substring_index,
    when,
)

from casegraph.functions.text import (
    Cell,
    any_non_blank,
    base64_text,
    clean,
    column,
    extract_group,
    full_match_or_null,
    empty_to_null,
    trim,
)

PATH_SAFE_PATTERN = r"[A-Za-z0-9_. -]{1,100}"

_GUID_PATTERN = r"\p{XDigit}{8}(?:-\p{XDigit}{4}){3}-\p{XDigit}{12}"
_FORMER_EMPLOYEE_PREFIX_PATTERN = r"\A[xX]_"


def guid(cell: Cell) -> Column:
    """Normalise a GUID to lower case; null unless it is in 8-4-4-4-12 hexadecimal format."""
    return lower(full_match_or_null(cell, _GUID_PATTERN))


def phone_number(cell: Cell) -> Column:
    """Strip parentheses, hyphens and spaces from a phone number; null for an empty input mask."""
    return empty_to_null(regexp_replace(trim(cell), "[() -]++", ""))


def badge_number(name: Cell) -> Column:
    """Extract the first word of an officer's name if it starts with a digit."""
    return extract_group(trim(name), r"\A(\d[^ ]*+)")


def normalize_employee_id(cell: Cell) -> Column:
    """Strip the ``x_`` prefix that is added to an employee ID when the employee leaves."""
    return clean(regexp_replace(trim(cell), _FORMER_EMPLOYEE_PREFIX_PATTERN, ""))


def is_active_employee(cell: Cell) -> Column:
    """Check that an employee ID does not have the ``x_`` former-employee prefix; null if blank."""
    return ~clean(cell).rlike(_FORMER_EMPLOYEE_PREFIX_PATTERN)


def case_root(cell: Cell) -> Column:
    """Strip the report-type suffix from a case number, so ``17-1234-AR`` becomes ``17-1234``."""
    return clean(regexp_replace(column(cell), "(?s)-[A-Za-z].*", ""))


def file_stem(path: Cell) -> Column:
    """Extract the first non-blank, dot-separated segment of a file name, so ``a/7.side.jpg`` gives ``7``."""
    return clean(
        regexp_extract(
            substring_index(column(path), "/", -1), r"[^.\x00-\x20][^.]*+", 0
        )
    )


def to_path_safe(cell: Cell) -> Column:
    """Return the value if it is safe within a folder name on any file system, otherwise its SHA-256 hash."""
    text = column(cell)
    return when(text.rlike(rf"\A{PATH_SAFE_PATTERN}\z"), text).otherwise(
        sha2(text, 256)
    )


def wrap_in_braces(cell: Cell) -> Column:
    """Format the cleaned value as ``{text}``, matching the GUID format of some databases."""
    return concat(lit("{"), clean(cell), lit("}"))


def build_prefixed_id(prefix: str, cell: Cell) -> Column:
    """Build a ``prefix-value`` ID to avoid collisions between agencies; null if the value is blank."""
    return concat(lit(f"{prefix}-"), clean(cell))


def build_composite_id(separator: str, *cells: Cell) -> Column:
    """Join the trimmed values with ``separator``; null if any value is blank."""
    parts = [part for cell in cells for part in (lit(separator), clean(cell))]
    return concat(*parts[1:])


def partial_id(separator: str, *cells: Cell, missing: str = "") -> Column:
    """Join the trimmed values with ``separator``, replacing blanks with ``missing``; null if all are blank."""
    return when(
        any_non_blank(*cells), array_join(array(*map(clean, cells)), separator, missing)
    )


def base64_id(*cells: Cell) -> Column:
    """Build a reversible, unambiguous ID of pipe-delimited, Base64-encoded trimmed values; null if any is blank."""
    return build_composite_id("|", *(base64_text(trim(cell)) for cell in cells))


def build_hashed_id(set_name: str, *cells: Cell) -> Column:
    """Build a SHA-256 ID from a composite key, namespaced by ``set_name``; null if any part is null.

    Each part is length-prefixed, so ``('a-b', 'c')`` and ``('a', 'b-c')`` cannot collide.
    """
    key_parts = [lit(set_name), *(column(cell).cast("string") for cell in cells)]
    length_prefixed = [
        part
        for text in key_parts
        for part in (F.hex(octet_length(text)), lit(":"), text)
    ]
    return sha2(concat(*length_prefixed), 256)


def build_surrogate_guid(set_name: str, *cells: Cell) -> Column:
    """Build a deterministic GUID for a row with no natural key, derived from the row's provenance.

    Unlike a random GUID, it is stable across task retries and reruns, so reloads do not create duplicate entities.
    """
    groups_pattern = r"\A(.{8})(.{4})(.{4})(.{4})(.{12}).*"
    return regexp_replace(
        build_hashed_id(set_name, *cells), groups_pattern, "$1-$2-$3-$4-$5"
    )
