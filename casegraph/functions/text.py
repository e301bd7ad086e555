"""String helpers shared by all parsers.

Agency exports pad values with spaces, tabs and control characters. Throughout the library, *trim* therefore
strips all leading and trailing characters up to U+0020 (Spark's ``trim`` strips only spaces), and *blank*
means null or empty after trimming.
"""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    base64,
    btrim,
    concat_ws,
    expr,
    ifnull,
    lit,
    nullif,
    regexp_extract,
    regexp_replace,
    split,
    split_part,
    when,
)

Cell = Column | str

TRIM_CHARS = "".join(map(chr, range(0x21)))
_PADDING_PATTERN = r"[\x00-\x20]*+"


def quoted(name: str) -> str:
    """Quote a column name as a SQL identifier, handling headers with dots, spaces or backticks."""
    return "`" + name.replace("`", "``") + "`"


def to_sql_literal(text: str) -> str:
    """Build a SQL string literal. Text that needs escaping is hex-encoded, since escaping depends on Spark config."""
    return (
        f"'{text}'"
        if set(text).isdisjoint("'\\$")
        else f"string(X'{text.encode().hex()}')"
    )


def trim_sql(expression: str) -> str:
    """Return the SQL equivalent of :func:`trim`, for wide projections."""
    return f"btrim({expression}, {to_sql_literal(TRIM_CHARS)})"


def clean_sql(expression: str) -> str:
    """Return the SQL equivalent of :func:`clean`, for wide projections."""
    return f"nullif({trim_sql(expression)}, '')"


def column(cell: Cell) -> Column:
    """Resolve an exact column name to a ``Column``, or return a ``Column`` unchanged."""
    return expr(quoted(cell)) if isinstance(cell, str) else cell


def trim(cell: Cell) -> Column:
    """Strip leading and trailing padding. Nulls are preserved and blank strings become ``''``."""
    return btrim(column(cell), lit(TRIM_CHARS))


def empty_to_null(cell: Cell) -> Column:
    """Replace ``''`` with null."""
    return nullif(column(cell), lit(""))


def clean(cell: Cell) -> Column:
    """Trim the value, returning null if it is blank."""
    return empty_to_null(trim(cell))


def null_to_empty(cell: Cell) -> Column:
    """Replace null with ``''``."""
    return ifnull(column(cell), lit(""))


def any_non_blank(*cells: Cell) -> Column:
    """Check whether at least one value is non-blank. Never returns null."""
    return trim(concat_ws("", *map(column, cells))) != ""


def collapse_spaces(cell: Cell) -> Column:
    """Collapse consecutive spaces into a single space."""
    return regexp_replace(column(cell), " {2,}", " ")


def replace(cell: Cell, old: str, new: str) -> Column:
    """Replace every literal occurrence of ``old`` with ``new``."""
    return F.replace(column(cell), lit(old), lit(new))


def piece(cell: Cell, separator: str, position: int) -> Column:
    """Return the delimited field at ``position`` (1-based; negative counts from the end), or ``''`` if out of range."""
    return split_part(column(cell), lit(separator), lit(position))


def words(cell: Cell) -> Column:
    """Split the trimmed value on spaces into an array of words."""
    return array_remove(split(trim(cell), " "), "")


def extract_group(cell: Cell, pattern: str, group: int = 1) -> Column:
    """Extract a capture group from the first match of ``pattern``; null if there is no match or the group is empty."""
    return empty_to_null(regexp_extract(column(cell), pattern, group))


def full_match_or_null(cell: Cell, pattern: str) -> Column:
    """Return the trimmed value if it fully matches ``pattern``, otherwise null."""
    return extract_group(cell, rf"\A{_PADDING_PATTERN}({pattern}){_PADDING_PATTERN}\z")


def nullify_placeholders(
    cell: Cell, exactly: Iterable[str] = (), holding: Iterable[str] = ()
) -> Column:
    """Clean the value and replace missing-value placeholders, such as ``0.00`` or ``####``, with null."""
    text = clean(cell)
    is_placeholder = text.isin(list(exactly))
    for substring in holding:
        is_placeholder |= text.contains(substring)
    return when(~is_placeholder, text)


def base64_text(cell: Cell) -> Column:
    """Encode bytes or UTF-8 text as padded Base64, without the line breaks Spark adds by default."""
    return replace(base64(column(cell)), "\r\n", "")
