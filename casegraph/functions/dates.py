"""Date and time parsing and formatting.

Formats use Spark's datetime patterns. A value must fully match its format and be a valid calendar date;
out-of-range fields do not roll over. Results are independent of the session time zone.
"""

import re
from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    concat_ws,
    date_from_unix_date,
    expr,
    get,
    ifnull,
    lit,
    lpad,
    overlay,
    pmod,
    substring,
    timestamp_add,
    timestamp_micros,
    to_utc_timestamp,
    try_to_date,
    try_to_timestamp,
    unix_date,
    unix_micros,
    weekday,
)

from casegraph.functions.text import (
    Cell,
    clean,
    column,
    extract_group,
    full_match_or_null,
    replace,
    trim,
)

DEFAULT_PIVOT_YEAR = 1930
WEEKDAYS = [
    "MONDAY",
    "TUESDAY",
    "WEDNESDAY",
    "THURSDAY",
    "FRIDAY",
    "SATURDAY",
    "SUNDAY",
]
DATABASE_TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss"

# Validation regex for each pattern field. Spark's parser is more lenient (it accepts "001" as a month)
# and incurs the cost of an exception for every value it rejects.
_FIELD_PATTERNS = {
    "yyyy": r"(?!0000)\d{4}",
    "yy": r"\d\d",
    "MMM": r"[A-Za-z]{3}",
    "MM": r"\d\d",
    "M": r"\d\d?",
    "dd": r"\d\d",
    "d": r"\d\d?",
    "HH": r"(?:[01]\d|2[0-3])",
    "H": r"(?:[01]?\d|2[0-3])",
    "hh": r"(?:0[1-9]|1[0-2])",
    "h": r"(?:0?[1-9]|1[0-2])",
    "mm": r"[0-5]\d",
    "ss": r"[0-5]\d",
    "SSS": r"\d{3}",
    "S": r"\d",
    "a": r"[AaPp][Mm]",
}
_DAYS_PER_CENTURY = 36_525
_MICROS_PER_DAY = 86_400_000_000


def datetime_format_to_regex(fmt: str) -> str:
    """Build a regex that matches strings in the datetime format ``fmt``."""
    regex_parts = []
    for token in re.finditer(r"'([^']*)'|([A-Za-z])\2*|.", fmt):
        literal, letter = token.groups()
        if letter is None:
            regex_parts.append(re.escape(token[0] if literal is None else literal))
        elif token[0] in _FIELD_PATTERNS:
            regex_parts.append(_FIELD_PATTERNS[token[0]])
        else:
            raise ValueError(f"unsupported field {token[0]!r} in date layout {fmt!r}")
    return "".join(regex_parts)


def _has_two_digit_year(fmt: str) -> bool:
    return "yy" in re.findall("y+", fmt)


def _apply_pivot_year(
    since_epoch: Column, units_per_day: int, first_year: int
) -> Column:
    """Shift two-digit years, which Spark parses as 2000-2099, into the 100 years starting at ``first_year``."""
    if not 1901 <= first_year <= 2000:
        raise ValueError("first_year must be from 1901 to 2000")
    start = (date(first_year, 1, 1) - date(1970, 1, 1)).days * units_per_day
    return pmod(since_epoch - start, _DAYS_PER_CENTURY * units_per_day) + start


def parse_date(
    cell: Cell, *formats: str, first_year: int = DEFAULT_PIVOT_YEAR
) -> Column:
    """Parse a date with the first matching format. Two-digit years map to the 100 years starting at ``first_year``."""
    candidates = []
    for fmt in formats:
        parsed_date = try_to_date(
            full_match_or_null(cell, datetime_format_to_regex(fmt)), fmt
        )
        if _has_two_digit_year(fmt):
            parsed_date = date_from_unix_date(
                _apply_pivot_year(unix_date(parsed_date), 1, first_year)
            )
        candidates.append(parsed_date)
    return coalesce(*candidates)


def parse_timestamp(
    cell: Cell, *formats: str, zone: str = "UTC", first_year: int = DEFAULT_PIVOT_YEAR
) -> Column:
    """Parse a local time in ``zone`` (a region ID or an offset) as a timestamp, using the first matching format.

    A time in a DST gap shifts forward by the length of the gap; an ambiguous time resolves to the earlier instant.
    """
    candidates = []
    for fmt in formats:
        text = concat(full_match_or_null(cell, datetime_format_to_regex(fmt)), lit("Z"))
        timestamp = try_to_timestamp(text, lit(fmt + "X"))
        if _has_two_digit_year(fmt):
            timestamp = timestamp_micros(
                _apply_pivot_year(unix_micros(timestamp), _MICROS_PER_DAY, first_year)
            )
        candidates.append(timestamp)
    return (
        coalesce(*candidates)
        if zone == "UTC"
        else to_utc_timestamp(coalesce(*candidates), zone)
    )


def iso_date(cell: Cell) -> Column:
    """Parse a date such as ``2017-03-04``."""
    return parse_date(cell, "yyyy-MM-dd")


def us_date(cell: Cell) -> Column:
    """Parse a date such as ``3/4/2017``."""
    return parse_date(cell, "M/d/yyyy")


def short_us_date(cell: Cell) -> Column:
    """Parse a date such as ``3/4/17``."""
    return parse_date(cell, "M/d/yy")


def parse_month_name_date(cell: Cell) -> Column:
    """Parse a date such as ``4-Mar-17``. The month name is case-insensitive."""
    return parse_date(cell, "d-MMM-yy")


def database_date(cell: Cell) -> Column:
    """Extract the date from a database timestamp string with optional fractional seconds."""
    timestamp_str = full_match_or_null(
        cell, datetime_format_to_regex(DATABASE_TIMESTAMP_FORMAT) + r"(?:\.\d++)?"
    )
    return substring(timestamp_str, 1, 10).try_cast("date")


def leading_timestamp(cell: Cell) -> Column:
    """Parse the timestamp at the start of a string as ``timestamp_ntz``, ignoring any trailing text."""
    timestamp_str = extract_group(
        trim(cell), rf"\A({datetime_format_to_regex(DATABASE_TIMESTAMP_FORMAT)})"
    )
    return timestamp_str.try_cast("timestamp_ntz")


def concat_date_time(
    date_cell: Cell, time_cell: Cell, default_time: str | None = None
) -> Column:
    """Concatenate date and time strings. A blank time falls back to ``default_time``, or gives null if it is unset."""
    return concat(
        clean(date_cell), lit(" "), ifnull(clean(time_cell), lit(default_time))
    )


def military_time(cell: Cell) -> Column:
    """Parse one to four digits as ``HHmm`` and format them as ``HH:mm``, so ``905`` becomes ``09:05``."""
    padded = full_match_or_null(
        lpad(full_match_or_null(cell, r"\d{1,4}"), 4, "0"),
        datetime_format_to_regex("HHmm"),
    )
    return overlay(padded, lit(":"), 3, 0)


def partial_moment(day: Column, time: Column) -> Column:
    """Format a date and an ``HH:mm`` time as an ISO string, omitting null parts; null if both are null."""
    return clean(concat_ws("T", day.cast("string"), concat(time, lit(":00.000"))))


def to_utc_ntz(timestamp: Cell) -> Column:
    """Convert a timestamp to ``timestamp_ntz`` in UTC."""
    epoch = expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")
    return timestamp_add("MICROSECOND", unix_micros(column(timestamp)), epoch)


def format_utc_timestamp(timestamp: Cell) -> Column:
    """Format a timestamp as ``yyyy-MM-dd HH:mm:ss`` in UTC."""
    return substring(to_utc_ntz(timestamp).cast("string"), 1, 19)


def iso_text(clock: Cell) -> Column:
    """Format a ``timestamp_ntz`` as ``yyyy-MM-ddTHH:mm:ss``."""
    return replace(substring(column(clock).cast("string"), 1, 19), " ", "T")


def time_text(clock: Cell) -> Column:
    """Format the time of day of a ``timestamp_ntz`` as ``HH:mm:ss``."""
    return substring(column(clock).cast("string"), 12, 8)


def weekday_name(day: Cell) -> Column:
    """Return the upper-case English weekday name of a date."""
    return get(lit(WEEKDAYS), weekday(column(day)))
