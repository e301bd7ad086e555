"""Parsers for the full-name formats used in agency data."""

from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_size,
    array_union,
    concat,
    get,
    greatest,
    ifnull,
    length,
    lit,
    regexp_extract,
    regexp_extract_all,
    regexp_like,
    regexp_replace,
    sort_array,
    try_element_at,
    upper,
    when,
)

from casegraph.functions.text import (
    Cell,
    clean,
    column,
    empty_to_null,
    null_to_empty,
    piece,
    replace,
    collapse_spaces,
    trim,
    words,
)

# Keywords that identify a dispatch name as a business, an agency or a vehicle rather than a person.
ORGANISATION_KEYWORDS = (
    "UNIVERSITY EMS ENGINE FIRE RESCUE JCAS AMB JCSO UNITS UI DPS HONDA LP REHABILITATION INC IOWA ADT VERIZON "
    "SPRINT SANDWICHES AT&T BLDG CENTER CELLULAR INTERNATIONAL SCIENCES"
).split()

# Generational suffixes as they appear in arrest logs.
SUFFIXES = ("JR", "JR.", "SR", "SR.", "I", "II", "III", "IV", "V", "VI")

_WORD_CHARACTER = r"[\p{L}\p{Nd}_]"
_ORGANISATION_PATTERN = rf"(?<!{_WORD_CHARACTER})(?i:{'|'.join(ORGANISATION_KEYWORDS)})(?!{_WORD_CHARACTER})"


class Name(NamedTuple):
    """The components of a name. Missing components are null; ``middle`` is an array of words."""

    given: Column
    middle: Column
    surname: Column

    @property
    def middle_text(self) -> Column:
        """All middle names joined by single spaces, or null."""
        return empty_to_null(array_join(self.middle, " "))

    @property
    def first_middle(self) -> Column:
        """The first middle name, or null."""
        return get(self.middle, 0)


def _build_non_leading_word_pattern(*variants: str) -> str:
    """Build a regex that matches any of ``variants`` as a whole word, except as the first word."""
    return " (" + "|".join(rf"\Q{variant}\E" for variant in variants) + r")(?= |\z)"


def _drop_first(parts: Column) -> Column:
    return F.slice(parts, 2, array_size(parts))


def is_organisation(name: Cell) -> Column:
    """Check whether the name contains any of ``ORGANISATION_KEYWORDS`` as a whole word; false for null."""
    return regexp_like(null_to_empty(name), lit(_ORGANISATION_PATTERN))


def organisation_name(name: Cell) -> Column:
    """Return the cleaned name if it identifies an organisation, otherwise null."""
    return when(is_organisation(name), clean(name))


def spaced_upper(text: Cell) -> Column:
    """Convert the text to upper case and add a space after each comma."""
    return upper(replace(text, ",", ", "))


def split_surname_first(name: Cell, min_length: int = 1) -> Name:
    """Parse ``LAST, FIRST MIDDLE ...``. Text after the comma is ignored if shorter than ``min_length``."""
    text = trim(name)
    given_names = piece(text, ",", 2)
    parts = words(
        when(length(given_names) >= min_length, given_names)
        if min_length > 1
        else given_names
    )
    return Name(get(parts, 0), _drop_first(parts), clean(piece(text, ",", 1)))


def split_given_first(name: Cell) -> Name:
    """Parse ``FIRST MIDDLE ... LAST``. A single word is used as both the given name and the surname."""
    parts = words(name)
    middle_names = F.slice(parts, 2, greatest(array_size(parts) - 2, lit(0)))
    return Name(get(parts, 0), middle_names, try_element_at(parts, lit(-1)))


def split_either_order(name: Cell) -> Name:
    """Parse a dispatch name as surname first if it contains a comma, otherwise as given name first.

    Digits (badge numbers) are stripped before parsing. All components are null for an organisation.
    """
    text = regexp_replace(column(name), r"\d++", "")
    person = when(~is_organisation(text), text)
    has_comma = person.contains(",")
    parts = words(when(has_comma, piece(person, ",", 2)).otherwise(person))
    middle_count = array_size(parts) - when(has_comma, 1).otherwise(2)
    return Name(
        get(parts, 0),
        F.slice(parts, 2, greatest(middle_count, lit(0))),
        empty_to_null(
            when(has_comma, trim(piece(person, ",", 1))).otherwise(
                try_element_at(parts, lit(-1))
            )
        ),
    )


def split_at_first_comma(name: Cell) -> Name:
    """Parse ``LAST, FIRST``, keeping middle names as part of the given name."""
    return Name(
        clean(piece(name, ",", 2)),
        array().cast("array<string>"),
        clean(piece(name, ",", 1)),
    )


def split_at_last_comma(name: Cell) -> Name:
    """Split ``LAST, FIRST`` at the last comma followed by a space or tab, so ``DOE, JR, JOHN`` keeps its suffix."""
    surname, given = (
        clean(regexp_extract(trim(name), r"(?s)\A(.+),[ \t](.*)", group))
        for group in (1, 2)
    )
    return Name(given, array().cast("array<string>"), surname)


def split_with_suffixed_surname(name: Cell) -> Name:
    """Split ``LAST, FIRST MIDDLE Jr`` on spaces, moving Jr or Sr to the end of the surname."""
    jr_pattern = _build_non_leading_word_pattern("Jr", "Jr.", "JR", "JR.")
    sr_pattern = _build_non_leading_word_pattern("Sr", "Sr.", "SR", "SR.")
    text = trim(name)
    parts = words(regexp_replace(text, f"{jr_pattern}|{sr_pattern}", ""))
    suffix = (
        when(text.rlike(jr_pattern), " Jr")
        .when(text.rlike(sr_pattern), " Sr")
        .otherwise("")
    )
    return Name(
        get(parts, 1),
        F.slice(parts, 3, array_size(parts)),
        empty_to_null(concat(replace(get(parts, 0), ",", ""), suffix)),
    )


def split_name_suffixes(name: Cell) -> tuple[Name, Column]:
    """Parse ``LAST JR, FIRST MIDDLE III`` into the base name and its sorted, distinct ``SUFFIXES``.

    A name without a comma yields null components and an empty suffix array.
    """
    suffix_pattern = _build_non_leading_word_pattern(*SUFFIXES)
    text = when(column(name).contains(","), column(name))
    surname, given_names = (
        collapse_spaces(trim(piece(text, ",", position))) for position in (1, 2)
    )
    suffixes = array_union(
        *(
            regexp_extract_all(part, lit(suffix_pattern), 1)
            for part in (surname, given_names)
        )
    )
    parts = words(regexp_replace(given_names, suffix_pattern, ""))
    base_name = Name(
        get(parts, 0),
        _drop_first(parts),
        empty_to_null(regexp_replace(surname, suffix_pattern, "")),
    )
    return base_name, ifnull(sort_array(suffixes), array())
