"""Phonetic keys for matching similar-sounding names."""

import unicodedata

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_distinct,
    lit,
    regexp_extract_all,
    regexp_replace,
    translate,
    upper,
)

from casegraph.functions.text import Cell, column, empty_to_null

# The Metaphone rules (Philips, 1990) as ordered regex replacements on an upper-case word. Encoded sounds
# are emitted in lower case so that later rules do not match them; "0" represents TH. A silent G becomes a
# "-" placeholder until the last rule, so that its neighbours are not matched as adjacent letters.
_METAPHONE_RULES = (
    (r"([^C])\1+", "$1"),
    (r"\A(?:[GKP](?=N)|A(?=E)|W(?=R))|(?<=\AW)H|(?<=M)B\z", ""),
    (r"\AX", "S"),
    (r"X", "ks"),
    (r"SCH", "sk"),
    (r"Z|SC(?=[EIY])|C(?=[EY]|I(?!A))", "s"),
    (r"T?CH|SH|C(?=IA)|[ST](?=I[AO])", "x"),
    (r"GH(?=[^AEIOU])|G(?=N(?:ED)?\z)", "-"),
    (r"D?G(?=[EIY])", "j"),
    (r"CK?|GH?|Q", "k"),
    (r"PH|V", "f"),
    (r"TH", "0"),
    (r"D", "t"),
    (r"[HWY](?![AEIOU])|(?<!\A)[AEIOU]|-", ""),
)

_BASE_LETTERS = {
    letter: base
    for letter in map(chr, range(0xC0, 0x180))
    if "A" <= (base := unicodedata.normalize("NFD", letter)[0]) <= "Z"
}


def to_ascii_letters(text: Cell) -> Column:
    """Convert the text to upper case and keep only the letters A-Z; null if none remain."""
    return empty_to_null(regexp_replace(upper(column(text)), "[^A-Z]++", ""))


def without_accents(text: Cell) -> Column:
    """Convert the text to upper case and replace accented Latin letters with their base letters."""
    return translate(
        upper(column(text)), "".join(_BASE_LETTERS), "".join(_BASE_LETTERS.values())
    )


def tokenize_name(text: Cell) -> Column:
    """Split a name into distinct upper-case tokens of at least two letters, with accents and apostrophes removed."""
    normalized = regexp_replace(without_accents(text), r"['\p{M}]", "")
    return array_distinct(regexp_extract_all(normalized, lit(r"\p{L}{2,}+"), 0))


def metaphone(word: Cell) -> Column:
    """Compute the Metaphone key of an upper-case word. ``KNIGHT`` and ``NITE`` both encode to ``NT``."""
    key = column(word)
    for pattern, replacement in _METAPHONE_RULES:
        key = regexp_replace(key, pattern, replacement)
    return upper(key)
