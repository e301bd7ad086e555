"""Detect and redact credentials using regex patterns and the names that literals are assigned to."""

import math
import re
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from casegraph.llm.assignments import assignments, find_highest_weight_targets
from casegraph.llm.batches import to_string_list, make_text_udf, sanitize_text

# Secret kind -> (pattern, minimum secret length). The last capture group of each pattern is the secret.
SECRET_PATTERNS = {
    "assign": (
        re.compile(
            r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([a-z0-9+/_.=-]+)"""
        ),
        6,
    ),
    "access": (re.compile(r"(AKIA[A-Z0-9]+)"), 20),
    "hex": (re.compile(r"([0-9a-f]{24,})"), 24),
}
SECRET_KINDS = (*SECRET_PATTERNS, "literal")

# Identifier suffixes, keyed by how strongly they suggest a credential.
SENSITIVE_SUFFIXES = {
    1.0: "password passwd passphrase pwd secret apikey accesskey secretkey privatekey signingkey encryptionkey",
    0.9: "token credential credentials authorization authkey masterkey accountkey licensekey sessionkey",
    0.8: "pass auth bearer",
    0.55: "key salt signature",
}
# Trailing words that are ignored when scoring an identifier, so the preceding word is used instead.
NEUTRAL_WORDS = frozenset(
    "value val str string text raw plain prod production live dev test old new b64 hex".split()
)
# Ambiguous suffixes, mapped to the preceding words that mark them as non-sensitive.
BENIGN_QUALIFIERS = {
    "key": "public pub primary foreign sort partition cache",
    "token": "max min num next page",
}
PLACEHOLDER_PATTERN = re.compile(
    r"(?i)your[_ -]|example|change[_ -]?me|placeholder|redacted|dummy|xxxx|^[<\[{%].*[>\]}%]$|^(\w+://|[.~]?/)[^@]*$"
    r"|^(true|false|null|none|undefined|required|optional|string|password|secret|bearer |basic )$"
)
_IDENTIFIER_WORD_PATTERN = re.compile(r"b64|[A-Z]+(?![a-z])|[A-Z]?[a-z]+")
_CHARACTER_CLASSES = [
    re.compile(pattern)
    for pattern in ("[a-z]", "(?<=.)[A-Z]", "[0-9]", r"[!@#$%^&*+/=?~](?=.)")
]
_IDENTIFIER_PATTERN = re.compile(r"[A-Za-z_.-]+")
_SECRET_TYPE = pa.struct(
    {
        "kind": pa.string(),
        "start": pa.int64(),
        "end": pa.int64(),
        "target": pa.string(),
        "score": pa.float64(),
        "match_start": pa.int64(),
    }
)


class Secret(NamedTuple):
    """A detected secret: its span in code points (end exclusive) and the sensitive name it is assigned to, if any.

    The full match spans ``match_start`` to ``end``. For the ``assign`` kind, it starts at the keyword.
    """

    kind: str
    start: int
    end: int
    target: str | None
    score: float
    match_start: int


def scan_secrets(documents: DataFrame, min_score: float = 0.5) -> DataFrame:
    """Add a ``secrets`` column, an array of ``kind, start, end, target, score, match_start`` structs.

    Secrets are sorted by start offset, then in ``SECRET_KINDS`` order. Every ``SECRET_PATTERNS`` match is reported,
    even where kinds overlap. Any other constant assigned to a sensitive name, directly or through variables, is
    reported as a ``literal`` if it scores at least ``min_score``.

    Rows are scanned independently with no shuffle, so ids and duplicates have no effect and empty input gives empty
    output. Null or empty text gives an empty array. Text of any length is scanned in full, in linear time. Other
    columns are preserved, but an existing ``secrets`` column is overwritten.
    """

    def scan_batch(texts: pa.Array) -> pa.Array:
        return pa.array(
            [find_secrets(text, min_score) for text in to_string_list(texts)],
            pa.list_(_SECRET_TYPE),
        )

    return documents.withColumn(
        "secrets", make_text_udf(scan_batch, pa.list_(_SECRET_TYPE))(sanitize_text())
    )


def redact_secrets(
    documents: DataFrame, min_score: float = 0.5, mask: str = "[REDACTED]"
) -> DataFrame:
    """Replace each secret that :func:`scan_secrets` detects in ``text`` with ``mask``.

    Overlapping spans are merged into one mask. Everything else is unchanged, and null text stays null.
    """

    def redact_text(text: str) -> str:
        parts, cursor = [], 0
        for secret in find_secrets(text, min_score):
            if secret.start >= cursor:
                parts += text[cursor : secret.start], mask
            cursor = max(cursor, secret.end)
        return "".join(parts) + text[cursor:]

    def redact_batch(texts: pa.Array) -> pa.Array:
        return pa.array(
            [redact_text(text) for text in to_string_list(texts)], pa.string()
        )

    redacted = make_text_udf(redact_batch, pa.string())(sanitize_text())
    return documents.withColumn("text", when(col("text").isNotNull(), redacted))


def find_secrets(text: str, min_score: float) -> list[Secret]:
    literals = {
        (secret.start, secret.end): secret
        for secret in _find_assigned_literals(text)
        if secret.score >= min_score
    }
    pattern_matches = [
        Secret(
            kind,
            *span,
            literals[span].target if span in literals else None,
            1.0,
            match_start
        )
        for kind, (pattern, min_length) in SECRET_PATTERNS.items()
        for match_start, span in (
            (match.start(), match.span(pattern.groups))
            for match in pattern.finditer(text)
        )
        if span[1] - span[0] >= min_length
    ]
    literal_only_spans = literals.keys() - {
        (secret.start, secret.end) for secret in pattern_matches
    }
    secrets = pattern_matches + [literals[span] for span in literal_only_spans]
    return sorted(
        secrets,
        key=lambda secret: (secret.start, SECRET_KINDS.index(secret.kind), secret.end),
    )


def name_sensitivity(name: str) -> float:
    """Score an identifier in any casing from 0 to 1 by its suffix: ``dbPassword`` is 1, ``password_file`` is 0."""
    words = [word.lower() for word in _IDENTIFIER_WORD_PATTERN.findall(name)]
    while words and words[-1] in NEUTRAL_WORDS:
        words.pop()
    if not words or set(words[-2:-1]) & set(
        BENIGN_QUALIFIERS.get(words[-1], "").split()
    ):
        return 0.0

    def has_suffix(suffix: str) -> bool:
        return (
            words[-1] == suffix
            or len(suffix) > 4
            and "".join(words[-2:]).endswith(suffix)
        )

    return next(
        (
            weight
            for weight, suffixes in SENSITIVE_SUFFIXES.items()
            if any(map(has_suffix, suffixes.split()))
        ),
        0.0,
    )


def score_secret_value(value: str, quoted: bool) -> float:
    """Score from 0 to 1 how much a value resembles a credential rather than prose, code or a placeholder."""
    if len(value) < 4 or len(set(value)) < 3 or PLACEHOLDER_PATTERN.search(value):
        return 0.0
    if not quoted and (_IDENTIFIER_PATTERN.fullmatch(value) or not value.isascii()):
        return 0.0
    entropy_bits = -sum(
        count * math.log2(count / len(value)) for count in Counter(value).values()
    )
    n_char_classes = sum(bool(pattern.search(value)) for pattern in _CHARACTER_CLASSES)
    score = (
        0.25 + 0.2 * quoted + 0.1 * n_char_classes + 0.3 * min(1.0, entropy_bits / 96)
    )
    return min(1.0, score) * (0.5 if value.count(" ") > 4 else 1)


def _find_assigned_literals(text: str) -> Iterator[Secret]:
    for (start, end, quoted), (sensitivity, name) in find_highest_weight_targets(
        assignments(text), name_sensitivity
    ).items():
        if sensitivity:
            score = sensitivity * score_secret_value(text[start:end], quoted)
            yield Secret("literal", start, end, name, round(score, 3), start)
