"""The kinds of URL rule, each as a regular expression and the tokens that any address it fits must have.

Rules are tested against a URL's *address*: all that follows its scheme, with the host in lower case. A *token*
is a whole run of ASCII letters and digits, in lower case.

``site``
    A host and the start of a path, such as ``example.org/es/``. It fits the host and its subdomains. The path
    is literal, and its case counts.
``url``
    A pattern that may fit anywhere, in any case. As in ad-blocking lists, ``*`` is any text, ``^`` is a separator
    or the end, a leading ``||`` is the start of the host or of one of its labels, and ``|`` at either end anchors
    there. Besides, ``<`` and ``>`` are the start and the end of a token.
``host``
    The same, but it must fit within the host.
"""

import re
from typing import NamedTuple

KINDS = ("site", "host", "url")
TOKEN_PATTERN = "[A-Za-z0-9]+"

_HOST_CHAR = "[^/?#]"
_LABEL_START = rf"(?:{_HOST_CHAR}*?\.)??"
_HOST_END = f"(?!{_HOST_CHAR})"
_TOKEN_BOUNDARIES = {"<": "(?<![a-z0-9])", ">": "(?![a-z0-9])"}
# An alphanumeric run with a non-wildcard delimiter on both sides cannot be part of a longer token.
_WHOLE_TOKEN_PATTERN = re.compile(
    rf"(?<=[^A-Za-z0-9*]){TOKEN_PATTERN}(?=[^A-Za-z0-9*])"
)


class CompiledRule(NamedTuple):
    """A regular expression to match at the start of an address, and the tokens required for a match."""

    expression: str
    tokens: list[str]


def compile_rule(kind: str, pattern: str) -> CompiledRule:
    """Compile a rule of any kind in ``KINDS``."""
    return (
        _compile_site(pattern)
        if kind == "site"
        else _compile_pattern(pattern, within_host=kind == "host")
    )


def _compile_site(site: str) -> CompiledRule:
    host, slash, path = site.partition("/")
    expression = (
        f"(?a){_LABEL_START}(?i:{re.escape(host)}){_HOST_END}{re.escape(slash + path)}"
    )
    return CompiledRule(expression, _extract_whole_tokens(f"|{host}|{path}"))


def _compile_pattern(pattern: str, within_host: bool) -> CompiledRule:
    """Compile a wildcard pattern, using one atomic group per segment to prevent catastrophic backtracking."""
    start_anchor, body, end_anchor = re.fullmatch(
        r"(\|{0,2})(.*?)(\|?)", pattern, re.DOTALL
    ).groups()
    any_char, end = (_HOST_CHAR, _HOST_END) if within_host else (".", r"\Z")
    metachars = _TOKEN_BOUNDARIES | {"^": rf"(?:(?![\w.%-]){any_char}|{end})"}
    if within_host:
        metachars |= dict.fromkeys("/?#", "(?!)")

    segments = [
        "".join(metachars.get(char) or re.escape(char) for char in segment)
        for segment in body.split("*")
    ]
    segments[-1] += end if end_anchor else ""
    prefixes = [f"{any_char}*?"] * len(segments)
    prefixes[0] = (prefixes[0], "", _LABEL_START)[len(start_anchor)]
    expression = "".join(
        f"(?>{prefix}{segment})" for prefix, segment in zip(prefixes, segments)
    )
    return CompiledRule(f"(?ais){expression}", _extract_whole_tokens(pattern))


def _extract_whole_tokens(pattern: str) -> list[str]:
    return sorted({token.lower() for token in _WHOLE_TOKEN_PATTERN.findall(pattern)})
