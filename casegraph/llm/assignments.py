"""Extract assignments of literals to names from text, across source code and configuration syntaxes.

Corpus texts mix prose with code fragments in any language, so no single grammar can parse a whole file. Instead,
the lexer finds name bindings, parses the expression after each one, and propagates constants between names.
"""

import re
from collections import defaultdict
from collections.abc import Callable, Iterator
from functools import cache
from heapq import heappop, heappush
from typing import NamedTuple

_NAME_PATTERN = r"[A-Za-z_][\w.-]*+"
_TYPE_PATTERN = r"(?:&?str|[Ss]tring|bytes|Final|Optional)(?:\[\w+\])?"
_BINDING_PATTERN = re.compile(
    rf"""
      (?<![\w.-]) (?:
          <? (?i:name|key) [\\"']*+ [ \t]*+ [:=>] [ \t\\"']*+ (?P<entry>{_NAME_PATTERN}) (?:</\w+>)? [\s\\"',<]++
          (?i:value) [\\"']*+ [ \t]*+ [:=>]
        | -* (?P<assigned>{_NAME_PATTERN}) (?:\\*+["'])?[\])]? (?:[ \t]*+:?[ \t]*+{_TYPE_PATTERN})? [ \t]*+
          (?::=|=>|<-|=(?!=)|(?<!\)):(?![:/]))
      )
    | (?<![\w-]) -- (?P<option>{_NAME_PATTERN}) [ \t]
    | (?:\#define|\bENV) [ \t]++ (?P<defined>{_NAME_PATTERN}) [ \t]
    | \( ["'] (?P<argument>{_NAME_PATTERN}) ["'] ,
    | < (?P<element>{_NAME_PATTERN}) > (?=[^<>\n]++</)
    """,
    re.VERBOSE | re.ASCII,
)
_OPERAND_PATTERN = re.compile(
    r"""
    [ \t]*+
    (?: (?:\\|[|>][+-]?)? \r?\n  # On the next line, a value must be all that the line holds.
        (?= [ \t]*+ (?P<alone>["']) (?:\\.|(?!(?P=alone))[^\\\n])*+ (?P=alone) (?![ \t]*+[:=])
          | [ \t]++ [^\s:]++ \r?(?:\n|\Z)) [ \t]*+ )?
    (?:\(\s*+)? (?:
        (?P<prefix>[rbufRBUF]{0,2}) (?P<quote>\"\"\"|''') (?P<block>(?:(?!(?P=quote))[\s\S])*+) (?P=quote)
      | (?P<marks>[rbufRBUF]{0,2}) (?P<mark>["'`]) (?P<line>(?:\\.|(?!(?P=mark))[^\\\n])*+) (?P=mark)
      | (?P<escape>\\++["']) (?P<escaped>(?:[^\\\n]|(?!(?P=escape))\\++)*+) (?P=escape)
      | (?:(?:Bearer|Basic)[ ])? (?P<bare>(?:\$\{\w+\}|[^\s"'`,;&<>(){}\[\]])++) (?P<call>[(\[])?
    )
    """,
    re.VERBOSE,
)
_UNPACKING_PATTERN = re.compile(
    rf"^[ \t]*+(?:(?:var|let|const|local) )?[(\[]?({_NAME_PATTERN}(?:[ \t]*+,[ \t]*+{_NAME_PATTERN})++)[)\]]?[ \t]*+:?=[ \t]*+\[?",
    re.MULTILINE | re.ASCII,
)
_COMMA_PATTERN = re.compile(r"[ \t]*+,")
_VALUE_GROUPS = ("block", "line", "escaped", "bare")
_CONCAT_OPERATOR_PATTERN = re.compile(
    r"""[ \t]*+(?:(?:\+|\.\.?|\|\||\\\n)\s*+|(?=["']))"""
)
_INTERPOLATION_PATTERN = re.compile(r"\$\{(\w+)\}|\$([A-Z_][A-Z0-9_]*)\b")
_FORMAT_FIELD_PATTERN = re.compile(r"\{([A-Za-z_][\w.]*)\}")
_BINDING_MARKERS = ("=", ":", "<", "--", '("', "('", "#define", "ENV")
_MAX_OPERANDS_PER_LINK = 32


class Literal(NamedTuple):
    start: int
    end: int
    quoted: bool


class Assignment(NamedTuple):
    """A name, the literals in its value, and the indices of the earlier assignments that the value references.

    A concatenation is stored as a linked list: each link references its tail, an unnamed assignment that can be shared.
    """

    name: str
    literals: list[Literal]
    sources: list[int]


def assignments(text: str) -> list[Assignment]:
    """Return all assignments in the text, in order. A reference resolves to the name's latest preceding assignment."""
    if not any(marker in text for marker in _BINDING_MARKERS):
        return []
    parsed: list[Assignment] = []
    latest_by_name: dict[str, int] = {}
    tail_by_offset: dict[int, int] = (
        {}
    )  # start offset of a concatenation's tail -> index of its assignment
    quoted_values = _QuotedValues()

    def parse_assignment(name: str, first_operand: re.Match | None) -> int:
        links, capacity = [
            (0, link := Assignment(name, [], []))
        ], _MAX_OPERANDS_PER_LINK
        for operand in (
            _iter_operands(text, first_operand, quoted_values.end_around(first_operand))
            if first_operand
            else ()
        ):
            # If this value overlaps one that was already parsed, share its tail to avoid parsing it repeatedly.
            if operand.start() in tail_by_offset:
                link.sources.append(tail_by_offset[operand.start()])
                break
            if not capacity:
                links.append((operand.start(), link := Assignment("", [], [])))
                capacity = _MAX_OPERANDS_PER_LINK
            for part in _parts(text, operand, latest_by_name):
                (link.literals if isinstance(part, Literal) else link.sources).append(
                    part
                )
            quoted_values.add(operand)
            capacity = (
                0 if operand["bare"] else capacity - 1
            )  # A binding inside a bare operand shares the next link.
        for start, link in reversed(links):
            if link is not links[-1][1]:
                link.sources.append(len(parsed) - 1)
            if not link.name:
                tail_by_offset[start] = len(parsed)
            parsed.append(link)
        return len(parsed) - 1

    for statement in _iter_statements(text):
        latest_by_name.update(
            {
                _normalize_variable_name(name): parse_assignment(name, operand)
                for name, operand in statement
            }
        )
    return parsed


def find_highest_weight_targets(
    bindings: list[Assignment], weight_fn: Callable[[str], float]
) -> dict[Literal, tuple[float, str]]:
    """Map each literal to ``(weight, name)`` for the highest-weight name it reaches through any assignment chain.

    References only point backwards, so a single reverse pass resolves all of them in linear time.
    """
    best_by_index: dict[int, tuple[float, str]] = defaultdict(lambda: (0.0, ""))
    targets: dict[Literal, tuple[float, str]] = {}
    weight_fn = cache(weight_fn) if bindings else weight_fn
    for index in reversed(range(len(bindings))):
        name, literals, sources = bindings[index]
        best = max(best_by_index[index], (weight_fn(name), name))
        for source in sources:
            best_by_index[source] = max(best_by_index[source], best)
        for literal in literals:
            targets[literal] = max(targets.get(literal, best), best)
    return targets


class _QuotedValues:
    """Tracks the quoted operands parsed so far, so that the value of a nested binding ends at the enclosing quote."""

    def __init__(self):
        self._ahead: list[tuple[int, int]] = []
        self._open_ends: list[int] = []
        self._mispaired = False  # A value that overruns its enclosing quotes is too unreliable to delimit others.

    def add(self, operand: re.Match) -> None:
        if not (operand["bare"] or self._mispaired):
            heappush(self._ahead, operand.span(_get_value_group(operand)))

    def end_around(self, operand: re.Match) -> int:
        """Return the end of the innermost value enclosing the operand, or of the text. Must be called in text order."""
        while self._ahead and self._ahead[0][0] <= operand.start():
            self._open_ends.append(heappop(self._ahead)[1])
        self._open_ends = [end for end in self._open_ends if end >= operand.start()]
        self._mispaired = any(end < operand.end() for end in self._open_ends)
        return min(
            (end for end in self._open_ends if end >= operand.end()),
            default=len(operand.string),
        )


def _iter_statements(text: str) -> Iterator[list[tuple[str, re.Match | None]]]:
    """Yield each statement's ``(name, first operand)`` pairs. ``a, b = b, 2`` binds several names simultaneously."""
    unpackings = {match.end(1): match for match in _UNPACKING_PATTERN.finditer(text)}
    position = 0
    while binding := _BINDING_PATTERN.search(text, position):
        unpacking = unpackings.get(binding.end(binding.lastgroup))
        pairs = (
            unpacking
            and _parse_unpacking(text, unpacking)
            or [
                (
                    binding[binding.lastgroup],
                    _OPERAND_PATTERN.match(text, binding.end()),
                )
            ]
        )
        yield pairs
        first_operand = pairs[0][1]
        position = (
            first_operand.end("bare")
            if first_operand and first_operand["bare"]
            else binding.end()
        )


def _parse_unpacking(text: str, unpacking: re.Match) -> list[tuple[str, re.Match]]:
    """Pair unpacked names with their values. Return an empty list if values are missing or are keyword arguments."""
    pairs, separator = [], unpacking
    for name in unpacking[1].split(","):
        operand = separator and _OPERAND_PATTERN.match(text, separator.end())
        if not operand or "=" in (operand["bare"] or ""):
            return []
        pairs.append((name.strip(), operand))
        separator = _COMMA_PATTERN.match(text, operand.end())
    return pairs


def _get_value_group(operand: re.Match) -> str:
    return next(group for group in _VALUE_GROUPS if operand[group] is not None)


def _iter_operands(text: str, operand: re.Match | None, end: int) -> Iterator[re.Match]:
    """Yield the operands of the concatenation starting at ``operand``, up to ``end`` or the first call or subscript."""
    while operand:
        yield operand
        operator = _CONCAT_OPERATOR_PATTERN.match(text, operand.end(), end)
        if (
            not operator
            or operand["call"]
            or (operand["bare"] and not operator[0].strip())
        ):
            return
        operand = _OPERAND_PATTERN.match(text, operator.end(), end)


def _parts(
    text: str, operand: re.Match, latest_by_name: dict[str, int]
) -> Iterator[Literal | int]:
    """Yield an operand's literals and the indices of the assignments that it references or interpolates."""
    if operand["call"]:
        return
    if (
        operand["bare"]
        and (variable := _normalize_variable_name(operand["bare"])) in latest_by_name
    ):
        yield latest_by_name[variable]
        return
    group = _get_value_group(operand)
    (start, end), quoted = operand.span(group), group != "bare"
    field_pattern = (
        _FORMAT_FIELD_PATTERN
        if "f" in (operand["prefix"] or operand["marks"] or "").lower()
        else _INTERPOLATION_PATTERN
    )
    for field in field_pattern.finditer(text, start, end):
        source = latest_by_name.get(_normalize_variable_name(field[field.lastindex]))
        if (
            source is None
            and "{" not in field[0]
            and field.span() != operand.span(group)
        ):
            continue  # A literal dollar sign inside a value, not an interpolation.
        if source is not None:
            yield source
        if start < field.start():
            yield Literal(start, field.start(), quoted)
        start = field.end()
    if start < end:
        yield Literal(start, end, quoted)


def _normalize_variable_name(name: str) -> str:
    return name.removeprefix("$").removeprefix("self.").removeprefix("this.")
