"""Infer a union-free regular expression that matches all pages of a site.

The approach is that of Crescenzi, Mecca and Merialdo, "RoadRunner: Towards Automatic Data Extraction from Large
Web Sites" (2001). A page is itself such an expression. Aligning it with another one generalises it at each
mismatch: different texts become a slot, an element that recurs becomes a repeated group, and one that only some
pages have becomes optional. Expressions can also be merged, so each task can aggregate its pages independently.
"""

import json
from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass, field

from xxhash import xxh3_64_intdigest

from casegraph.llm.html_tokens import BOILERPLATE_ROLES, PROSE_TAGS, TEXT, Node, Token

# Size limits for an expression. Text without a matching term still counts as content and is still extracted.
MAX_BODY_TERMS, MAX_TERMS = 64, 2000
SIMILARITY_THRESHOLD = 0.5
LINK_DENSITY_THRESHOLD = 0.8  # Minimum fraction of link text in a menu
_FREQUENT_REPEAT_THRESHOLD = 8


@dataclass
class Term:
    """An element or text node of an expression, with totals aggregated over its ``count`` matches.

    ``continues`` puts a repeated term in the same group as the preceding term. ``constant`` is the content hash if
    all matches were identical; a text term without one is a slot. ``keep``, ``skip`` and ``anchor`` are set on a
    finalised wrapper. ``forgotten`` is the number of content characters in pruned children, and ``forgotten_prose``
    is how many of those came from prose elements.
    """

    token: Token
    body: list["Term"] = field(default_factory=list)
    chars: int = 0
    link_chars: int = 0
    constant: int | None = None
    count: int = 1
    optional: bool = False
    repeated: bool = False
    continues: bool = False
    keep: bool = False
    skip: bool = False
    anchor: bool = False
    forgotten: int = 0
    forgotten_prose: int = 0

    def to_json(self) -> str:
        return json.dumps(self, default=lambda term: list(vars(term).values()), separators=(",", ":"))

    @classmethod
    def from_json(cls, text: str) -> "Term":
        def build_term(token: list, body: list, *rest) -> Term:
            return cls(Token(*token), [build_term(*term) for term in body], *rest)

        return build_term(*json.loads(text))

    def __str__(self) -> str:
        """The expression in the usual notation, such as ``<ul>(<li>#slot</li>)+</ul>``."""
        if self.token == TEXT:
            return "#slot" if self.constant is None else "#constant"
        body = ""
        for term in self.body:
            expr = f"({term})?" if term.optional else str(term)
            body = f"{body[:-2]}{expr})+" if term.continues else f"{body}({expr})+" if term.repeated else body + expr
        return f"<{'.'.join(filter(None, self.token[:2]))}>{body}</{self.token.tag}>"


def expression_of(node: Node) -> Term:
    """Build the expression for a single page, merging only unambiguous repetitions."""
    if node.token == TEXT:
        return Term(TEXT, [], node.chars, node.link_chars, xxh3_64_intdigest(node.text.encode()))
    body = list(map(expression_of, node.body))
    content_hash = hash(tuple(term.constant for term in body))
    return _limit_term_size(Term(node.token, _merge_repeated_terms(body), node.chars, node.link_chars, content_hash))


def generalise(wrapper: Term, sample: Term) -> Term:
    """Generalise ``wrapper`` in place to also match everything ``sample`` matches. Both must have the same token."""
    wrapper.count += sample.count
    wrapper.chars += sample.chars
    wrapper.link_chars += sample.link_chars
    wrapper.forgotten += sample.forgotten
    wrapper.forgotten_prose += sample.forgotten_prose
    wrapper.optional |= sample.optional
    wrapper.repeated |= sample.repeated
    wrapper.continues |= sample.continues
    if wrapper.constant != sample.constant:
        wrapper.constant = None
    if not wrapper.body and not sample.body:
        return wrapper
    body, start = [], 0
    for term, match_idx in zip(sample.body, align(sample.body, wrapper.body)):
        if match_idx is None:
            body += _mark_optional([term])
        else:
            body += *_mark_optional(wrapper.body[start:match_idx]), generalise(wrapper.body[match_idx], term)
            start = match_idx + 1
    wrapper.body = _merge_repeated_terms(body + _mark_optional(wrapper.body[start:]))
    return _limit_term_size(wrapper)


def align(items: Sequence[Node | Term], terms: list[Term], with_repeats: bool = False) -> list[int | None]:
    """Return the index of each item's matching term, or None, in the highest-scoring order-preserving alignment.

    With ``with_repeats``, a repeated term may match several consecutive items.
    """
    tokens = [term.token for term in terms]
    if len(set(tokens)) == len(tokens) and [item.token for item in items] == tokens:
        return list(range(len(terms)))
    ambiguous = {token for side in (terms, items) for token, n in Counter(x.token for x in side).items() if n > 1}
    term_paths = [extract_paths(term) if term.token in ambiguous else set() for term in terms]
    # row[j] holds the best score for the items so far against the first j terms, and its matches as a linked list.
    row: list[tuple[float, tuple | None]] = [(0.0, None)] * (len(terms) + 1)
    for item_idx, item in enumerate(items):
        item_paths = extract_paths(item) if item.token in ambiguous else set()
        prev_row, row = row, row[:1]
        for term_idx, term in enumerate(terms):
            best = prev_row[term_idx + 1] if prev_row[term_idx + 1][0] > row[term_idx][0] else row[term_idx]
            if term.token == item.token:
                score, backpointer = prev_row[term_idx + (with_repeats and term.repeated)]
                if (score := score + 0.1 + _jaccard_similarity(item_paths, term_paths[term_idx])) > best[0]:
                    best = score, (item_idx, term_idx, backpointer)
            row.append(best)
    alignment, backpointer = [None] * len(items), row[-1][1]
    while backpointer:
        item_idx, term_idx, backpointer = backpointer
        alignment[item_idx] = term_idx
    return alignment


def match_body(nodes: list[Node], terms: list[Term]) -> list[Term | None]:
    """Return the matching term for each child node of a page element, or None if it has no match."""
    by_token = {term.token: term for term in terms}
    if len(by_token) == len(terms):
        return [by_token.get(node.token) for node in nodes]
    repeated_by_token = {term.token: term for term in terms if term.repeated}
    alignment = align(nodes, terms, with_repeats=True)
    return [repeated_by_token.get(node.token) if idx is None else terms[idx] for node, idx in zip(nodes, alignment)]


def extract_paths(item: Node | Term, levels: int = 3) -> set:
    """Return the token paths under an element, with depth limited by ``levels``. Text maps to link, short or long."""
    if item.token == TEXT:
        return {"link" if 2 * item.link_chars > item.chars else "long" if item.chars > 80 * _count(item) else "short"}
    paths = {(child.token, path) for child in item.body for path in extract_paths(child, levels - 1)} if levels else set()
    return paths | {child.token for child in item.body}


def prune(wrapper: Term, max_terms: int = MAX_TERMS) -> int:
    """Drop the least common terms beyond ``max_terms``, as they accumulate on sites with dissimilar pages.

    Returns an upper bound on the number of remaining terms.
    """
    terms = [wrapper]
    for term in terms:
        terms += term.body
    if len(terms) > max_terms:
        retained_ids = {id(term) for term in _most_common_terms(terms, max_terms)}
        for term in terms:
            _prune_children(term, retained_ids)
    return min(len(terms), max_terms)


def is_menu(item: Node | Term) -> bool:
    return item.link_chars >= LINK_DENSITY_THRESHOLD * item.chars > 0


def _merge_repeated_terms(terms: list[Term]) -> list[Term]:
    """Merge each recurring term into its previous occurrence, forming a repeated group with the terms in between.

    Recurring prose elements are always merged. Similar containers may still be separate parts of a layout, so they
    are merged only if their count varies between pages or they occur very frequently.
    """
    token_counts = Counter(term.token for term in terms) if len(terms) > 1 else {}
    if len(token_counts) in (0, len(terms)):
        return _repair_groups(terms)
    merged, last_idx_by_token = [], {}
    for term in terms:
        idx = last_idx_by_token.get(term.token)
        if idx is None or not _is_repetition(merged[idx:], term, token_counts[term.token] >= _FREQUENT_REPEAT_THRESHOLD):
            last_idx_by_token[term.token] = len(merged)
            merged.append(term)
            continue
        previous, is_required = merged[idx], not (merged[idx].optional and term.optional)
        generalise(previous, term)
        previous.optional, previous.repeated = not is_required, True
        for group_term in merged[idx + 1 :]:
            group_term.optional = group_term.repeated = group_term.continues = True
    return _repair_groups(merged)


def _is_repetition(group: list[Term], term: Term, is_frequent: bool) -> bool:
    """Return whether ``term`` repeats ``group[0]``. The rest of ``group`` holds the terms between the two."""
    if term.token.tag in PROSE_TAGS:
        return True
    count_varies = [occurrence.optional or occurrence.repeated for occurrence in (group[0], term)]
    eligible = is_frequent or (any(count_varies) if len(group) == 1 else all(count_varies))
    return eligible and (bool(term.token.name) or _jaccard_similarity(extract_paths(group[0]), extract_paths(term)) >= SIMILARITY_THRESHOLD)


def _limit_term_size(term: Term) -> Term:
    if len(term.body) > MAX_BODY_TERMS:
        _prune_children(term, {id(child) for child in _most_common_terms(term.body, MAX_BODY_TERMS)})
    return term


def _prune_children(term: Term, retained_ids: set[int]) -> None:
    """Drop children not in ``retained_ids``, keeping their character counts so the article can still be located."""
    for child in term.body:
        if id(child) not in retained_ids:
            term.forgotten += (content_chars := _count_content_chars(child))
            term.forgotten_prose += content_chars if child.token.tag in PROSE_TAGS and child.token.tag != "h1" else 0
    term.body = _repair_groups([child for child in term.body if id(child) in retained_ids])


def _count_content_chars(term: Term) -> int:
    """Count characters outside links and boilerplate. Constant text is counted only once."""
    if term.token == TEXT:
        return (term.chars - term.link_chars) // (1 if term.constant is None else term.count)
    return 0 if term.token.role in BOILERPLATE_ROLES else term.forgotten + sum(map(_count_content_chars, term.body))


def _most_common_terms(terms: list[Term], limit: int) -> list[Term]:
    if len(terms) <= limit:
        return terms
    top_indices = sorted(range(len(terms)), key=lambda idx: (-terms[idx].chars, -terms[idx].count))[:limit]
    return [terms[idx] for idx in sorted(top_indices)]


def _repair_groups(terms: list[Term]) -> list[Term]:
    """Repair groups after terms are added or removed: ``continues`` is only valid after a repeated term."""
    for idx, term in enumerate(terms):
        term.continues = term.continues and idx > 0 and terms[idx - 1].repeated
    return terms


def _mark_optional(terms: list[Term]) -> list[Term]:
    for term in terms:
        term.optional = True
    return terms


def _jaccard_similarity(first: set, second: set) -> float:
    return len(first & second) / len(first | second) if first or second else 1.0


def _count(item: Node | Term) -> int:
    return getattr(item, "count", 1)
