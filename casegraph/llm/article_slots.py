"""Select the slots of a site's wrapper that contain article content, and extract that content from pages.

Selection uses totals aggregated over all of the site's pages: the article is the region with most of the text that
is neither link text nor identical on every page. The wrapper only determines the article's boundaries. Within them,
repeated text is kept, and a block is extracted the same way whether or not it matches a wrapper term.
"""

from collections.abc import Callable, Iterator, Sequence

from casegraph.llm.html_tokens import (
    ARTICLE,
    BOILERPLATE_ROLES,
    FURNITURE,
    HINTED,
    MAIN,
    PROSE_TAGS,
    TEXT,
    Node,
    Token,
)
from casegraph.llm.wrappers import Term, expression_of, is_menu, match_body

TITLE_WEIGHT = 3
_TABLE_TAGS = frozenset(("table", "tr", "td", "th"))
_HEADING_TAGS = frozenset(("h1", "h2", "h3", "h4", "h5", "h6"))

Item = Node | Term


def mark_article(wrapper: Term) -> Term:
    """Set ``anchor`` on the article element, ``keep`` on its title and parts, and ``skip`` on trailing boilerplate."""
    classifier = _LayoutClassifier(wrapper)
    anchor, parts = classifier.article_in(wrapper)
    anchor.anchor = True
    _mark_trailing_boilerplate(anchor)

    # The title may also be in the article's own header or outside the article. The site name is not a title.
    headers = [
        term
        for term in anchor.body
        if anchor is not wrapper and "header" in "".join(term.token)
    ]
    candidates = (
        term for root in (anchor, *headers, wrapper) for term in classifier.walk(root)
    )
    titles = (
        term
        for term in candidates
        if term.token.tag == "h1" and term.chars and not is_menu(term)
    )
    article_titles = [
        title
        for title in titles
        if anchor.constant is not None or not _is_template(title, anchor)
    ]
    for term in parts + article_titles[:1]:
        term.keep = True
    return wrapper


def extract_article_blocks(page: Node, wrapper: Term | None) -> list[str]:
    """Return the article's text blocks. If the anchor is not found, fall back to a wrapper built from the page."""
    blocks: list[str] = []
    if wrapper is None or not _search_for_anchor(page, wrapper, blocks):
        _search_for_anchor(page, mark_article(expression_of(page)), blocks := [])
    return blocks


def _search_for_anchor(node: Node, term: Term, blocks: list[str]) -> bool:
    """Append the article text under a node matched by ``term``, and return whether the anchor was found."""
    if term.anchor or term.keep:
        _collect_blocks(
            node, term, blocks, spanned=term.anchor and term.token.role != ARTICLE
        )
        return term.anchor
    child_matches = zip(node.body, match_body(node.body, term.body))
    return any(
        [
            _search_for_anchor(child, match, blocks)
            for child, match in child_matches
            if match
        ]
    )


def _collect_blocks(
    node: Node,
    term: Term | None,
    blocks: list[str],
    spanned: bool = False,
    amid_prose: bool = False,
) -> None:
    """Append an article node's text blocks. If ``spanned``, read only from its first prose or part child to its last.

    Boilerplate is always skipped. Link lists are skipped unless they appear between two paragraphs.
    """
    if node.token == TEXT:
        return blocks.append(node.text)
    matches = match_body(node.body, term.body) if term else [None] * len(node.body)
    span = range(len(node.body))
    if spanned:
        part_flags = (
            bool(match and match.keep) or _is_section(child)
            for child, match in zip(node.body, matches)
        )
        span = _get_flagged_range(
            [
                is_part or _is_prose(child)
                for child, is_part in zip(node.body, part_flags)
            ]
        )
    paragraph_range = _get_flagged_range(list(map(_has_paragraph, node.body)))
    for index, (child, match) in enumerate(zip(node.body, matches)):
        tag = child.token.tag
        in_prose = amid_prose or index in paragraph_range
        is_list = tag in ("ul", "ol") or tag not in PROSE_TAGS | _TABLE_TAGS
        # Ignore a boilerplate hint if it would remove all of the article's paragraphs.
        is_body = (
            child.token.role == HINTED
            and not (amid_prose or paragraph_range)
            and _is_dominant_child(child, node, term)
        )
        is_boilerplate = (
            child.token.role in BOILERPLATE_ROLES
            and not is_body
            or is_list
            and not in_prose
            and is_menu(child)
        )
        if (
            index in span
            and not is_boilerplate
            and not (match and match.skip and not in_prose)
        ):
            _collect_blocks(child, match, blocks, amid_prose=in_prose)
        elif match:
            _search_for_anchor(child, match, blocks)


class _LayoutClassifier:
    """Classifies a wrapper's terms as article content or boilerplate."""

    def __init__(self, wrapper: Term):
        self._unlinked_chars = _count_variable_chars(wrapper)

    def article_in(self, term: Term) -> tuple[Term, list[Term]]:
        """Descend by text weight to the article element, and return it with its content containers."""
        if term.token.role == ARTICLE:
            return term, []
        content = self._content(term)
        containers = [child for child in content if child.token.tag not in PROSE_TAGS]
        weights = {id(child): self._weight(child, term) for child in content}
        prose = (
            child for child in content if _is_prose(child) and child.token.tag != "h1"
        )
        prose_weight = term.forgotten_prose + sum(weights[id(child)] for child in prose)
        min_weight = (
            max([prose_weight, *(weights[id(child)] for child in containers)]) / 2
        )
        marked = [
            child
            for child in containers
            if self._is_marked(child, weights[id(child)] >= min_weight)
        ]
        best = max(
            marked or containers, key=lambda child: weights[id(child)], default=None
        )
        if marked:
            return self.article_in(best)
        if not best or weights[id(best)] <= 2 * prose_weight or _is_section(best):
            return term, []
        parts = [
            child
            for child in containers
            if child.token == best.token and weights[id(child)] >= min_weight
        ]
        return (
            self.article_in(best)
            if len(parts) == 1 and not best.repeated
            else (term, parts)
        )

    def walk(self, term: Term) -> Iterator[Term]:
        """Yield a term and its descendants, skipping boilerplate subtrees."""
        yield term
        for child in self._content(term):
            yield from self.walk(child)

    def _content(self, term: Term) -> list[Term]:
        return [
            child
            for child in term.body
            if child.token.role not in BOILERPLATE_ROLES or self._overrules_hint(child)
        ]

    def _overrules_hint(self, term: Term) -> bool:
        """Return whether an element is content despite its name: it has a title and most of the variable text."""
        role = term.token.role
        if role == FURNITURE or 2 * _count_variable_chars(term) <= self._unlinked_chars:
            return False
        markers = ("h1", MAIN, "h2", ARTICLE) if role == HINTED else ("h1", MAIN)
        return _contains_token(
            term, lambda token: token.tag in markers or token.role in markers
        )

    def _is_marked(self, term: Term, meets_min_weight: bool) -> bool:
        """Return whether a term or descendant is tagged as the main content or sole article, ignoring teasers."""
        if term.repeated:
            return False
        if term.token.role == ARTICLE:
            return meets_min_weight or _contains_token(
                term, lambda token: token.tag == "h1"
            )
        return term.token.role == MAIN or any(
            self._is_marked(child, meets_min_weight) for child in self._content(term)
        )

    def _weight(self, term: Term, parent: Term) -> float:
        """Score non-link characters. Constants count once, record lists as one record, and titled text is boosted."""
        if term.token == TEXT:
            return _count_variable_chars(term)
        total = term.forgotten + sum(
            self._weight(child, term) for child in self._content(term)
        )
        if any(child.token.tag == "h1" and not is_menu(child) for child in term.body):
            return total * TITLE_WEIGHT
        return total * min(1, parent.count / term.count) if _is_record(term) else total


def _mark_trailing_boilerplate(term: Term) -> None:
    """Set ``skip`` on containers after the last paragraph that are identical on all pages or hold reader comments."""
    paragraph_indices = [
        index for index, child in enumerate(term.body) if child.token.tag == "p"
    ]
    for index, child in enumerate(term.body):
        if (
            paragraph_indices
            and index > paragraph_indices[-1]
            and child.token.tag not in PROSE_TAGS | _TABLE_TAGS
        ):
            is_static = term.body[
                paragraph_indices[-1]
            ].constant is None and _is_template(child, term)
            child.skip = is_static or any(map(_is_comment, _iter_subtree(child)))
        _mark_trailing_boilerplate(child)


def _is_template(term: Term, container: Term) -> bool:
    """Return whether ``container`` matched more than once, with the term present and identical each time."""
    return term.constant is not None and term.count >= container.count > 1


def _is_record(term: Term) -> bool:
    """Return whether a term is a repeated multi-field record, like a comment or teaser, not a section or table row."""
    if not term.repeated or term.token.tag not in ("div", "li", "article"):
        return False
    tags = [descendant.token.tag for descendant in _iter_subtree(term)]
    return tags.count(TEXT.tag) > 1 and "h1" not in tags and "h2" not in tags


def _is_comment(term: Term) -> bool:
    """Return whether a term is a reader comment: a record that is a nested article or has no class and no heading."""
    return _is_record(term) and (
        term.token.tag == "article" or not term.token.name and not _has_heading(term)
    )


def _count_variable_chars(term: Term) -> float:
    """Count non-link characters, counting constant text only once."""
    if term.constant is not None or term.token == TEXT:
        return (term.chars - term.link_chars) / (
            1 if term.constant is None else term.count
        )
    return term.forgotten + sum(map(_count_variable_chars, term.body))


def _is_dominant_child(child: Node, node: Node, term: Term | None) -> bool:
    has_most_text = 2 * (child.chars - child.link_chars) > node.chars - node.link_chars
    return (
        bool(term and term.anchor)
        and has_most_text
        and any(map(_has_paragraph, child.body))
    )


def _is_prose(item: Item) -> bool:
    return (
        item.token.tag in PROSE_TAGS
        and item.token.role not in BOILERPLATE_ROLES
        and not is_menu(item)
    )


def _is_section(item: Item) -> bool:
    """Return whether an item is a section of a longer text, with a subheading and paragraphs, regardless of name."""
    if item.token.tag != "section" or item.token.role:
        return False
    tags = {child.token.tag for child in item.body if _is_prose(child)}
    return "p" in tags and "h1" not in tags and not tags.isdisjoint(_HEADING_TAGS)


def _has_paragraph(node: Node) -> bool:
    if (
        node.token.role in BOILERPLATE_ROLES
        or node.token.role == ARTICLE
        or is_menu(node)
    ):
        return False
    return (
        node.token.tag == "p"
        or node.token.tag == "section"
        and any(map(_has_paragraph, node.body))
    )


def _has_heading(term: Term) -> bool:
    return _contains_token(term, lambda token: token.tag in _HEADING_TAGS)


def _contains_token(item: Item, predicate: Callable[[Token], bool]) -> bool:
    return any(predicate(descendant.token) for descendant in _iter_subtree(item))


def _iter_subtree(item: Item) -> Iterator[Item]:
    stack = [item]
    while stack:
        yield (item := stack.pop())
        stack += item.body


def _get_flagged_range(flags: Sequence[bool]) -> range:
    """Return the index range from the first true flag to the last, inclusive."""
    indices = [index for index, flag in enumerate(flags) if flag]
    return range(indices[0], indices[-1] + 1) if indices else range(0)
