"""Lenient HTML parser that turns a page, even a malformed one, into a well-nested tree of block tags and text."""

import re
import string
from collections import Counter, defaultdict
from dataclasses import dataclass, field
from html import unescape
from typing import NamedTuple

from xxhash import xxh3_64_hexdigest

# Element roles: definite boilerplate, likely boilerplate, reader comments, or article/main content.
FURNITURE = "furniture"
HINTED = "hinted"
COMMENTS = "comments"
ARTICLE = "article"
MAIN = "main"
BOILERPLATE_ROLES = frozenset((FURNITURE, HINTED, COMMENTS))

PROSE_TAGS = frozenset(
    "#text p h1 h2 h3 h4 h5 h6 blockquote pre ul ol li dl dt dd figure figcaption".split()
)
BLOCK_TAGS = PROSE_TAGS | frozenset(
    """div section article main nav header footer aside form menu dialog fieldset address center details summary
    hgroup table caption tr td th""".split()
)
BREAK_TAGS = frozenset(("br", "hr"))
IGNORED_TAGS = "script style title textarea noscript template iframe svg select".split()
INLINE_CONTAINERS = frozenset("span a small ins button label".split())
TAG_ROLES = {
    **dict.fromkeys(
        "nav header footer aside menu dialog button label".split(), FURNITURE
    ),
    **{"form": HINTED, "article": ARTICLE, "main": MAIN},
}
ARIA_ROLES = {
    **dict.fromkeys(
        "navigation banner contentinfo complementary search dialog alert menu".split(),
        FURNITURE,
    ),
    **{"article": ARTICLE, "main": MAIN},
}
# Class-name words that indicate a menu, notice, ad or reader comment.
BOILERPLATE_WORDS = frozenset(
    """ad ads advert adverts advertisement adsbygoogle sponsored promo nav navbar navigation breadcrumb breadcrumbs
    pagination header masthead topbar footer sidebar widget cookie cookies popup modal newsletter subscribe signup
    login""".split()
)
COMMENT_WORDS = frozenset(
    "comment comments commentlist commentform replies disqus".split()
)
# Words that indicate boilerplate only alone or with layout or other hint words: "share-bar", but not "share-price".
AMBIGUOUS_WORDS = frozenset(
    "advertising sponsor banner menu related recommended share sharing social consent notice copyright".split()
)
LAYOUT_WORDS = frozenset(
    """top bottom left right side main site page post entry article mobile primary secondary sub inner inline bar box
    block area section panel row slot unit wrap wrapper container content list item items link links button buttons btn
    icon icons tools media posts articles stories thread form text this user legal privacy gdpr""".split()
)
# Prefixes of modifier classes, which describe an element rather than identify it, e.g. "has-sidebar" or "tag-cookies".
MODIFIER_WORDS = frozenset(
    "has with without no category categories tag topic author".split()
)
# Start tag -> (open tags it implicitly closes, tags that limit the scope of that search).
IMPLIED_END_TAGS = {
    "li": ({"li"}, {"ul", "ol", "menu"}),
    **dict.fromkeys(("dt", "dd"), ({"dt", "dd"}, {"dl"})),
    **dict.fromkeys(("td", "th"), ({"td", "th"}, {"table"})),
    "tr": ({"tr"}, {"table"}),
}
MAX_DEPTH = 96

_MARKUP_PATTERN = re.compile(
    r"""<!--.*?(?:-->|\Z)|<[!?][^>]*+>?|<(/?)([a-zA-Z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?)*+)>?""",
    re.S,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S++)))?"""
)
_IGNORED_END_TAG_PATTERNS = {
    tag: re.compile(rf"</{tag}\b[^>]*+>?|\Z", re.I) for tag in IGNORED_TAGS
}
_NAME_WORD_PATTERN = re.compile(r"[A-Z]+(?![a-z])|[A-Z]?[a-z0-9]+")
_HINT_WORDS = BOILERPLATE_WORDS | COMMENT_WORDS | AMBIGUOUS_WORDS
# Eight digits already exceed the Unicode range, and Python raises an error on integers with thousands of digits.
_LONG_CHAR_REF_PATTERN = re.compile(r"&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*+")


class Token(NamedTuple):
    """An element's alignment key: its tag, its role and a container's first class or id, with numbers stripped."""

    tag: str
    name: str = ""
    role: str = ""


TEXT, PAGE = Token("#text"), Token("#page")


@dataclass
class Node:
    """An element with its child nodes, or a single text block."""

    token: Token
    body: list["Node"] = field(default_factory=list)
    chars: int = 0
    link_chars: int = 0
    text: str = ""


def parse_page(html: str) -> Node:
    """Parse HTML into a block tree, flattening inline tags, decoding entities and collapsing whitespace."""
    builder, position = _PageBuilder(), 0
    while markup := _MARKUP_PATTERN.search(html, position):
        if markup.start() > position:
            builder.add_text(html[position : markup.start()])
        closing_slash, tag, attributes = markup.groups("")
        tag, position = tag.lower(), markup.end()
        if closing_slash:
            builder.end_tag(tag)
        elif tag not in _IGNORED_END_TAG_PATTERNS:
            builder.start_tag(tag, attributes)
        elif not attributes.endswith("/"):
            position = _IGNORED_END_TAG_PATTERNS[tag].search(html, position).end()
    builder.add_text(html[position:])
    return builder.finish()


def _build_token(tag: str, attributes: str) -> Token:
    if not attributes:
        return Token(tag, "", TAG_ROLES.get(tag, ""))
    attrs = {
        name.lower(): "".join(value)
        for name, *value in _ATTRIBUTE_PATTERN.findall(attributes)
    }
    class_words = list(map(_split_identifier, attrs.get("class", "").split()))
    id_words = _split_identifier(attrs.get("id", ""))
    role = ARIA_ROLES.get(attrs.get("role")) or TAG_ROLES.get(tag, "")
    if "hidden" in attrs or "display:none" in attrs.get("style", "").replace(" ", ""):
        role = FURNITURE
    elif role != FURNITURE and (
        hints := _get_boilerplate_hints(id_words, is_id=True).union(
            *map(_get_boilerplate_hints, class_words)
        )
    ):
        role = COMMENTS if hints & COMMENT_WORDS else HINTED
    # A section's id is a link anchor generated from its heading, so it carries no layout information.
    name = (
        ""
        if tag in PROSE_TAGS
        else "-".join(class_words[0] if class_words else id_words * (tag != "section"))
    )
    return Token(tag, name if len(name) <= 40 else xxh3_64_hexdigest(name), role)


def _get_boilerplate_hints(words: list[str], is_id: bool = False) -> frozenset[str]:
    """Return the words in a class or id that indicate boilerplate.

    An id may be generated from an arbitrary heading, so all of its hint words are treated as ambiguous.
    """
    hints = _HINT_WORDS.intersection(words)
    if not hints or LAYOUT_WORDS.issuperset(set(words) - hints):
        return hints
    return (
        frozenset() if is_id or words[0] in MODIFIER_WORDS else hints - AMBIGUOUS_WORDS
    )


def _split_identifier(name: str) -> list[str]:
    """Split a class or id into words: ``topAd-2`` gives top and ad, but a generated name like ``c3ad9`` is one word."""
    return list(
        filter(
            None,
            (
                word.lower().rstrip(string.digits)
                for word in _NAME_WORD_PATTERN.findall(name)
            ),
        )
    )


class _PageBuilder:
    """Incremental tree builder that tracks the stack of open elements and the current text block."""

    def __init__(self):
        self._open = [Node(PAGE)]
        self._tags: list[tuple[str, bool]] = (
            []
        )  # all open block tags, and whether each has its own node
        self._depths: dict[str, list[int]] = defaultdict(lambda: [-1])
        self._parts: list[str] = []
        self._link_chars, self._in_link = 0, False
        self._muted: Counter[str] = (
            Counter()
        )  # open inline tags at or inside a boilerplate tag; their text is dropped

    def add_text(self, text: str) -> None:
        if not self._muted:
            self._parts.append(
                text := unescape(_LONG_CHAR_REF_PATTERN.sub(r"&#\1", text))
            )
            self._link_chars += len(text.strip()) if self._in_link else 0

    def start_tag(self, tag: str, attributes: str) -> None:
        if tag in BLOCK_TAGS:
            self._end_block()
            self._close_nearest({"p"}, set())
            if tag in IMPLIED_END_TAGS:
                self._close_nearest(*IMPLIED_END_TAGS[tag])
            token = _build_token(tag, attributes)
            # As in browsers, overly deep elements are flattened into their parent. Semantic ones get a higher limit.
            if has_node := len(self._open) < MAX_DEPTH + 16 * (
                2 if token.role else tag in PROSE_TAGS
            ):
                self._open.append(Node(token))
            self._depths[tag].append(len(self._tags))
            self._tags.append((tag, has_node))
        elif tag in BREAK_TAGS:
            self._end_block()
        elif tag in INLINE_CONTAINERS:
            self._in_link |= tag == "a" and "href" in attributes.lower()
            role = _build_token(tag, attributes).role
            # In syntax-highlighted code, a class such as "comment" marks content rather than boilerplate.
            if (
                self._muted
                or role == FURNITURE
                or role in BOILERPLATE_ROLES
                and self._open[-1].token.tag != "pre"
            ):
                self._muted[tag] += 1

    def end_tag(self, tag: str) -> None:
        if tag in BLOCK_TAGS:
            self._end_block()
            self._close_nearest({tag}, set())
        elif tag in self._muted:
            self._muted -= Counter([tag])
        self._in_link &= tag not in ("a", "li", "ul", "nav", "div")

    def finish(self) -> Node:
        self._end_block()
        self._close(0)
        return self._open[0]

    def _end_block(self) -> None:
        if self._parts and (text := " ".join("".join(self._parts).split())):
            self._add(Node(TEXT, [], len(text), min(self._link_chars, len(text)), text))
        self._parts, self._link_chars = [], 0
        self._muted.clear()

    def _add(self, node: Node) -> None:
        parent = self._open[-1]
        parent.body.append(node)
        parent.chars += node.chars
        parent.link_chars += node.link_chars

    def _close_nearest(self, tags: set[str], scope_tags: set[str]) -> None:
        depth = max(self._depths[tag][-1] for tag in tags)
        if depth >= 0 and all(
            self._depths[scope_tag][-1] < depth for scope_tag in scope_tags
        ):
            self._close(depth)

    def _close(self, depth: int) -> None:
        while len(self._tags) > depth:
            tag, has_node = self._tags.pop()
            self._depths[tag].pop()
            if has_node:
                self._add(self._open.pop())
