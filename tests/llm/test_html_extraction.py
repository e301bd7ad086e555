"""All sites and pages in this module are synthetic test data."""

import html
import random
import re
import time
from functools import reduce
from itertools import product

import pyarrow.parquet as pq
import pytest

from casegraph.llm import wrappers as wrapper_module
from casegraph.llm.article_slots import extract_article_blocks, mark_article
from casegraph.llm.html_extraction import extract_main_text, infer_wrappers
from casegraph.llm.html_tokens import parse_page
from casegraph.llm.queries import page_main_texts
from casegraph.llm.wrappers import Term, expression_of, generalise, prune
from casegraph.sources.literals import literal_table
from tests.llm.corpus import make_random_words, make_random_text
from tests.support.tables import collect_sorted


def induce_wrapper(*pages):
    return reduce(generalise, (expression_of(parse_page(page)) for page in pages))


@pytest.mark.parametrize(
    ("pages", "expression"),
    [
        (
            ["<h1>Site</h1><p>a</p>", "<h1>Site</h1><p>b</p>"],
            "<h1>#constant</h1><p>#slot</p>",
        ),
        (["<h1>a</h1><p>c</p>", "<p>c</p>"], "(<h1>#constant</h1>)?<p>#constant</p>"),
        (["<ul><li>a</ul>", "<ul><li>b<li>c<li>d</ul>"], "<ul>(<li>#slot</li>)+</ul>"),
        (
            ["<div>a</div><div>x</div>", "<div>b</div><div>x</div>"],
            "<div>#slot</div><div>#constant</div>",
        ),
        (
            ["<div>a</div>", "<div>b</div><div>c</div><div>d</div>"],
            "(<div>#slot</div>)+",
        ),
        (["<dl><dt>a<dd>b<dt>c<dd>d</dl>"], "<dl>(<dt>#slot</dt><dd>#slot</dd>)+</dl>"),
        (["<p>a</p><h2>b</h2><p>c</p>"], "(<p>#slot</p>(<h2>#constant</h2>)?)+"),
    ],
)
def test_mismatches_generalise_to_slots_optionals_and_repeats(pages, expression):
    wrapper = induce_wrapper(*pages)
    assert (
        str(wrapper)
        == str(induce_wrapper(*reversed(pages)))
        == f"<#page>{expression}</#page>"
    )
    assert Term.from_json(wrapper.to_json()) == wrapper


LAYOUTS = {
    "semantic tags": """<header><h1>Site</h1></header><nav>{menu}</nav><main><article><h1>{title}</h1>{body}
        <form><label>Mail</label></form></article><section>{articles}</section></main><aside>{noise}</aside>
        <footer>{noise}</footer>""",
    "telling classes": """<div class="page has-sidebar"><div id="topMenu">{menu}</div>{maybe_cookies}<div class="post">
        <h1>{title}</h1><div class="text">{body}<div class="ad-slot">{noise}</div></div></div>
        <div id="comments">{comments}</div><div class="sidebar"><p>{noise}</p></div></div>""",
    "meaningless classes": """<div class="q1">{menu}</div><div class="zz">{notice}</div><div class="k">
        <h1>{title}</h1>{body}<div class="w">{menu}</div><div class="v">Thanks for reading.</div></div>
        <div class="r">{comments}</div><div class="f"><p>{noise}</p></div>""",
    "bare divs": """{maybe_notice}<div>{menu}</div><div><h1>{title}</h1>{body}</div><div>{comments}</div>
        <div><p>{notice}</p></div>""",
    "a table": """<table><tr><td>{menu}<td><h1>{title}</h1>{body}<td>{noise}<tr><td colspan=3>{notice}</table>""",
    "a header in the article": """<header><h1>Site</h1></header><article class="c3ad9"><header><h1>{title}</h1>
        <p>{noise}</p></header><div>{body}</div><footer>{noise}</footer></article>""",
    "long plain comments": """<div class="a"><h1>{title}</h1>{body}</div><div class="b">{chatter}</div>""",
    "no container": """<div>{menu}</div><h1>{title}</h1>{body}{comments}<div>{noise}</div>""",
}


def generate_site_page(layout, seed):
    """Return the HTML of a generated page and its expected article text."""
    rng = random.Random(seed)

    def make_text(min_words, max_words):
        return make_random_text(rng.randint(min_words, max_words), rng.random())

    title = make_text(3, 8)
    paragraphs = [make_text(15, 90) for _ in range(rng.randint(1, 9))]
    comments = [
        f"<div>{make_text(1, 2)}</div><p>{make_text(5, 70)}</p>"
        for _ in range(rng.randrange(14))
    ]
    parts = {
        "title": title,
        "body": "".join(
            f"<p>{paragraph.replace(' ', ' <b>', 1)}</b></p>"
            for paragraph in paragraphs
        ),
        "menu": "<ul>"
        + "".join(
            f'<li><a href="/x">{make_text(1, 2)}</a>' for _ in range(rng.randint(3, 7))
        )
        + "</ul>",
        "comments": "".join(f"<div>{comment}</div>" for comment in comments),
        "articles": "".join(f"<article>{comment}</article>" for comment in comments),
        "chatter": "".join(f"<p>{make_text(20, 80)}</p>" for _ in range(9)),
        "noise": make_text(5, 25),
        "notice": make_random_text(400),
        "maybe_notice": rng.choice(["", "<div>We are closed today.</div>"]),
        "maybe_cookies": rng.choice(
            ["", f'<div class="cookie-bar">{make_text(9, 20)}</div>']
        ),
    }
    return f"<html><body>{LAYOUTS[layout].format(**parts)}</body></html>", "\n".join(
        [title, *paragraphs]
    )


@pytest.mark.parametrize("layout", LAYOUTS)
@pytest.mark.parametrize("first_seed", [0, 100, 200])
def test_wrapper_extracts_articles_from_same_site(layout, first_seed):
    pages = [
        generate_site_page(layout, seed) for seed in range(first_seed, first_seed + 40)
    ]
    wrapper = mark_article(induce_wrapper(*(page for page, _ in pages[:30])))
    assert [
        "\n".join(extract_article_blocks(parse_page(page), wrapper))
        for page, _ in pages
    ] == [text for _, text in pages]


@pytest.mark.parametrize(
    ("page", "blocks"),
    [
        ("plain &amp;amp; &#233;&nbsp; 1 < 2", ["plain &amp; é 1 < 2"]),
        (
            '<script>a="</p>"</script><style>p{}</style><!-- <p>x --><P title="a>b">un<i>cut</i>\n  word',
            ["uncut word"],
        ),
        (
            "<article><p><b>one<br><p>two<ul><li>three</ul></article><p>after",
            ["one", "two", "three"],
        ),
        (
            '<p>read <span class="ad">buy <span>it</span> now</span>on<button>Like</button>',
            ["read on"],
        ),
        ("<article></article><footer>only this</footer>", []),
        (
            '<p hidden>no</p><p style="display: none">no</p></div></p><p>yes<a href="',
            ["yes"],
        ),
        ("<div>" * 5000 + "<p>deep</p><nav>menu</nav>", ["deep"]),
        (
            '<div class="ad">' + "<div>" * 500 + "</div>" * 500 + "buy</div><p>after",
            ["after"],
        ),
        (f"<p>&#{'9' * 5000}; &#{'0' * 5000}65; &#x{'f' * 5000};", ["\ufffd A \ufffd"]),
    ],
)
def test_extracts_edge_case_markup_without_wrapper(page, blocks):
    assert extract_article_blocks(parse_page(page), None) == blocks


@pytest.mark.parametrize(
    "unit",
    ["<", "<a ", '<a b="', "<!--", "<div>x", "</p>", "<div>x</div>", "<a id=ad></b>"],
)
def test_adversarial_pages_take_linear_time(unit):
    start_time = time.process_time()
    extract_article_blocks(parse_page(unit * 30_000), None)
    assert time.process_time() - start_time < 5


def test_wrapper_from_duplicate_pages_extracts_article_and_falls_back_on_other_layout():
    (page, text), (other_page, other_text) = generate_site_page(
        "telling classes", 1
    ), generate_site_page("semantic tags", 2)
    wrapper = mark_article(induce_wrapper(*[page] * 9))
    assert [
        "\n".join(extract_article_blocks(parse_page(page_html), wrapper))
        for page_html in (page, other_page)
    ] == [text, other_text]


@pytest.mark.parametrize("copies", [4, 5, 300])
@pytest.mark.parametrize(
    "layout",
    [
        "<nav>menu</nav><article>{article}</article>",
        '<div>{noise}</div><article>{article}<div class="ad">{noise}</div></article>',
        "<main><nav>{noise}</nav>{article}<div>{noise}</div></main>",
    ],
)
def test_preserves_article_text_repeated_across_pages(layout, copies):
    def make_page(seed, extra_html="", noise_seed=0):
        article = f'<h1>{make_random_text(4, seed)}</h1><p>{make_random_text(40, seed)}</p>{extra_html}<p class="z">Thanks for reading.</p>'
        return layout.format(article=article, noise=make_random_text(5, noise_seed))

    duplicate_pages = [
        make_page(99, "<blockquote>Said only here.</blockquote>", noise_seed)
        for noise_seed in range(copies)
    ]
    pages = [*map(make_page, range(8)), *duplicate_pages]
    wrapper = mark_article(
        reduce(
            generalise,
            (Term.from_json(induce_wrapper(*pages[i::3]).to_json()) for i in range(3)),
        )
    )
    expected = [
        [make_random_text(4, seed), make_random_text(40, seed), "Thanks for reading."]
        for seed in range(8)
    ]
    expected += [
        [
            make_random_text(4, 99),
            make_random_text(40, 99),
            "Said only here.",
            "Thanks for reading.",
        ]
    ] * copies
    assert [
        extract_article_blocks(parse_page(page_html), wrapper) for page_html in pages
    ] == expected


# Placeholders: {t} is an article title, {p} an article paragraph, {x} non-article text, and [..] text shared by all pages.
ARTICLE_TEMPLATE = (
    "<nav>{x}</nav><article><h1>{t}</h1><p>{p}</p>%s</article><footer>{x}</footer>"
)
COMMON_LAYOUTS = {
    "a wrapper that has a sidebar": '<div class="layout has-sidebar"><h2>{t}</h2><p>{p}</p><p>{p}</p></div>',
    "a wrapper named after its sidebar": '<div class="content-sidebar"><h2>{t}</h2><p>{p}</p><aside>{x}</aside></div>',
    "a form around everything": "<form><nav>{x}</nav><div><h2>{t}</h2><p>{p}</p><p>{p}</p></div></form>",
    "a form around the paragraphs": "<article><h1>{t}</h1><form><p>{p}</p><p>{p}</p></form></article>",
    "a category": '<h1>{t}</h1><article class="post category-social"><p>{p}</p><p>{p}</p></article>',
    "a teaser": "<h1>{t}</h1><div><p>{p}</p><p>{p}</p></div><article><p>{x}</p></article>",
    "a heading's id": ARTICLE_TEMPLATE
    % '<h2 id="related-work">[Related work]</h2><p>{p}</p>',
    "a section's id": ARTICLE_TEMPLATE
    % '<section id="social-impact"><h2>[Social impact]</h2><p>{p}</p></section>',
    "an inline class": ARTICLE_TEMPLATE
    % '<p>[It rose to <span class="share-price">12</span> today.]</p>',
    "steps": ARTICLE_TEMPLATE
    % ('<div class="step"><div>{t}</div><p>{p}</p></div>' * 9),
    "links between paragraphs": ARTICLE_TEMPLATE
    % '<ul><li><a href="/">{t}</a><li><a href="/">{t}</a></ul><p>{p}</p>',
    "links after them": ARTICLE_TEMPLATE
    % '<ul><li><a href="/">{x}</a><li><a href="/">{x}</a></ul>',
    "a title with its own id": '<article><header><h1 id="{id}">{t}</h1><p>{x}</p></header><p>{p}</p></article>',
    "a list of comments": ARTICLE_TEMPLATE
    % '<ol class="commentlist"><li><p>{x}</p><li><p>{x}</p></ol>',
    "nested comments": ARTICLE_TEMPLATE
    % f"<section>{'<article><div>{x}</div><p>{x}</p></article>' * 9}</section>",
    "shared prose": ARTICLE_TEMPLATE
    % "<h4>[Ingredients]</h4><blockquote>[Well begun.]</blockquote><p>{p}</p>",
    "furniture amid prose": ARTICLE_TEMPLATE
    % '<div class="share-bar">{x}</div><p class="ad-spring">{x}</p><p>{p}</p>',
    "a fixed appendage": ARTICLE_TEMPLATE % '<div class="k">Follow us for more.</div>',
    "many named sections": "<main><h1>{t}</h1>%s</main>"
    % ('<section id="{id}"><h2>{t}</h2><p>{p}</p></section>' * 3),
    "long class names": f'<div id="{"x" * 50}a">{{x}}</div><div class="{"x" * 50}b"><h1>{{t}}</h1><p>{{p}}</p></div>',
}


def generate_common_page(layout, seed):
    rng, blocks = random.Random(seed), []

    def fill_placeholder(match):
        text = match[2] or make_random_text(
            {"t": 4, "p": 40, "x": 9, "id": 1}[match[1]], rng.random()
        )
        blocks.extend([re.sub("<.*?>", "", text)] * (match[1] not in ("x", "id")))
        return text

    return (
        re.sub(r"\{(\w+)\}|\[(.*?)\]", fill_placeholder, COMMON_LAYOUTS[layout]),
        blocks,
    )


@pytest.mark.parametrize("layout", COMMON_LAYOUTS)
@pytest.mark.parametrize(
    ("size", "bounded"), [(4, True), (5, True), (500, True), (40, True), (40, False)]
)
def test_extracts_full_article_regardless_of_page_count_or_term_limit(
    layout, size, bounded, monkeypatch
):
    if not bounded:
        monkeypatch.setattr(wrapper_module, "MAX_BODY_TERMS", 10**9)
    pages, articles = zip(*(generate_common_page(layout, seed) for seed in range(size)))
    prune(wrapper := induce_wrapper(*pages), 60 if bounded else 10**9)
    mark_article(wrapper)
    assert (
        tuple(extract_article_blocks(parse_page(page), wrapper) for page in pages)
        == articles
    )


def test_extracts_blocks_pruned_from_wrapper():
    words = make_random_words(300)
    page = (
        "<nav>menu</nav><article>"
        + "".join(f'<div id="{word}">{word}</div>' for word in words)
        + "</article>"
    )
    wrapper = induce_wrapper(page)
    assert (
        prune(wrapper, 20) == 20
        and extract_article_blocks(parse_page(page), mark_article(wrapper)) == words
    )


@pytest.mark.parametrize("max_terms", [2000, 30])
@pytest.mark.parametrize(
    "part",
    [
        '<h2 id="{name}">{0}</h2><p>{1}</p>',
        '<h2 id="{name}">{0}</h2><p id="{name}">{1}</p>',
        '<h2>{0}</h2><ul id="{name}"><li><a href="/x">more</a></ul><div class="{name} ad">buy</div><p>{1}</p>',
    ],
)
def test_extracts_all_blocks_with_high_cardinality_ids_and_no_article_element(
    part, max_terms
):
    element_ids = (
        "part-" + "".join(letters) for letters in product("bcdfghjklm", repeat=3)
    )
    pages, articles = [], []
    for seed in range(200):
        title, sections = make_random_text(4, seed), [
            (make_random_text(3, seed + i / 8), make_random_text(30, seed + i / 16))
            for i in (1, 3, 5)
        ]
        body = "".join(
            part.format(*texts, name=next(element_ids)) for texts in sections
        )
        aside = f'<div class="k">{make_random_text(25, seed + 0.9)}</div>'
        pages.append(
            f"<main><nav>menu</nav><h1>{title}</h1>{body}{aside}<footer>end</footer></main>"
        )
        links = ["more"] * ("more" in part)
        articles.append(
            [
                title,
                *sections[0],
                *(
                    text
                    for heading, paragraph in sections[1:]
                    for text in (heading, *links, paragraph)
                ),
            ]
        )
    prune(wrapper := induce_wrapper(*pages), max_terms)
    mark_article(wrapper)
    assert sum(
        extract_article_blocks(parse_page(page), wrapper) == expected
        for page, expected in zip(pages, articles)
    ) == len(pages)


def test_sample_main_text_matches_article_element(spark, sample_tables):
    def extract_article_text(page):
        blocks = re.split(
            "</?(?:p|h1|br)>",
            re.search("(?s)<article>(.*)</article>", page)[1].replace("<b>", ""),
        )
        return "\n".join(
            filter(None, (" ".join(html.unescape(block).split()) for block in blocks))
        )

    pages = pq.read_table(f"{sample_tables}/pages.parquet").to_pylist()
    expected = [
        (
            page["page_id"],
            page["url"],
            text := extract_article_text(page["html"]),
            len(text),
        )
        for page in pages
    ]
    assert collect_sorted(page_main_texts(spark, sample_tables)) == sorted(expected)


def create_pages_df(spark, rows):
    pages_df = literal_table(
        spark, rows, "page_id long, url string, html string"
    ).repartition(5)
    return pages_df.selectExpr("*", "1 AS host", "2 AS text", "3 AS wrapper")


def test_merges_host_wrappers_across_partitions_and_falls_back_on_edge_case_rows(
    cluster_like,
):
    site_rows = [
        (
            seed,
            f"https://me@Site.example:8/{seed}",
            *generate_site_page("bare divs", seed),
        )
        for seed in range(10, 70)
    ]
    edge_case_rows = [
        (None, None, "<p>no id or address", "no id or address"),
        (1, "http://site.example/empty", None, ""),
        (2, "not an address", "", ""),
        *[
            (
                3,
                "http://other.example",
                f"<p>{make_random_text(30_000)}",
                make_random_text(30_000),
            )
        ]
        * 2,
    ]
    pages_df = create_pages_df(
        cluster_like, [row[:3] for row in edge_case_rows + site_rows]
    )
    wrappers_df = infer_wrappers(pages_df)
    assert collect_sorted(wrappers_df, "host", "n_pages") == [
        ("other.example", 2),
        ("site.example", 61),
    ]
    assert collect_sorted(extract_main_text(pages_df, wrappers_df)) == [
        (page_id, url, text) for page_id, url, _, text in edge_case_rows + site_rows
    ]


def test_empty_input_yields_no_texts(spark):
    assert (
        extract_main_text(
            create_pages_df(spark, []), infer_wrappers(create_pages_df(spark, []))
        ).count()
        == 0
    )
