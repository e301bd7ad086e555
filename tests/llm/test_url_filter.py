import random
import re
import string
from functools import cache

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import lit

from casegraph.llm.queries import SITE_RULES, url_verdicts
from casegraph.llm.url_filter import (
    ALLOW,
    BLOCK,
    BROADCAST_BYTES,
    RuleLookup,
    get_default_rules,
    drop_blocked,
    index_rules,
    classify_urls,
    create_rule_table,
    url_host,
    url_path,
)
from casegraph.llm.url_patterns import KINDS, compile_rule
from casegraph.sources.literals import literal_table
from tests.support.tables import physical_plan, collect_sorted

# All URLs in this module are synthetic.
EDGE_CASE_URLS = [
    None,
    "",
    "example.org/es/",
    "://",
    "http://example.org",
    "http://example.org?x=/es/",
    "HTTP://WWW.Example.ORG/es/1#top",
    "http://example.org/ES/",
    "http://notexample.org/es/",
    "http://example.org.evil.net/es/",
    "http://example.org:80/es/",
    "http://É.\u212aom.com/de/\nx",
    "http://a.net/?to=http://example.org/es/",
    "http://a.com/de/" + "x/" * 200_000,
    "http://twice.com/fr/",
    "http://twice.com/fr/",
]
ALPHANUMERIC = set(string.ascii_letters + string.digits)
LOOKUP_AND_JOIN_MODES = pytest.mark.parametrize(
    "broadcast_bytes", [BROADCAST_BYTES, -1], ids=["lookup", "join"]
)


def lower(text):
    return text.translate(str.maketrans(string.ascii_uppercase, string.ascii_lowercase))


def parts(url):
    host, path, suffix = re.fullmatch(
        r"(?s)([^/?#]*)([^?#]*)(.*)", (url or "").partition("://")[2]
    ).groups()
    return lower(host), path, suffix


def fits(kind, pattern, url):
    """Return whether a rule matches a URL, comparing character by character."""
    host, path, suffix = parts(url)
    if kind == "site":
        site, slash, path_prefix = pattern.partition("/")
        return f".{host}".endswith(f".{lower(site)}") and path.startswith(
            slash + path_prefix
        )
    text, body = host if kind == "host" else lower(host + path + suffix), lower(pattern)
    starts = range(len(text) + 1)
    if body.startswith("||"):
        starts, body = [
            0,
            *(pos + 1 for pos, char in enumerate(host) if char == "."),
        ], body[2:]
    elif body.startswith("|"):
        starts, body = [0], body[1:]

    @cache
    def matches_at(pattern_pos, text_pos):
        pattern_char = body[pattern_pos : pattern_pos + 1]
        next_char = text[text_pos : text_pos + 1]
        prev_char = text[:text_pos][-1:]
        if body[pattern_pos:] in ("", "|"):
            return not pattern_char or not next_char
        if pattern_char == "*":
            return any(
                matches_at(pattern_pos + 1, next_pos)
                for next_pos in range(text_pos, len(text) + 1)
            )
        if pattern_char in "<>":
            return (
                prev_char if pattern_char == "<" else next_char
            ) not in ALPHANUMERIC and matches_at(pattern_pos + 1, text_pos)
        char_matches = (
            next_char not in ALPHANUMERIC | set("_-.%")
            if pattern_char == "^"
            else next_char == pattern_char
        )
        return char_matches and matches_at(pattern_pos + 1, text_pos + len(next_char))

    return any(matches_at(0, start) for start in starts)


def find_winning_rule(rules, url):
    matching_rules = [rule for rule in rules if rule[1] and fits(*rule[:2], url)]
    return max(
        matching_rules,
        key=lambda rule: (
            rule[0] == "site",
            len(rule[1]),
            rule[2] == BLOCK,
            rule[1],
            rule[0],
        ),
        default=None,
    )


def pages(spark, urls, *conflicting_columns):
    df = literal_table(spark, enumerate(urls), "page_id long, url string").repartition(
        3
    )
    return df.select("*", *(lit("clash").alias(name) for name in conflicting_columns))


def generate_rules_and_urls(seed, num_rules, num_urls):
    rng = random.Random(seed)
    words = ["a", "b", "ab", "B", "org", "1"]

    def make_text(symbols, min_parts, max_parts):
        return "".join(
            rng.choice(rng.choice([words, symbols]))
            for _ in range(rng.randint(min_parts, max_parts))
        )

    def make_pattern(kind):
        anchored = (
            rng.choice(["", "", "|", "||"])
            + make_text(".-/?*^<>", 3, 6)
            + rng.choice(["", "", "|"])
        )
        return make_text("./", 2, 5) if kind == "site" else anchored

    kinds = rng.choices(KINDS, k=num_rules)
    rules = [(kind, make_pattern(kind), rng.choice([ALLOW, BLOCK])) for kind in kinds]
    return rules, ["x://" + make_text("..-//?#_é", 0, 10) for _ in range(num_urls)]


def test_compiled_regex_matches_reference_and_requires_rule_tokens():
    (rules, urls), match_count = generate_rules_and_urls(1, 600, 400), 0
    for kind, pattern, _ in rules:
        regex, tokens = compile_rule(kind, pattern)
        for url in urls:
            address = "".join(parts(url))
            assert bool(match := re.match(regex, address)) == fits(
                kind, pattern, url
            ), (kind, pattern, url)
            assert not match or set(tokens) <= set(
                re.findall("[a-z0-9]+", lower(address))
            )
            match_count += bool(match)
    assert match_count > 1000


@LOOKUP_AND_JOIN_MODES
def test_indexed_classification_matches_brute_force(cluster_like, broadcast_bytes):
    rules, urls = generate_rules_and_urls(2, 150, 500)
    pages_df = pages(cluster_like, urls)
    classified_df = classify_urls(
        pages_df,
        index_rules(create_rule_table(cluster_like, rules), pages_df),
        BLOCK,
        broadcast_bytes,
    )
    expected = [find_winning_rule(rules, url) for url in urls]
    assert len(set(expected)) > 20
    assert [
        (row.rule and tuple(row.rule), row.verdict)
        for row in classified_df.orderBy("page_id").collect()
    ] == [(rule, rule[2] if rule else BLOCK) for rule in expected]


def test_indexes_rules_by_rarest_token_to_limit_candidates(spark):
    rules = [("site", f"site{i}.example.com/news/", BLOCK) for i in range(2000)]
    pages_df = pages(
        spark, [f"https://site{i % 50}.example.com/news/{i}" for i in range(500)]
    )
    index_df = index_rules(
        create_rule_table(
            spark, [*rules, ("url", "banner", BLOCK), ("url", "/news/7^", ALLOW)]
        ),
        pages_df,
    )
    entries = {row.pattern: (row.token, row.urls) for row in index_df.collect()}
    assert entries["site7.example.com/news/"] == ("site7", 10) and entries[
        "site70.example.com/news/"
    ] == ("site70", 0)
    assert entries["/news/7^"] == ("7", 1) and entries["banner"] == ("", 500)
    assert (
        len(RuleLookup(index_df.toArrow()).candidates("site7.example.com/news/7")) == 3
    )


@LOOKUP_AND_JOIN_MODES
def test_handles_edge_case_urls_and_column_name_conflicts(spark, broadcast_bytes):
    rules = [("site", *rule) for rule in SITE_RULES.items()]
    pages_df = pages(
        spark,
        EDGE_CASE_URLS,
        "RULE",
        "verdict",
        "address",
        "winner",
        "token",
        "pattern",
    )
    index_df = index_rules(
        create_rule_table(
            spark, [*rules, *rules, ("url", None, BLOCK), ("url", "", BLOCK)]
        ),
        pages_df,
    )
    classified_df = classify_urls(
        pages_df, index_df, broadcast_bytes=broadcast_bytes
    ).orderBy("page_id")
    assert [
        tuple(row)
        for row in classified_df.select(
            url_host(), url_path(), "rule.pattern", "winner"
        ).collect()
    ] == [
        (*parts(url)[:2], (find_winning_rule(rules, url) or (None, None))[1], "clash")
        for url in EDGE_CASE_URLS
    ]
    allowed_df = drop_blocked(pages_df, index_df, broadcast_bytes=broadcast_bytes)
    assert allowed_df.columns == pages_df.columns
    assert collect_sorted(allowed_df, "page_id") == [
        (page_id,)
        for page_id in range(len(EDGE_CASE_URLS))
        if page_id not in (6, 11, 13)
    ]


@LOOKUP_AND_JOIN_MODES
def test_handles_empty_rules_or_pages(spark, broadcast_bytes):
    pages_df = pages(spark, ["http://a.org/"])
    empty_df = pages(spark, [])
    unmatched_df = classify_urls(
        pages_df,
        index_rules(create_rule_table(spark, []), pages_df),
        broadcast_bytes=broadcast_bytes,
    )
    assert collect_sorted(unmatched_df, "rule", "verdict") == [(None, ALLOW)]
    index_df = index_rules(create_rule_table(spark, get_default_rules()), empty_df)
    assert (
        classify_urls(empty_df, index_df, broadcast_bytes=broadcast_bytes).collect()
        == []
    )


def test_rejects_unknown_kind_or_verdict(spark):
    with pytest.raises(Exception, match="unknown kind or verdict"):
        index_rules(
            create_rule_table(spark, [("site", "org/", "permit")]), pages(spark, [])
        )


def test_many_wildcards_do_not_backtrack():
    assert not re.match(
        compile_rule("url", "a*a*a*a*a*a*a*b").expression, "a" * 200_000
    )


def test_default_rules_block_whole_word_host_matches_and_non_content_pages():
    verdicts = {
        "https://best-casino.test/": BLOCK,
        "https://shop.test/Checkout?step=2": BLOCK,
        "https://files.test/setup.exe": BLOCK,
        "https://adult-education.test/": ALLOW,
        "https://roads.test/": None,
        "https://news.test/casino-closes": None,
        "https://museum.test/cartography": None,
    }
    assert {
        url: (find_winning_rule(get_default_rules(), url) or [None])[-1]
        for url in verdicts
    } == verdicts


def test_classifies_sample_urls_without_shuffle(spark, sample_tables):
    rules = [*(("site", *rule) for rule in SITE_RULES.items()), *get_default_rules()]
    expected = []
    for page in pq.read_table(f"{sample_tables}/pages.parquet").to_pylist():
        kind, pattern, verdict = find_winning_rule(rules, page["url"]) or (
            None,
            None,
            ALLOW,
        )
        site_pattern, other_pattern = (
            (pattern, None) if kind == "site" else (None, pattern)
        )
        expected.append(
            (
                page["page_id"],
                *parts(page["url"])[:2],
                site_pattern,
                verdict,
                other_pattern,
            )
        )
    result_df = url_verdicts(spark, sample_tables)
    assert collect_sorted(result_df) == sorted(expected) and {
        row[3] for row in expected
    } == {None, *SITE_RULES}
    assert "Exchange" not in physical_plan(result_df) and "html" not in physical_plan(
        result_df
    )
