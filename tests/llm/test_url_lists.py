import gzip

from casegraph.llm.url_filter import ALLOW, BLOCK, index_rules, classify_urls
from casegraph.llm.url_lists import parse_rule_lines, read_rule_lists
from casegraph.sources.literals import literal_table
from tests.support.tables import physical_plan, collect_sorted

# All rule lists and URLs in this module are synthetic.
HOSTS_FILE = (
    "\ufeff# hosts\r\n127.0.0.1 localhost localhost.localdomain\r\n::1 me\r\n"
    "0.0.0.0\tads.a.test  B.test # c.test\r\n"
)
SITE_LIST = "####\n\nshop.test/cart/\n  d.test  # a remark\n"
ADBLOCK_LIST = "[Adblock]\n! a remark\n||e.test^*/banner\n@@||e.test/news/banner-day\n"


def parsed(spark, lines, verdict=BLOCK):
    rows = [(line, "clash", "clash") for line in lines]
    return parse_rule_lines(
        literal_table(spark, rows, "line string, entry string, problem string"), verdict
    )


def test_reads_mixed_format_rule_lists_and_classifies_pages(spark, tmp_path):
    (tmp_path / "hosts").write_bytes(HOSTS_FILE.encode())
    (tmp_path / "sites.gz").write_bytes(gzip.compress(SITE_LIST.encode()))
    (tmp_path / "patterns.txt").write_text(ADBLOCK_LIST)
    rules_df = read_rule_lists(spark, str(tmp_path))
    assert collect_sorted(rules_df, "kind", "pattern", "verdict", "problem") == [
        *(
            ("site", site, BLOCK, None)
            for site in ("B.test", "ads.a.test", "d.test", "shop.test/cart/")
        ),
        ("url", "||e.test/news/banner-day", ALLOW, None),
        ("url", "||e.test^*/banner", BLOCK, None),
    ]
    assert "Exchange" not in physical_plan(rules_df) and "Python" not in physical_plan(
        rules_df
    )

    blocked = [
        "ads.a.test/",
        "www.b.test",
        "shop.test/cart/1",
        "d.test?x",
        "e.test/img/banner.gif",
    ]
    allowed = [
        "a.test/",
        "c.test/",
        "shop.test/news",
        "e.test/news/banner-day",
        "localhost/",
    ]
    verdicts = dict.fromkeys(blocked, BLOCK) | dict.fromkeys(allowed, ALLOW)
    pages_df = literal_table(
        spark,
        [(name, f"http://{name}") for name in verdicts],
        "name string, url string",
    )
    assert (
        dict(
            collect_sorted(
                classify_urls(pages_df, index_rules(rules_df, pages_df)),
                "name",
                "verdict",
            )
        )
        == verdicts
    )


def test_unsupported_lines_are_reported_and_produce_no_pattern(spark):
    errors_by_line = {
        "a.test##.banner": "hides an element",
        "##.banner": "hides an element",
        "/ads?[0-9]+/": "is a regular expression",
        "||a.test^$third-party": "depends on the request",
        "two words": "is no pattern",
        "@@": "is no pattern",
        "||*": "is no pattern",
    }
    expected = sorted((line, None, error) for line, error in errors_by_line.items())
    assert (
        collect_sorted(parsed(spark, errors_by_line), "line", "pattern", "problem")
        == expected
    )


def test_parses_allowlist_with_edge_case_lines(spark):
    long_site = "a." * 100_000 + "test"
    rules_df = parsed(
        spark, [None, "", " \t", "a.test", "a.test", "@@/private^", long_site], ALLOW
    )
    assert collect_sorted(rules_df, "pattern", "verdict") == [
        ("/private^", BLOCK),
        (long_site, ALLOW),
        *[("a.test", ALLOW)] * 2,
    ]
    assert parsed(spark, []).isEmpty()
