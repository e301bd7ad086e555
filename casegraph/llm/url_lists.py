"""Parse published blocklists into rules for :mod:`casegraph.llm.url_filter`.

The format is detected per line, so a directory may mix all three:

- a hosts file: an IP address followed by host names, as in ``0.0.0.0 ads.example.com``;
- a list of sites, each with an optional path prefix, as in ``example.com/shop/``;
- an ad-blocking list, as in ``||example.com^*/banner``, where exception rules start with ``@@``.

The first two produce ``site`` rules and the last produces ``url`` rules. Normal precedence applies, so an exception
only overrides shorter patterns and never overrides a site rule.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    btrim,
    coalesce,
    col,
    explode,
    isnull,
    lit,
    regexp_extract_all,
    regexp_replace,
    when,
)

from casegraph.llm.batches import sanitize_text
from casegraph.llm.url_filter import ALLOW, BLOCK

_HOST_PATTERN = r"[\w-]++(?:\.[\w-]++)++"
_IP_ADDRESS_PATTERN = r"(?:\d++(?:\.\d++){3}|[0-9A-Fa-f]*+:[\w:%]*+)"
_COMMENT_PATTERN = r"\A(?:[!\[]|#(?![@?$]?#[^\s#]))"
# Lines that cannot be evaluated from a page's URL alone, or that map to no supported rule kind.
_UNSUPPORTED_RULE_PATTERNS = {
    "hides an element": r"#[@?$]?#",
    "is a regular expression": r"\A(?:@@)?/.++(?<=/)\z",
    "depends on the request": r"\$",
    "is no pattern": r"[\s<>]|\A[@|*^]*+\z",
}


def read_rule_lists(spark: SparkSession, path: str, verdict: str = BLOCK) -> DataFrame:
    """Read a text file or directory, optionally compressed, and parse it with :func:`parse_rule_lines`."""
    return parse_rule_lines(spark.read.text(path).toDF("line"), verdict)


def parse_rule_lines(lines: DataFrame, verdict: str = BLOCK) -> DataFrame:
    """Parse the ``line`` column into one ``line, kind, pattern, verdict, problem`` row per rule for ``index_rules``.

    Rules get the given verdict, and exception rules get the opposite. An unsupported line has a ``problem`` and a
    null pattern, so it can be reported but is not indexed. Null and blank lines, comments, and localhost entries in
    hosts files are dropped. Lines are parsed independently, without truncation or a shuffle, so duplicates are
    preserved and empty input gives empty output. Other columns are ignored.
    """
    trimmed = btrim(sanitize_text("line"), lit(" \t\r\ufeff"))
    rule_lines = lines.select(trimmed.alias("line")).filter(
        (col("line") != "") & ~col("line").rlike(_COMMENT_PATTERN)
    )
    entries = rule_lines.withColumn(
        "entry", btrim(regexp_replace("line", r"(?s)\s#.*+", ""), lit(" \t"))
    )

    entry = col("entry")
    is_hosts, is_site = entry.rlike(rf"\A{_IP_ADDRESS_PATTERN}\s"), entry.rlike(
        rf"\A{_HOST_PATTERN}(?:/[^\s*^|$#]*+)?\z"
    )
    hostnames = regexp_extract_all(
        entry, lit(rf"\s(?!localhost\.|0\.0\.0\.0)({_HOST_PATTERN})(?!\S)"), 1
    )
    problems = (
        when(entry.rlike(regex), reason)
        for reason, regex in _UNSUPPORTED_RULE_PATTERNS.items()
    )
    validated = entries.withColumn(
        "problem", when(~is_hosts & ~is_site, coalesce(*problems))
    )
    pattern = when(isnull("problem"), regexp_replace(entry, r"\A@@", ""))
    return validated.select(
        "line",
        when(is_hosts | is_site, "site").otherwise("url").alias("kind"),
        explode(when(is_hosts, hostnames).otherwise(array(pattern))).alias("pattern"),
        when(entry.startswith("@@"), ALLOW if verdict == BLOCK else BLOCK)
        .otherwise(verdict)
        .alias("verdict"),
        "problem",
    )
