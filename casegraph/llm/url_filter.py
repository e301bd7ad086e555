"""Allow or block pages by URL, using rule lists of any size.

Each rule is indexed by one of its required tokens: the one that occurs in the fewest URLs in the corpus. A URL's
tokens are then used to look up a small set of candidate rules, and only those regular expressions are evaluated.
The cost per URL is therefore nearly independent of the number of rules. See :mod:`casegraph.llm.url_patterns` for
the rule syntax.
"""

import re
from collections import defaultdict
from collections.abc import Iterable
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_union,
    col,
    concat,
    explode,
    explode_outer,
    expr,
    ifnull,
    length,
    lit,
    max_by,
    octet_length,
    raise_error,
    regexp_extract,
    regexp_extract_all,
    struct,
    to_json,
    translate,
    when,
)

from casegraph.folders import materialize
from casegraph.llm.batches import (
    cache_per_worker,
    make_record_udf,
    to_string_list,
    make_text_udf,
    sanitize_text,
)
from casegraph.llm.keys import prefilter, unique_column_name
from casegraph.llm.url_patterns import KINDS, TOKEN_PATTERN, compile_rule
from casegraph.operators.joins import skew_safe_join
from casegraph.sources.literals import literal_table

ALLOW, BLOCK = "allow", "block"
RULE_SCHEMA = "kind string, pattern string, verdict string"
BROADCAST_BYTES = 32 << 20

# Host keywords that indicate gambling, pornography, drug spam, link farming or advertising.
BLOCKED_HOST_WORDS = (
    *("bets", "betting", "casino", "casinos", "jackpot", "poker", "slots"),
    *("adult", "escort", "escorts", "porn", "xxx"),
    *("cialis", "pills", "viagra"),
    *("backlinks", "spam", "warez"),
    *("ads", "adserver", "popunder"),
)
# Known false positives for the keywords above.
ALLOWED_HOST_WORDS = ("adult-care", "adult-education", "adult-learning", "anti-spam")
# Login, shopping, session and software download URLs, none of which contain an article.
BLOCKED_URL_PATTERNS = (
    *("/login^", "/logout^", "/signin^", "/wp-admin^", "/wp-login.php^"),
    *("/cart^", "/checkout^", "^add-to-cart="),
    *("^jsessionid=", "^phpsessid=", "^replytocom="),
    *("/*.apk^", "/*.dmg^", "/*.exe^", "/*.torrent^"),
)

# Sentinel added to every URL's tokens; used as the index key for rules with no required token.
_MATCH_ALL_TOKEN = ""
_REGEX_CACHE_SIZE = 1 << 14
_RULE_TYPE = pa.struct(
    {"kind": pa.string(), "pattern": pa.string(), "verdict": pa.string()}
)
_COMPILED_RULE_TYPE = pa.struct(
    {"expression": pa.string(), "tokens": pa.list_(pa.string())}
)
_UPPER_CASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def create_rule_table(
    spark: SparkSession, rules: Iterable[tuple[str, str, str]]
) -> DataFrame:
    """Create a DataFrame from ``kind, pattern, verdict`` tuples. Prefer reading large lists as regular tables."""
    return literal_table(spark, rules, RULE_SCHEMA)


def get_default_rules() -> list[tuple[str, str, str]]:
    """Return baseline rules that filter out unwanted hosts and non-content pages."""
    return [
        *(("host", f"<{word}>", BLOCK) for word in BLOCKED_HOST_WORDS),
        *(("host", f"<{word}>", ALLOW) for word in ALLOWED_HOST_WORDS),
        *(("url", pattern, BLOCK) for pattern in BLOCKED_URL_PATTERNS),
    ]


def url_host() -> Column:
    """Extract the ASCII-lowercased host of ``url``, from the first ``://`` to a ``/``, ``?`` or ``#``, or ``''``."""
    return _lower_ascii(regexp_extract(sanitize_text("url"), "://([^/?#]*+)", 1))


def url_path() -> Column:
    """Extract the path of ``url``, from the end of the host to a ``?`` or ``#``, or ``''`` if there is no host."""
    return regexp_extract(sanitize_text("url"), "://[^/?#]*+([^?#]*+)", 1)


def index_rules(rules: DataFrame, pages: DataFrame) -> DataFrame:
    """Index each distinct rule by its rarest token, returning ``token, urls, kind, pattern, verdict, expression``.

    ``urls`` is the number of pages containing the token, i.e. how often the rule will be evaluated. Ties go to the
    token required by fewer rules. The choice only affects performance, so the index can be reused for other pages.
    Rules without a pattern are skipped, and an unknown kind or verdict raises an error.
    """
    is_valid = col("kind").isin(*KINDS) & col("verdict").isin(ALLOW, BLOCK)
    validation_error = raise_error(
        concat(lit("unknown kind or verdict in "), to_json(struct(*_RULE_TYPE.names)))
    )
    distinct_rules = rules.select(*_RULE_TYPE.names).filter("pattern != ''").distinct()
    compiled_col = make_record_udf(_compile_rules, _COMPILED_RULE_TYPE)(
        sanitize_text("pattern"),
        when(is_valid, col("kind")).otherwise(validation_error),
    )
    compiled_rules = materialize(
        distinct_rules.withColumn("compiled", compiled_col).select(
            *_RULE_TYPE.names, "compiled.*"
        )
    )

    rule_tokens = compiled_rules.select(
        *_RULE_TYPE.names, "expression", explode_outer("tokens").alias("token")
    )
    rule_tokens = rule_tokens.fillna(_MATCH_ALL_TOKEN, "token")
    url_tokens = prefilter(
        pages.select(explode(_tokenize_address(_normalized_address())).alias("token")),
        rule_tokens,
        "token",
    )
    occurrences = url_tokens.select("token", lit(True).alias("in_url")).union(
        rule_tokens.select("token", lit(False))
    )
    token_counts = occurrences.groupBy("token").agg(
        expr("count_if(in_url) AS urls"), expr("count_if(NOT in_url) AS rules")
    )
    rarest_token = F.min(struct("urls", "rules", "token")).alias("rarest")
    indexed_rules = (
        skew_safe_join(rule_tokens, token_counts, "token")
        .groupBy(*_RULE_TYPE.names, "expression")
        .agg(rarest_token)
    )
    return materialize(
        indexed_rules.select(
            "rarest.token", "rarest.urls", *_RULE_TYPE.names, "expression"
        )
    )


def classify_urls(
    pages: DataFrame,
    index: DataFrame,
    default_verdict: str = ALLOW,
    broadcast_bytes: int = BROADCAST_BYTES,
) -> DataFrame:
    """Add the matching ``rule`` struct and its ``verdict`` for each ``url``, or null and ``default_verdict``.

    When several rules match, site rules take precedence, then the longest pattern, then blocking rules, then the
    lexicographically last. A null URL, or one without ``://``, has an empty address. URLs are never truncated.
    Duplicate rows are all classified, empty input gives empty output, and other columns are preserved unless they
    are named ``rule`` or ``verdict``.

    An index of up to ``broadcast_bytes`` is broadcast to avoid shuffling the pages. A larger one is joined with
    the tokens of the distinct addresses. Both strategies give the same result.
    """
    pages_with_rule = _with_matching_rule(pages, index, "rule", broadcast_bytes)
    return pages_with_rule.withColumn(
        "verdict", ifnull("rule.verdict", lit(default_verdict))
    )


def drop_blocked(
    pages: DataFrame,
    index: DataFrame,
    default_verdict: str = ALLOW,
    broadcast_bytes: int = BROADCAST_BYTES,
) -> DataFrame:
    """Return the rows that :func:`classify_urls` allows, preserving the input schema."""
    rule_col = unique_column_name(pages, "rule")
    pages_with_rule = _with_matching_rule(pages, index, rule_col, broadcast_bytes)
    return pages_with_rule.filter(
        ifnull(col(rule_col)["verdict"], lit(default_verdict)) == ALLOW
    ).drop(rule_col)


class RuleLookup:
    """In-memory rule index. Input rows are sorted by precedence, so the first matching rule applies."""

    def __init__(self, sorted_rules: pa.Table):
        self._rules = pa.StructArray.from_arrays(
            [sorted_rules[name].combine_chunks() for name in _RULE_TYPE.names],
            _RULE_TYPE.names,
        )
        self._expressions = sorted_rules["expression"].to_pylist()
        self._compiled = lru_cache(_REGEX_CACHE_SIZE)(re.compile)
        self._filed = defaultdict(list)
        for rule_idx, token in enumerate(sorted_rules["token"].to_pylist()):
            self._filed[token].append(rule_idx)

    def __call__(self, addresses: pa.Array) -> pa.Array:
        rule_indices = pa.array(
            map(self._first_fit, to_string_list(addresses)),
            pa.int64(),
            size=len(addresses),
        )
        return self._rules.take(rule_indices).cast(_RULE_TYPE)

    def candidates(self, address: str) -> list[int]:
        """Return the sorted positions of the rules indexed by any token in the address."""
        tokens = {_MATCH_ALL_TOKEN, *map(str.lower, re.findall(TOKEN_PATTERN, address))}
        return sorted(
            rule_idx for token in tokens for rule_idx in self._filed.get(token, ())
        )

    def _first_fit(self, address: str) -> int | None:
        matches = (
            i
            for i in self.candidates(address)
            if self._compiled(self._expressions[i]).match(address)
        )
        return next(matches, None)


def _with_matching_rule(
    pages: DataFrame, index: DataFrame, output_col: str, broadcast_bytes: int
) -> DataFrame:
    precedence = struct(
        col("kind") == "site",
        length("pattern"),
        col("verdict") == BLOCK,
        "pattern",
        "kind",
    )
    index_bytes = F.sum(octet_length(concat("token", "expression", *_RULE_TYPE.names)))
    if (index.select(index_bytes).first()[0] or 0) <= broadcast_bytes:
        get_lookup = cache_per_worker(
            pages.sparkSession, index.orderBy(precedence.desc()).toArrow(), RuleLookup
        )
        return pages.withColumn(
            output_col,
            make_text_udf(lambda addresses: get_lookup()(addresses), _RULE_TYPE)(
                _normalized_address()
            ),
        )

    addresses = pages.select(_normalized_address().alias("address")).distinct()
    candidates = skew_safe_join(
        addresses.withColumn("token", explode(_tokenize_address(col("address")))),
        index,
        "token",
    )
    matches = candidates.filter(
        make_record_udf(_match_pairs, pa.bool_())(col("address"), col("expression"))
    )
    address_col = unique_column_name(pages, "address")
    best_match_col = unique_column_name(pages, "winner")
    best_matches = (
        matches.groupBy("address")
        .agg(max_by(struct(*_RULE_TYPE.names), precedence))
        .toDF(address_col, best_match_col)
    )
    joined = pages.join(
        materialize(best_matches), _normalized_address() == col(address_col), "left"
    )
    return joined.withColumn(output_col, col(best_match_col)).drop(
        address_col, best_match_col
    )


def _normalized_address() -> Column:
    return concat(
        url_host(), regexp_extract(sanitize_text("url"), "(?s)://[^/?#]*+(.*+)", 1)
    )


def _tokenize_address(address: Column) -> Column:
    return array_union(
        regexp_extract_all(_lower_ascii(address), lit(TOKEN_PATTERN), 0),
        array(lit(_MATCH_ALL_TOKEN)),
    )


def _lower_ascii(text: Column) -> Column:
    return translate(text, _UPPER_CASE, _UPPER_CASE.lower())


def _compile_rules(patterns: pa.Array, kinds: pa.Array) -> pa.Array:
    return pa.array(
        list(map(compile_rule, to_string_list(kinds), to_string_list(patterns))),
        _COMPILED_RULE_TYPE,
    )


def _match_pairs(addresses: pa.Array, expressions: pa.Array) -> pa.Array:
    compile_cached = lru_cache(_REGEX_CACHE_SIZE)(re.compile)
    pairs = zip(to_string_list(addresses), to_string_list(expressions))
    return pa.array(
        [
            compile_cached(expression).match(address) is not None
            for address, expression in pairs
        ],
        pa.bool_(),
    )
