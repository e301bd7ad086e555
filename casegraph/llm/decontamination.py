"""Detect benchmark items in a corpus, including copies whose numbers, names or units were changed.

Documents and items are normalized to templates, in which such words become typed slots, and joined on short windows
of template tokens. Matching windows at the same shift form an alignment. An alignment counts only if its slots are
filled consistently: item values must map one-to-one to document values.

Windows that contain a fixed word, and literal copies, are the seeds of an alignment. A slot-only window would match
any table of numbers or list of names, so its template is compared only at the shifts found by seeds.

A slot can span several words, as in "Bob Smith", "two hundred" or "miles per hour". A text with such a phrase is
tokenized twice, word by word and with each phrase collapsed to one token, so that copies in any spelling still match.

The implementation uses only built-in Spark functions.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    arrays_zip,
    col,
    collect_set,
    count,
    explode,
    explode_outer,
    expr,
    get,
    greatest,
    inline,
    isnull,
    least,
    lit,
    min_by,
    posexplode,
    regexp_extract_all,
    regexp_replace,
    sequence,
    size,
    struct,
    substring_index,
    transform,
    when,
    xxhash64,
    zip_with,
)

from casegraph.folders import materialize
from casegraph.llm.batches import select_id_and_text, sanitize_text
from casegraph.llm.keys import prefilter, row_key, text_digest, unique_column_name
from casegraph.operators.joins import skew_safe_join

FIXED, NUMBER, UNIT, NAME = range(4)
# The item window prefilter grows with the benchmark up to this size, where 10M windows give 1 in 70 false positives.
MAX_FILTER_WORDS = 1 << 21

# A token is a number, a word, a unit symbol, or one character of a script that is written without spaces.
_UNSPACED_SCRIPT_RANGE = r"\x{3040}-\x{9FFF}"
_TOKEN_PIECE_PATTERN = rf"[a-z[\p{{L}}\p{{M}}&&[^{_UNSPACED_SCRIPT_RANGE}]]]++|[0-9]++(?:[.,:/][0-9]++)*+|[%$€£¥°{_UNSPACED_SCRIPT_RANGE}]"
_WORD_JOINER = "\N{WORD JOINER}"
TOKEN_PATTERN = f"(?:{_TOKEN_PIECE_PATTERN})(?:{_WORD_JOINER}[A-Za-z]++)*+"

NUMBER_WORDS = """zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen sixteen
    seventeen eighteen nineteen twenty thirty forty fifty sixty seventy eighty ninety hundred thousand million billion
    dozen half""".split()
UNITS = """% $ € £ ¥ ° percent dollar dollars euro euros cent cents mm cm m km meter meters metre metres kilometer
    kilometers kilometre kilometres inch inches ft foot feet yard yards mile miles mph kph mg g kg gram grams kilogram
    kilograms ton tons oz ounce ounces lb lbs pound pounds ml l liter liters litre litres gallon gallons second seconds
    min minute minutes h hour hours day days week weeks month months year years degree degrees""".split()
# Words that are capitalised at the start of a sentence but are not names.
SENTENCE_OPENERS = """the an this that these those he she it we they you his her its their our my each every all some
    if when while after before then there how what which who why where in on at to of for from with by as and but or
    so is are was were do does did find calculate solve let given suppose""".split()
TITLES = "Mr Mrs Ms Dr Prof".split()

_CURRENCY_AMOUNT_PATTERN = (
    r"([$€£¥]) ?([0-9]++(?:[.,][0-9]++)*+(?: (?:thousand|million|billion)\b)?)"
)
_NAME_PATTERN = r"\p{Lu}\p{Ll}\p{L}*+"
_NON_NAME_LOOKAHEAD = rf"(?!(?i:{'|'.join(SENTENCE_OPENERS + NUMBER_WORDS + UNITS)})\b)"
_NUMBER_WORD = "|".join(NUMBER_WORDS)
_UNIT_WORD = "|".join(filter(str.isalpha, UNITS))
_TITLE = "|".join(TITLES)
# Regex rules that collapse a phrase into one token. A name keeps its first word, which later mentions use.
_COLLAPSE_RULES = (
    (
        rf"(?=\p{{Lu}})(?<!\p{{L}})(?:(?:{_TITLE})\.? (?=\p{{Lu}})|{_NON_NAME_LOOKAHEAD}({_NAME_PATTERN})(?:[ -]{_NAME_PATTERN})++)",
        "$1",
    ),
    (
        rf"[ -](?=(?:{_NUMBER_WORD})\b)(?<=(?:[0-9]|\b(?i:{_NUMBER_WORD})).)",
        _WORD_JOINER,
    ),
    (
        rf"(?:/| per )(?=(?:{_UNIT_WORD})\b)(?<=\b(?:{_UNIT_WORD})(?:/| per ))",
        _WORD_JOINER,
    ),
)


@dataclass(frozen=True)
class LeakRule:
    """Thresholds for deciding whether a document leaks a benchmark item.

    An item is leaked if consistent alignments cover at least ``min_tokens`` or ``min_share`` of its tokens.

    An alignment's consistency is the number of distinct slot values, on the side that has fewer, divided by the number
    of distinct value pairs; it is 1 for a one-to-one mapping. An item shorter than ``window`` tokens is matched whole,
    using windows of its own length; its values must match unless it has at least ``window / 2`` fixed words.

    Windows that are mostly slots may differ in their values if their alignment has at least ``window / 2`` fixed words
    in total, or covers the whole item. An item with no fixed words has no identifying text, so its values must match.
    """

    window: int = 8
    min_tokens: int = 13
    min_share: float = 0.7
    min_consistency: float = 0.85


def find_benchmark_leaks(
    documents: DataFrame, benchmark: DataFrame, rule: LeakRule = LeakRule()
) -> DataFrame:
    """Return one row for each distinct document and each ``benchmark`` item (``item_id, text``) that it leaks.

    The output columns are ``row_key, doc_id, item_id, matched_tokens, coverage, reparameterised``. Case, punctuation
    and whitespace are ignored. Null texts, empty texts and empty tables on either side produce no matches.
    Texts are never truncated. Null ids are preserved and extra columns are ignored. Duplicate rows count once;
    rows that share only an id are treated as distinct.
    """
    item_windows = materialize(_build_item_windows(benchmark, rule.window))
    texts = select_id_and_text(documents).withColumn(
        "row_key", row_key(col("doc_id"), text_digest())
    )
    pair_keys = ["row_key", "doc_id", "item_id", "item_digest", "item_tokens"]
    tokens = _find_matching_windows(texts, item_windows, rule.window).select(
        *pair_keys,
        "firm",
        "reading",
        expr("position - item_position AS shift"),
        inline(arrays_zip("places", "kinds", "item_values", "doc_values")).alias(
            "place", "kind", "was", "now"
        ),
    )
    # Also evaluate the ``firm`` windows on their own, so that unrelated numbers nearby cannot mask a copied passage.
    firm_only_flags = when(col("firm"), lit([True, False])).otherwise(lit([False]))
    tokens = tokens.filter("place IS NOT NULL").withColumn(
        "firm_only", explode(firm_only_flags)
    )

    def count_distinct_if(value: Column, condition: Column) -> Column:
        return size(collect_set(when(condition, value)))

    token_position = col("place")
    is_slot = col("kind") != FIXED
    alignments = tokens.groupBy(*pair_keys, "reading", "shift", "firm_only").agg(
        collect_set("place").alias("places"),
        count_distinct_if(token_position, ~is_slot).alias("fixed_words"),
        least(
            count_distinct_if(col("was"), is_slot),
            count_distinct_if(col("now"), is_slot),
        ).alias("slot_values"),
        count_distinct_if(xxhash64("was", "now"), is_slot).alias("bindings"),
        expr("bool_or(was != now) AS changed"),
    )
    has_enough_fixed_words = col("fixed_words") >= when(
        size("places") == col("item_tokens"), 1
    ).otherwise(rule.window / 2)
    is_consistent = col("slot_values") >= rule.min_consistency * col("bindings")
    # A literal copy of parallel clauses also aligns at a shift of one clause, which must not mark it as changed.
    is_changed = expr("bool_or(changed AND firm_only)") | (
        size(collect_set("place")) > count_distinct_if(token_position, ~col("changed"))
    )
    return (
        alignments.filter(is_consistent & (col("firm_only") | has_enough_fixed_words))
        .select(*pair_keys, "changed", "firm_only", explode("places").alias("place"))
        .groupBy(*pair_keys)
        .agg(
            size(collect_set("place")).alias("matched_tokens"),
            is_changed.alias("reparameterised"),
        )
        .withColumn("coverage", col("matched_tokens") / col("item_tokens"))
        .filter(
            (col("matched_tokens") >= rule.min_tokens)
            | (col("coverage") >= rule.min_share)
        )
        .groupBy("row_key", "doc_id", "item_id", "item_digest")
        .agg(
            F.max(struct("coverage", "matched_tokens", "reparameterised")).alias("best")
        )
        .select(
            "row_key",
            "doc_id",
            "item_id",
            "best.matched_tokens",
            "best.coverage",
            "best.reparameterised",
        )
    )


def flag_contaminated(
    documents: DataFrame, benchmark: DataFrame, rule: LeakRule = LeakRule()
) -> DataFrame:
    """Return ``doc_id, contaminated, n_items`` and the highest-coverage :func:`find_benchmark_leaks` match per row.

    Ties are broken by the lowest item id. The match columns are null for uncontaminated documents.
    """
    match = struct("item_id", "matched_tokens", "coverage", "reparameterised")
    top_match = min_by(match, struct(-col("coverage"), match)).alias("worst")
    leaks = (
        find_benchmark_leaks(documents, benchmark, rule)
        .groupBy("row_key")
        .agg(count("*").alias("n_items"), top_match)
    )
    doc_keys = select_id_and_text(documents).select(
        "doc_id", row_key(col("doc_id"), text_digest()).alias("row_key")
    )
    return doc_keys.join(materialize(leaks), "row_key", "left").selectExpr(
        "doc_id",
        "n_items IS NOT NULL AS contaminated",
        "ifnull(n_items, 0) AS n_items",
        "worst.*",
    )


def drop_contaminated(
    documents: DataFrame, benchmark: DataFrame, rule: LeakRule = LeakRule()
) -> DataFrame:
    """Drop the rows matched by :func:`find_benchmark_leaks`, preserving all input columns."""
    join_key = unique_column_name(documents, "row_key")
    leaked_keys = materialize(
        find_benchmark_leaks(documents, benchmark, rule)
        .select(col("row_key").alias(join_key))
        .distinct()
    )
    return (
        documents.withColumn(join_key, row_key(col("doc_id"), text_digest()))
        .join(leaked_keys, join_key, "left_anti")
        .drop(join_key)
    )


def _find_matching_windows(
    texts: DataFrame, item_windows: DataFrame, window_size: int
) -> DataFrame:
    """Return the seed windows shared by texts and items, plus the non-seed windows that match at a seed's shift."""
    short_lengths = [
        row[0]
        for row in item_windows.select("item_tokens")
        .filter(col("item_tokens") < window_size)
        .distinct()
        .collect()
    ]

    def find_candidates(
        source_texts: DataFrame, target_windows: DataFrame
    ) -> DataFrame:
        # The prefilter drops nearly all windows within the scan task, before any data is copied for them.
        return prefilter(
            _build_windows(source_texts, window_size, short_lengths),
            target_windows,
            "window",
            MAX_FILTER_WORDS,
        ).select(
            "row_key",
            "doc_id",
            "window",
            "reading",
            "position",
            _slice_window("values", window_size).alias("doc_values"),
        )

    seeds = item_windows.filter("seed")
    non_seeds = item_windows.filter("NOT seed")
    if non_seeds.isEmpty():
        return skew_safe_join(find_candidates(texts, seeds), seeds, "window")
    seed_matches = skew_safe_join(
        materialize(find_candidates(texts, seeds)), seeds, "window"
    )
    shifts = seed_matches.selectExpr(
        "row_key", "reading", "item_digest", "position - item_position AS shift"
    )
    shifts = materialize(prefilter(shifts, non_seeds, "item_digest").distinct())
    expected = skew_safe_join(shifts, non_seeds, "item_digest").withColumn(
        "position", expr("shift + item_position")
    )
    candidates = find_candidates(prefilter(texts, shifts, "row_key"), non_seeds)
    join_keys = ["row_key", "reading", "position", "window"]
    return seed_matches.unionByName(
        skew_safe_join(candidates, expected.drop("shift"), join_keys)
    )


def _build_text_variants(text: Column) -> Column:
    """Return the text and, if different, a variant with multi-word phrases collapsed.

    In both variants, currency symbols are moved after their amounts.
    """
    collapsed = text = regexp_replace(text, _CURRENCY_AMOUNT_PATTERN, "$2 $1")
    for pattern, replacement in _COLLAPSE_RULES:
        collapsed = regexp_replace(collapsed, pattern, replacement)
    return array_distinct(array(text, collapsed))


def _classify_token(word: Column, lower: Column) -> Column:
    first_word = substring_index(lower, _WORD_JOINER, 1)
    is_name = (
        (word != lower) & word.rlike(r"^\p{Lu}\p{Ll}") & ~lower.isin(SENTENCE_OPENERS)
    )
    is_number = F.ascii(word).between(ord("0"), ord("9")) | first_word.isin(
        NUMBER_WORDS
    )
    return (
        when(is_number, NUMBER)
        .when(first_word.isin(UNITS), UNIT)
        .when(is_name, NAME)
        .otherwise(FIXED)
    )


def _build_windows(
    texts: DataFrame, window_size: int, short_lengths: Sequence[int] = ()
) -> DataFrame:
    """Explode texts into a row per ``position``, with the ``window`` hash and the full text's ``kinds`` and ``values``.

    ``firm`` marks windows that are sufficient evidence on their own. A window that is mostly slots is firm only when
    hashed by its values, and gets a second, non-firm row for its template. ``seed`` is true for all rows except
    templates without a fixed word. Windows of each length in ``short_lengths`` are also emitted, and are always firm.
    """
    position = explode_outer(
        sequence(
            lit(0),
            greatest(size("values") - min([window_size, *short_lengths]), lit(0)),
        )
    )
    windows = (
        texts.select(
            *texts.drop("text").columns,
            posexplode(_build_text_variants(col("text"))).alias("reading", "text"),
        )
        .withColumn("words", regexp_extract_all("text", lit(TOKEN_PATTERN), 0))
        .withColumn("lower", transform("words", lambda word: F.lower(word)))
        .withColumn("kinds", zip_with("words", "lower", _classify_token))
        .withColumn("values", transform("lower", lambda word: xxhash64(word)))
        .drop("text", "words", "lower")
        .withColumn("position", position)
    )
    windows = windows.withColumn(
        "length",
        (
            explode(lit([window_size, *short_lengths]))
            if short_lengths
            else lit(window_size)
        ),
    )
    kinds, values = (
        [
            when(col("length") > offset, get(col_name, col("position") + offset))
            for offset in range(window_size)
        ]
        for col_name in ("kinds", "values")
    )
    template = [
        when(kind == FIXED, value).otherwise(kind) for kind, value in zip(kinds, values)
    ]
    windows = windows.withColumn(
        "worded",
        2 * sum(kind.eqNullSafe(FIXED).cast("int") for kind in kinds) >= window_size,
    )
    is_always_firm = col("worded") | isnull(kinds[-1])
    windows = windows.withColumn(
        "firm", explode(when(is_always_firm, lit([True])).otherwise(lit([True, False])))
    )
    window_hash = when(expr("firm AND NOT worded"), xxhash64(*values)).otherwise(
        xxhash64(*template)
    )
    is_seed = col("firm") | array_contains(_slice_window("kinds", window_size), FIXED)
    return windows.withColumns({"window": window_hash, "seed": is_seed})


def _build_item_windows(benchmark: DataFrame, window_size: int) -> DataFrame:
    """Build each item's windows in original and lower case, since names cannot be detected in a lowercased copy."""
    case_variants = explode(array(sanitize_text(), F.lower(sanitize_text()))).alias(
        "text"
    )
    windows = _build_windows(
        benchmark.select("item_id", text_digest().alias("item_digest"), case_variants),
        window_size,
    )
    last_position = least(col("position") + window_size, size("values")) - 1
    return (
        windows.filter(last_position >= 0)
        .select(
            "window",
            "firm",
            "seed",
            "item_id",
            "item_digest",
            size("values").alias("item_tokens"),
            col("position").alias("item_position"),
            sequence("position", last_position).alias("places"),
            _slice_window("kinds", window_size).alias("kinds"),
            _slice_window("values", window_size).alias("item_values"),
        )
        .distinct()
    )


def _slice_window(col_name: str, window_size: int) -> Column:
    return F.slice(col_name, col("position") + 1, window_size)
