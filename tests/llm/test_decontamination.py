"""All benchmark questions in this module are synthetic test data."""

import random
import re

import pytest

from casegraph.llm.decontamination import (
    LeakRule,
    find_benchmark_leaks,
    drop_contaminated,
    flag_contaminated,
)
from casegraph.llm.queries import contaminated_documents
from tests.llm.corpus import EDGE_CASE_ROWS, documents, make_random_text
from tests.support.tables import physical_plan, collect_sorted

TEMPLATE = "{} walks {} {} to school and gives {} {} apples. How far does {} walk before {} eats the apples?"
QUESTION = TEMPLATE.format("Tom", 3, "km", "Ann", 12, "Tom", "Ann")
NUMERIC_ITEM = "17 4 29 8 51 6 73 12 95 ?"
CASES = {
    "verbatim within a text": (
        f"{make_random_text(50)} {QUESTION} {make_random_text(50, 1)}",
        0,
        False,
    ),
    "at the end of a very long text": (
        f"{make_random_text(30_000)}\n{QUESTION}",
        0,
        False,
    ),
    "lower case without punctuation": (re.sub("[.?]", "", QUESTION.lower()), 0, False),
    "upper case": (QUESTION.upper().replace(" ", "  \n"), 0, False),
    "other parameters": (
        TEMPLATE.format("Émile", "1,250.5", "miles", "Bo", "seven", "Émile", "Bo"),
        0,
        True,
    ),
    "names swapped throughout": (
        TEMPLATE.format("Ann", 3, "km", "Tom", 12, "Ann", "Tom"),
        0,
        True,
    ),
    "a word inserted": (QUESTION.replace("apples. How", "apples. Now how"), 0, False),
    "figures as they are": (f"Continue {NUMERIC_ITEM} please", 1, False),
    "a short item alone": ("is water wet", 2, False),
    "names used inconsistently": (
        TEMPLATE.format("Tom", 3, "km", "Ann", 12, "Max", "Sue"),
        None,
        None,
    ),
    "two people made one": (
        TEMPLATE.format("Bo", 3, "km", "Bo", 12, "Bo", "Bo"),
        None,
        None,
    ),
    "slots of the wrong type": (
        TEMPLATE.format(4, "Tom", "km", 5, "Ann", 4, 5),
        None,
        None,
    ),
    "only a phrase": (
        "We ask how far does Tom walk before Ann eats lunch.",
        None,
        None,
    ),
    "other figures": ("1 2 3 4 5 6 7 8 9 10 11", None, None),
    "a short item within a text": (
        "People like to ask is water wet and then they argue.",
        2,
        False,
    ),
    "a part of a short item": ("People like to ask is water dry or wet.", None, None),
    "full names": (
        TEMPLATE.format(
            "Dr. Bob Smith", 3, "km", "Mary-Jo Jones", "twenty five", "Bob", "Mary"
        ),
        0,
        True,
    ),
    "full names made one": (
        TEMPLATE.format("Bob Smith", 3, "km", "Mary Jones", 25, "Bob", "Bob"),
        None,
        None,
    ),
}


def benchmark(
    spark, rows=(QUESTION, NUMERIC_ITEM, "Is water wet?", "", None, (0, QUESTION))
):
    return documents(spark, rows, "window", "doc_values").withColumnRenamed(
        "doc_id", "item_id"
    )


@pytest.fixture(scope="module")
def flags(spark):
    flagged_df = flag_contaminated(
        documents(spark, [text for text, *_ in CASES.values()]), benchmark(spark)
    )
    return dict(
        zip(
            CASES,
            collect_sorted(
                flagged_df,
                "doc_id",
                "contaminated",
                "n_items",
                "item_id",
                "reparameterised",
            ),
        )
    )


@pytest.mark.parametrize("case", CASES)
def test_flags_template_matches_with_consistent_slots(flags, case):
    _, item_id, reparameterised = CASES[case]
    assert flags[case][1:] == (
        item_id is not None,
        int(item_id is not None),
        item_id,
        reparameterised,
    )


def figures(start, count):
    return " ".join(map(str, range(start, start + count)))


RACE_TEMPLATE = "{} ran {} km in {} minutes and {} ran {} km in {} minutes."
MEAN_TEMPLATE = "Find the mean of {}"
LONG_TEMPLATE = (
    "please add up all the numbers that follow and then write down what their sum is {}"
)
RELAY_ITEM = "Al swam 1 m by 2 h or Bo swam 3 m by 4 h or Cy swam 5 m by 6 h"
NUMBER_HEAVY_ITEMS = [
    RACE_TEMPLATE.format("Tom", 5, 30, "Ann", 8, 50) + " Who ran faster?",
    MEAN_TEMPLATE.format(figures(1, 30)),
    "Tom 5 kg, Ann 8 kg, Max 9 kg: who wins?",
    LONG_TEMPLATE.format(figures(1, 20)),
    f"which is the largest among {figures(1, 14)} and 15",
    RELAY_ITEM,
    "What is the capital of Australia?",
    "Ann Lee pays 4 dollars for a pen. What do two cost?",
    "Who is Tom?",
]
NUMBER_HEAVY_CASES = {
    "few worded windows": (
        RACE_TEMPLATE.format("Bob", 7, 40, "Sue", 9, 55) + " Who ran faster?",
        (0, 18, True),
    ),
    "a part without a worded window": (
        RACE_TEMPLATE.format("Bob", 7, 40, "Sue", 9, 55),
        (0, 15, True),
    ),
    "a long run of slots": (
        f"{make_random_text(40)} {MEAN_TEMPLATE.format(figures(100, 30))} {make_random_text(40, 1)}",
        (1, 34, True),
    ),
    "an item without a worded window": (
        f"{make_random_text(9)} Bo 1 lb, Al 2 lb, Jo 3 lb: who wins? yes",
        (2, 11, True),
    ),
    "copied wording before other figures": (
        LONG_TEMPLATE.format(figures(1, 4) + " 7" * 16),
        (3, 20, False),
    ),
    "parallel clauses as they are": (RELAY_ITEM, (5, 23, False)),
    "names of two words": (
        RACE_TEMPLATE.format("Bob Smith", 7, 40, "Mary Jones", 9, 55)
        + " Who ran faster?",
        (0, 18, True),
    ),
    "a short item in a quiz": (
        "Quiz. What is the capital of Australia? Canberra.",
        (6, 6, False),
    ),
    "a short item about another place": (
        "Quiz. What is the capital of New Zealand?",
        (6, 6, True),
    ),
    "an amount after its sign": (
        "Bo pays $6 for a pen. What do one hundred cost?",
        (7, 11, True),
    ),
    "a very short item about someone else": ("They ask: who is Ann?", None),
    "slots filled inconsistently": (
        RACE_TEMPLATE.format("Bob", 7, 7, "Bob", 7, 7) + " Who ran faster?",
        None,
    ),
    "only a table of figures": (figures(100, 60), None),
    "figures around one common word": (f"see pages {figures(100, 14)} and 200", None),
}


@pytest.fixture(scope="module")
def rich_flags(spark):
    corpus_df = documents(spark, [text for text, _ in NUMBER_HEAVY_CASES.values()])
    flagged_df = flag_contaminated(corpus_df, benchmark(spark, NUMBER_HEAVY_ITEMS))
    return dict(
        zip(
            NUMBER_HEAVY_CASES,
            collect_sorted(
                flagged_df,
                "doc_id",
                "n_items",
                "item_id",
                "matched_tokens",
                "reparameterised",
            ),
        )
    )


@pytest.mark.parametrize("case", NUMBER_HEAVY_CASES)
def test_parameter_heavy_items_are_matched_as_full_templates(rich_flags, case):
    _, expected_match = NUMBER_HEAVY_CASES[case]
    assert rich_flags[case][1:] == (
        (1, *expected_match) if expected_match else (0, None, None, None)
    )


def test_sample_flags_match_ngram_overlap_reference(spark, sample_tables, sample_texts):
    def extract_ngrams(text):
        words = re.findall(r"[^\W_]+", text.lower())
        return {tuple(words[i : i + 13]) for i in range(len(words) - 12)}

    benchmark_ngrams = set().union(
        *(
            extract_ngrams(row.text)
            for row in spark.read.parquet(
                f"{sample_tables}/benchmark.parquet"
            ).collect()
        )
    )
    expected = [
        (doc_id, bool(extract_ngrams(text) & benchmark_ngrams))
        for doc_id, text in sorted(sample_texts.items())
    ]
    assert (
        collect_sorted(
            contaminated_documents(spark, sample_tables), "doc_id", "contaminated"
        )
        == expected
    )
    assert any(is_contaminated for _, is_contaminated in expected)


def test_full_template_matches_agree_with_sliding_window_reference(spark):
    rng = random.Random(1)
    words_by_type = {
        "name": ["Ann", "Bo", "Cy"],
        "number": ["1", "2", "3"],
        "unit": ["km", "kg"],
        "x": ["x"],
        "y": ["y"],
    }
    type_by_word = {
        word: token_type
        for token_type, words in words_by_type.items()
        for word in words
    }

    def fill_template(template):
        return [rng.choice(words_by_type[token_type]) for token_type in template]

    def matches_template(item, window):
        pairs = set(zip(item, window))
        types_match = len(window) == len(item) and all(
            type_by_word[item_word] == type_by_word[doc_word]
            for item_word, doc_word in pairs
        )
        return types_match and len(pairs) == len(set(item)) == len(set(window))

    slot_types = ["name", "number", "unit", "x"]
    templates = [
        [
            token_type
            for _ in range(5)
            for token_type in (rng.choice("xy"), rng.choice(slot_types))
        ]
        for _ in range(6)
    ]
    items = list(map(fill_template, templates))
    texts = [
        fill_template(
            rng.choices(list(words_by_type), k=4)
            + rng.choice(templates)
            + rng.choice(templates)
        )
        for _ in range(200)
    ]
    expected = [
        (doc_id, item_id)
        for doc_id, text in enumerate(texts)
        for item_id, item in enumerate(items)
        if any(
            matches_template(item, text[i : i + len(item)]) for i in range(len(text))
        )
    ]
    corpus_df = documents(spark, map(", ".join, texts))
    benchmark_df = benchmark(spark, map(", ".join, items))
    leaks_df = find_benchmark_leaks(
        corpus_df, benchmark_df, LeakRule(window=10, min_consistency=1)
    )
    assert (
        50 < len(expected) < 350
        and collect_sorted(leaks_df, "doc_id", "item_id") == expected
    )


def test_plan_has_no_python_udfs_or_cross_joins(spark):
    plan = physical_plan(
        find_benchmark_leaks(documents(spark, [QUESTION]), benchmark(spark))
    )
    assert not re.search("Python|Pandas|Arrow|RDD|Cartesian|NestedLoop", plan)


def test_drops_only_contaminated_edge_case_rows(cluster_like):
    conflicting_columns = ("row_key", "words", "values", "position", "item_id")
    corpus_df = documents(
        cluster_like,
        [*EDGE_CASE_ROWS, (5, QUESTION), (None, QUESTION), (None, QUESTION)],
        *conflicting_columns,
    )
    benchmark_df = benchmark(cluster_like, [(None, QUESTION), ""])
    assert collect_sorted(drop_contaminated(corpus_df, benchmark_df)) == collect_sorted(
        documents(cluster_like, EDGE_CASE_ROWS, *conflicting_columns)
    )
    assert (
        collect_sorted(flag_contaminated(corpus_df, benchmark_df), "n_items")
        == [(0,)] * len(EDGE_CASE_ROWS) + [(1,)] * 3
    )


def test_empty_corpus_or_benchmark_yields_no_matches(spark):
    assert (
        drop_contaminated(documents(spark, [QUESTION]), benchmark(spark, [])).count()
        == 1
    )
    assert flag_contaminated(documents(spark, []), benchmark(spark)).count() == 0
