import random
import re
import string
from datetime import date, timedelta
from functools import cache
from itertools import product

import pytest
from pyspark.sql.functions import date_add

from casegraph.operators.blocking import (
    block_on_equality,
    block_on_date_window,
    block_on_edit_distance,
)
from casegraph.operators.name_search import search_names
from casegraph.operators.similarity import (
    generate_candidate_pairs,
    edit_distance_join,
    near_date_join,
    prefix_filter_pairs,
    tiled_join,
    trigram_join,
    word_trigrams,
)
from tests.support.tables import max_join_output_rows, collect_sorted


@cache
def edits(a, b):
    row = range(len(b) + 1)
    for i, char_a in enumerate(a, start=1):
        prev_row, row = row, [i]
        for j, char_b in enumerate(b):
            row.append(
                min(prev_row[j] + (char_a != char_b), prev_row[j + 1] + 1, row[j] + 1)
            )
    return row[-1]


def add_typos(text, rng):
    for _ in range(rng.randrange(3)):
        pos = rng.randrange(len(text) + 1)
        text = (
            text[:pos]
            + rng.choice(["", "A", "É", "😀", "|"])
            + text[pos + rng.randrange(2) :]
        )
    return text


@pytest.mark.parametrize("max_edits", [0, 2, 3])
def test_edit_distance_join_finds_all_matches_for_short_and_long_strings(
    spark, max_edits
):
    rng = random.Random(5)
    long_names = [
        ("AL", "".join(rng.choices("ABCDEF", k=length))) for length in (56, 58, 80)
    ]
    originals = [("A", "B"), ("ANNA", "LEE"), ("ÉLISE", "BANNER"), *long_names]
    left, right = (
        sorted(
            {
                (
                    rng.randrange(2),
                    *(add_typos(part, rng) for part in rng.choice(originals)),
                )
                for _ in range(90)
            }
        )
        for _ in range(2)
    )
    scored_pairs = [
        (a, b, edits(a[1], b[1]) + edits(a[2], b[2]))
        for a, b in product(left, right)
        if a[0] == b[0]
    ]
    dfs = (
        spark.createDataFrame(side, "born int, given string, surname string")
        for side in (left, right)
    )
    result_df = edit_distance_join(*dfs, "born", ["given", "surname"], max_edits)
    assert collect_sorted(result_df) == [
        pair for pair in scored_pairs if pair[2] <= max_edits
    ]


@pytest.mark.parametrize("length", [20, 64])
def test_large_block_avoids_all_pairs_comparison(spark, length):
    df = spark.range(3000).selectExpr(
        "0 AS block", f"left(sha2(string(id), 256), {length}) AS text"
    )
    assert (
        generate_candidate_pairs(
            df, df, block_on_edit_distance("block", ["text"], 2)
        ).count()
        < 4 * 3000
    )


def test_near_date_join_matches_brute_force(spark):
    rows = [
        (name, date(1969, 11, 1) + timedelta(offset))
        for name in "ab"
        for offset in (0, 1, 31, 32, 60, 63, 64, 95, 200)
    ]
    df = spark.createDataFrame(rows, "name string, day date")
    date_diffs = [
        (a, b, abs((a[1] - b[1]).days)) for a, b in product(rows, rows) if a[0] == b[0]
    ]
    assert collect_sorted(near_date_join(df, df, ["name"], "day", 31)) == [
        pair for pair in date_diffs if pair[2] <= 31
    ]


def test_candidate_pairs_combine_blocking_rules_and_ignore_null_keys(spark):
    day = date(2000, 1, 1)
    rows = [
        (1, "a", day),
        (2, "a", day + timedelta(500)),
        (3, None, day),
        (4, "b", None),
        (5, None, None),
    ]
    df = spark.createDataFrame(rows, "id int, name string, day date")
    blocking_rules = block_on_equality("day"), block_on_date_window(
        ["name"], "day", 3, or_on=[date_add("day", 500)]
    )
    pairs = collect_sorted(
        generate_candidate_pairs(df, df, *blocking_rules).distinct(),
        "left.id",
        "right.id",
    )
    assert pairs == [(1, 1), (1, 3), (2, 1), (2, 2), (3, 1), (3, 3)]


def test_tiled_join_matches_plain_join_on_skewed_bucket(spark):
    left_df = spark.range(60).selectExpr("id AS a", "if(id < 40, 0, id) AS bucket")
    right_df = spark.range(50).selectExpr("id AS b", "if(id < 10, 0, id) AS bucket")
    assert collect_sorted(
        tiled_join(left_df, right_df, "bucket", tile_rows=7)
    ) == collect_sorted(left_df.join(right_df, "bucket"), "a", "b")


def trigrams(text):
    return {
        f"_{word}_"[i : i + 3]
        for word in re.findall(r"[^\W\d_]+", text)
        for i in range(len(word))
    }


@pytest.mark.parametrize("threshold", [0.3, 0.7])
def test_trigram_join_matches_brute_force_jaccard_similarity(spark, threshold):
    rng = random.Random(6)
    people = [
        ["".join(rng.choices("ABCDEÉFGHIK", k=rng.randint(5, 9))) for _ in range(2)]
        for _ in range(300)
    ]
    left = {f"{add_typos(given, rng)} {surname}" for given, surname in people} | {
        "12",
        "A_B",
        "A",
    }
    right = {f"{surname}, {given}" for given, surname in people} | {"12", "B 1 A", "A"}
    left_grams, right_grams = (
        {text: trigrams(text) for text in side if trigrams(text)}
        for side in (left, right)
    )
    similarity = {
        (a, b): len(left_grams[a] & right_grams[b])
        / len(left_grams[a] | right_grams[b])
        for a, b in product(left_grams, right_grams)
    }
    expected = {
        (*pair, score) for pair, score in similarity.items() if score >= threshold
    }

    dfs = (
        spark.createDataFrame([(text,) for text in (*side, None)], f"{name} string")
        for name, side in (("a", left), ("b", right))
    )
    assert collect_sorted(trigram_join(*dfs, threshold)) == sorted(expected)


def test_candidate_count_scales_roughly_linearly_with_shared_given_name(spark):
    def count_candidates(num_names):
        rng = random.Random(num_names)
        surnames = [
            "".join(rng.choices(string.ascii_uppercase, k=8)) for _ in range(num_names)
        ]
        rows = [
            (f"ELIZABETH {surname}", is_left)
            for surname in surnames
            for is_left in (True, False)
        ]
        texts_df = spark.createDataFrame(
            rows, "text string, is_left boolean"
        ).withColumn("grams", word_trigrams("text"))
        return prefix_filter_pairs(
            texts_df.selectExpr("*", "xxhash64(grams) AS set_id"), 0.7
        ).count()

    assert count_candidates(5000) < 11 * count_candidates(500)


def test_full_name_match_ranks_above_partial_matches_with_more_mentions(spark):
    partial_matches = [
        (person_id, f"MARY ANN {surname}", 50)
        for person_id, surname in enumerate("AL BO CY DI ED FU".split())
    ]
    people = [
        *partial_matches,
        (7, "SMITH, MARY ANN", 1),
        (8, "MARY ANN SMYTH", 1),
        (9, "MARY LOU JO SMITH", 60),
    ]
    people_df = spark.createDataFrame(people, "person int, name string, mentions int")
    queries_df = spark.createDataFrame(
        [("MARY ANN SMITH",), ("JO MARY",)], "name string"
    )
    assert collect_sorted(
        search_names(people_df, queries_df, 3), "query", "rank", "person", "match"
    ) == [
        ("JO MARY", 1, 9, "same_words"),
        ("JO MARY", 2, 0, "same_word"),
        ("JO MARY", 3, 1, "same_word"),
        ("MARY ANN SMITH", 1, 7, "same_name"),
        ("MARY ANN SMITH", 2, 8, "name_sounds_alike"),
        ("MARY ANN SMITH", 3, 0, "same_words"),
    ]


def test_top_k_results_match_prefix_of_full_ranking(spark):
    rng = random.Random(3)
    words = ["ANN", "ANNE", "SMITH", "SMYTH", "JON", "JOHN", "LEE", "KIM", "RAY", "Q"]
    people = {
        (rng.randrange(80), " ".join(rng.sample(words, rng.randint(1, 5))))
        for _ in range(150)
    }
    people_df = spark.createDataFrame(
        [(*row, row[0] % 7) for row in people], "person int, name string, mentions int"
    )
    queries_df = spark.createDataFrame(
        [(f"{word} {suffix}",) for word in words for suffix in ("", "OTT", "LEE")],
        ["name"],
    )
    assert collect_sorted(search_names(people_df, queries_df, 3)) == collect_sorted(
        search_names(people_df, queries_df, 80).filter("rank <= 3")
    )


def test_search_ranks_by_match_type_then_by_mentions(spark):
    people = [
        (1, "SMITH, CATHERINE A", 1),
        (2, "Kathryn Smyth", 9),
        (3, "JOHN SMITH", 2),
        (4, "ANN SMITH", 5),
        (5, "BO SMYTHE", 50),
        (6, "ZOË O'NEIL", 1),
    ]
    people_df = spark.createDataFrame(people, "person int, name string, mentions int")
    queries_df = spark.createDataFrame(
        [("catherine smith",), ("ONEIL, ZOE",), ("123",), (None,)], "name string"
    )
    expected = [
        ("ONEIL, ZOE", 1, 6, "same_name"),
        ("catherine smith", 1, 1, "same_name"),
        ("catherine smith", 2, 2, "name_sounds_alike"),
        ("catherine smith", 3, 4, "same_word"),
        ("catherine smith", 4, 3, "same_word"),
        ("catherine smith", 5, 5, "word_sounds_alike"),
    ]
    for top_k in (9, 3, 1):
        result_df = search_names(people_df, queries_df, top_k)
        assert collect_sorted(result_df, "query", "rank", "person", "match") == [
            hit for hit in expected if hit[1] <= top_k
        ]


def test_words_without_phonetic_code_do_not_match_each_other(spark):
    people_df = spark.createDataFrame(
        [(1, "WY", 1), (2, "HY", 1)], "person int, name string, mentions int"
    )
    assert collect_sorted(search_names(people_df, None, 5), "query", "person") == [
        ("HY", 2),
        ("WY", 1),
    ]


def test_search_avoids_all_pairs_comparison_for_similar_names(spark):
    # Synthetic names that differ only in the middle name.
    middle_names = map("".join, product("BKLMR", "AO", "FLNRT", "EI", "KMPS"))
    people = [
        (person_id, f"JOHN {middle} SMITH", 1)
        for person_id, middle in enumerate(middle_names)
    ]
    result_df = search_names(
        spark.createDataFrame(people, "person int, name string, mentions int"), None, 2
    )
    assert max_join_output_rows(result_df) < 60 * len(people) < len(people) ** 2 / 5


def test_ranking_matches_brute_force_for_long_names_and_repeated_phonetic_codes(spark):
    # Synthetic names built from groups of phonetically equivalent words.
    groups = [
        "ANN ANNE AN",
        "SMITH SMYTH",
        "JON JOHN",
        "LEE LI",
        "KIM",
        "RAY",
        "OTT",
        "BO",
    ]
    group_by_word = {word: group for group in groups for word in group.split()}
    rng = random.Random(5)
    names = {
        (
            rng.randrange(90),
            " ".join(rng.sample(list(group_by_word), rng.randint(1, 7))),
        )
        for _ in range(160)
    }

    def score_match(query, name):
        words = [sorted(text.split()) for text in (query, name)]
        query_groups, name_groups = (
            sorted(map(group_by_word.get, tokens)) for tokens in words
        )
        full_name_score = (
            4
            if query == name
            else 2 if words[0] == words[1] else int(query_groups == name_groups)
        )
        overlap = min(
            sum(group in name_groups for group in query_groups),
            sum(group in query_groups for group in name_groups),
        )
        return (
            full_name_score,
            overlap,
            len(set(words[0]) & set(words[1])),
            -len(name_groups),
        )

    expected = []
    for query in {name for _, name in names}:
        ranked = sorted(
            (
                (score_match(query, name), person_id % 4, -person_id, name)
                for person_id, name in names
            ),
            reverse=True,
        )
        best_by_person = {}
        for (_, overlap, *_), _, negated_id, name in ranked:
            if overlap:
                best_by_person.setdefault(-negated_id, name)
        expected += [
            (query, rank, *hit)
            for rank, hit in enumerate(list(best_by_person.items())[:3], start=1)
        ]
    people_df = spark.createDataFrame(
        [(*row, row[0] % 4) for row in names], "person int, name string, mentions int"
    )
    assert collect_sorted(
        search_names(people_df, None, 3), "query", "rank", "person", "name"
    ) == sorted(expected)
