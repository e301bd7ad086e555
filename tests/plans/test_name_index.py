import random
import re
import unicodedata
from collections import defaultdict
from functools import cache
from itertools import product

import pyarrow.parquet as pq

from casegraph.functions.phonetics import metaphone
from casegraph.operators.sound_index import SALT_BUCKETS, PhoneticIndex
from casegraph.plans.linking.name_index import (
    INDEXED_TABLES,
    logged_name_searches,
    metaphone_name_index,
)
from casegraph.plans.linking.names import phonetic_names
from casegraph.sources.literals import literal_table
from tests.support.tables import (
    max_join_output_rows,
    physical_plan,
    evaluate_column_function,
    collect_sorted,
)

# Reference Metaphone in its standard form: apply the first matching rule at each position.
PHONETIC_PREFIX_RULES = {
    "KN": "N",
    "GN": "N",
    "PN": "N",
    "AE": "E",
    "WR": "R",
    "WH": "W",
    "X": "S",
}
PHONETIC_RULES = {
    "SCH": "SK",
    "CH|SH|TCH|C(?=IA)|[ST](?=I[AO])": "X",
    "S?C(?=[EIY])|Z": "S",
    "D?G(?=[EIY])": "J",
    "GH(?=[^AEIOU])|G(?=N$|NED$)": "",
    "CK|C|GH|G|Q": "K",
    **{"TH": "0", "D": "T", "PH|V": "F", "X": "KS"},
    "[HWY](?![AEIOU])|(?!^)[AEIOU]": "",
}


@cache
def sound_of(word):
    word = re.sub(
        f"^({'|'.join(PHONETIC_PREFIX_RULES)})",
        lambda match: PHONETIC_PREFIX_RULES[match[0]],
        re.sub(r"([^C])\1+", r"\1", word),
    )
    pattern = "|".join(f"({rule})" for rule in PHONETIC_RULES)
    replacements = list(PHONETIC_RULES.values())
    return re.sub(
        pattern,
        lambda match: replacements[match.lastindex - 1],
        re.sub("MB$", "M", word),
    )


def tokenize_name(text):
    normalized = re.sub(
        "['̀-ͯ]", "", unicodedata.normalize("NFD", (text or "").upper())
    )
    return {
        token for token in re.findall(r"[^\W\d_]{2,}", normalized) if sound_of(token)
    }


def brute_force_name_search(queries, names, top_k):
    encoded_names = [
        (row[:2], tokens := tokenize_name(row[2]), set(map(sound_of, tokens)))
        for row in names
    ]
    for query_id, text in queries:
        query_tokens, scores = tokenize_name(text), defaultdict(list)
        query_codes = set(map(sound_of, query_tokens))
        for entity, tokens, codes in encoded_names:
            if not query_codes.isdisjoint(codes):
                scores[entity].append(
                    (
                        -len(query_codes & codes),
                        -len(set(map(sound_of, query_tokens & tokens))),
                    )
                )
        ranked = sorted(
            (min(entity_scores), entity) for entity, entity_scores in scores.items()
        )[:top_k]
        yield from (
            (query_id, rank, *entity, -score[0], -score[1])
            for rank, (score, entity) in enumerate(ranked, start=1)
        )


def create_names_df(spark, rows):
    return literal_table(spark, rows, "set_name string, id string, name string")


def test_metaphone_matches_left_to_right_reference(spark):
    rng = random.Random(1)
    fragments = [*"ABCDEGHIKMNOPQRSTVWXYZ", "GH", "SC", "IA", "NED", "CC", "MB"]
    words = {"".join(letters) for letters in product(fragments, repeat=3)}
    words |= {
        "".join(rng.choices(fragments, k=rng.randint(1, 8))) for _ in range(30_000)
    }
    assert evaluate_column_function(spark, metaphone, words) == {
        word: sound_of(word) for word in words
    }


def test_new_session_adds_names_idempotently_and_searches_without_shuffling_index(
    spark, tmp_path
):
    # Synthetic names, skewed so that most entities share the same one.
    initial_rows = [("a", f"{i:03}", "JOHN SMITH") for i in range(400)]
    initial_rows += [("a", "z", "Zoë O'Neil"), ("b", "1", "WY")]
    new_rows = [
        ("a", "z", "ZOE SMYTHE"),
        ("b", "2", "SMYTH, JON"),
        ("a", "007", "JOHN SMITH"),
        ("b", None, "NO ID"),
    ]
    PhoneticIndex(spark, str(tmp_path / "it's here"), buckets=5).add(
        create_names_df(spark, initial_rows)
    )
    for table in spark.catalog.listTables(pattern="casegraph_*"):
        spark.sql(f"DROP TABLE {table.name}")

    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    index = PhoneticIndex(session, str(tmp_path / "it's here"))
    for _ in range(2):
        index.add(create_names_df(session, new_rows))
    names = initial_rows + new_rows[:-1]
    expected_entries = {
        (*row[:2], token, sound_of(token))
        for row in names
        for token in tokenize_name(row[2])
    }
    assert collect_sorted(index.entries()) == sorted(expected_entries)

    queries = [
        "jon smyth",
        "Smith",
        "zoë oneil and others",
        "ONEIL SMYTHE",
        "???",
        None,
    ]
    result_df = index.search(literal_table(session, zip(queries), "text string"), 3)
    assert collect_sorted(result_df) == sorted(
        brute_force_name_search(zip(queries, queries), names, 3)
    )

    plan = physical_plan(
        index.leaders(literal_table(session, [["SM0"]], "key string"), 3)
    )
    assert (
        "Bucketed: true" in plan
        and "Exchange" not in plan[plan.rindex("Window ") : plan.index("FileScan")]
    )
    stored_df = session.read.parquet(str(tmp_path / "it's here")).filter("key = 'SM0'")
    assert stored_df.select("lane").distinct().count() == SALT_BUCKETS


def test_long_name_uses_linear_storage_and_is_fully_searchable(spark, tmp_path):
    tokens = [
        "".join(letters) for letters in product("BKLMR", "AO", "FLNRT", "EI", "KMPS")
    ]
    names = [
        ("a", "long", " ".join(tokens)),
        ("a", "short", " ".join(tokens[:4])),
        ("a", "other", "JOHN SMITH"),
    ]
    index = PhoneticIndex(spark, str(tmp_path / "index"), buckets=2)
    index.add(create_names_df(spark, names))
    assert spark.read.parquet(str(tmp_path / "index")).filter(
        "id = 'long'"
    ).count() <= 2 * len(tokens)
    queries = [
        tokens[0],
        " ".join(tokens[:3]),
        " ".join(tokens[2:40:3]),
        f"{tokens[99]} SMITH {tokens[200]}",
    ]
    result_df = index.search(literal_table(spark, zip(queries), "text string"), 3)
    assert collect_sorted(result_df) == sorted(
        brute_force_name_search(zip(queries, queries), names, 3)
    )


def test_search_avoids_join_explosion_on_common_names(spark, tmp_path):
    # Synthetic names that differ only in the middle name.
    texts = [
        f"JOHN {''.join(letters)} SMITH"
        for letters in product("BKLMR", "AO", "FLNRT", "EI", "KMPS")
    ]
    texts += [
        "JON JOHN BAFEK BOFIK SMYTH",
        "JOHN KALEM MONIP RATES LOFIS SMYTH",
        "JON KALEM MONIP RATES LAFIS SMYTH",
    ]
    names = [("a", f"{i:03}", text) for i, text in enumerate(texts)]
    index = PhoneticIndex(spark, str(tmp_path / "index"), buckets=2)
    index.add(create_names_df(spark, names))
    result_df = index.search(literal_table(spark, zip(texts), "text string"), 2)
    assert max_join_output_rows(result_df) < 60 * len(texts) < len(texts) ** 2 / 5
    assert collect_sorted(result_df) == sorted(
        brute_force_name_search(zip(texts, texts), names, 2)
    )


def test_logged_searches_use_index_and_match_brute_force(
    spark, sample_tables, source, store
):
    names = set(
        collect_sorted(
            phonetic_names(spark, sample_tables, INDEXED_TABLES), "person.*", "name"
        )
    )
    entries_df = metaphone_name_index(spark, sample_tables, store.folder.location)
    assert collect_sorted(entries_df) == sorted(
        {
            (*row[:2], token, sound_of(token))
            for row in names
            for token in tokenize_name(row[2])
        }
    )

    searches = pq.read_table(f"{sample_tables}/name_searches.parquet")
    pq.write_table(searches, source.folder / "name_searches.parquet")
    queries = {row["search_id"]: row["search_text"] for row in searches.to_pylist()}
    matched = list(brute_force_name_search(queries.items(), names, 5))
    unmatched = [
        (search_id, *[None] * 5)
        for search_id in queries.keys() - {row[0] for row in matched}
    ]
    assert collect_sorted(
        logged_name_searches(spark, source.path, store.folder.location)
    ) == sorted(matched + unmatched)


def test_empty_tables_produce_empty_index(spark, source):
    assert logged_name_searches(spark, source.path).collect() == []
