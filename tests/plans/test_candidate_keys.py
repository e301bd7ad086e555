import random
from collections import defaultdict
from itertools import combinations, product
from pathlib import Path

import pytest

from casegraph.operators.unique_columns import (
    as_cell_rows,
    expand_frontier,
    find_minimal_keys,
)
from casegraph.plans.quality.deliveries import candidate_keys_discover
from casegraph.session import UsageError
from casegraph.sources.feeds import FEED_COLUMNS
from casegraph.sources.literals import literal_table
from tests.support.expected import SQL_STATEMENTS, expected_rows
from tests.support.tables import collect_sorted, track_scratch_reads


def is_unique_key(rows, columns):
    return len({tuple(row[pos - 1] for pos in columns) for row in rows}) == len(rows)


def brute_force_keys(rows):
    """Return ``(key, incomplete, suggested)`` for each minimal key by checking every column combination."""
    rows, keys = set(rows), []
    positions = range(1, len(next(iter(rows))) + 1)
    for columns in (
        set(subset) for size in positions for subset in combinations(positions, size)
    ):
        if not any(key <= columns for key in keys) and is_unique_key(rows, columns):
            keys.append(columns)
    ranked = sorted(
        (
            len(key),
            sum(not all(row[pos - 1] for pos in key) for row in rows),
            sorted(key),
        )
        for key in keys
    )
    return [
        (key, incomplete, rank == 0) for rank, (_, incomplete, key) in enumerate(ranked)
    ]


def test_minimal_key_search_matches_brute_force(spark):
    rng = random.Random(1)
    tables = {"one row": [("a", None, "")] * 2}
    for i in range(25):
        domains = [
            [None, "", "a", "A", "b", "c"][: rng.randint(1, 6)]
            for _ in range(rng.randint(1, 9))
        ]
        tables[f"t{i}"] = [
            tuple(map(rng.choice, domains)) for _ in range(rng.randint(2, 60))
        ]
    records = [(name, list(row)) for name, rows in tables.items() for row in rows]
    keys_df = find_minimal_keys(
        literal_table(spark, records, "source string, cells array<string>").repartition(
            4
        )
    )
    assert collect_sorted(keys_df) == sorted(
        (name, *key) for name, rows in tables.items() for key in brute_force_keys(rows)
    )


def collect_minimal_keys(spark, tables):
    records = [(name, list(row)) for name, rows in tables.items() for row in rows]
    return collect_sorted(
        find_minimal_keys(
            literal_table(spark, records, "source string, cells array<string>")
        )
    )


def test_table_with_resolved_keys_is_skipped_in_later_passes(spark, monkeypatch):
    rows_read = track_scratch_reads(
        spark, monkeypatch, "casegraph.operators.unique_columns"
    )
    chain = [(str(i // 2), str((i + 1) // 2)) for i in range(500)]
    keys = collect_minimal_keys(
        spark, {"chain": chain, "cube": list(product("ab", repeat=3))}
    )
    assert keys == [("chain", [1, 2], 0, True), ("cube", [1, 2, 3], 0, True)]
    # Five scans of the chain table: two to encode it, two in its only search pass, and one to count incomplete rows.
    assert rows_read.value // len(chain) == 5


def test_candidates_are_still_validated_when_counterexamples_are_capped(
    spark, monkeypatch
):
    monkeypatch.setattr("casegraph.operators.unique_columns.REFUTATIONS_PER_SET", 2)
    near_duplicates = [
        tuple(f"{pair}{suffix * (i == pair)}" for i in range(6))
        for pair in range(1, 6)
        for suffix in ("", "*")
    ]
    assert collect_minimal_keys(spark, {"twins": near_duplicates}) == [
        ("twins", [2, 3, 4, 5, 6], 0, True)
    ]


def test_distinguishes_null_from_empty_and_ignores_duplicates_and_null_sources(spark):
    rows = [(None, "a"), ("", "a"), (None, None), (None, None)]
    assert collect_minimal_keys(spark, {"odd": rows, None: rows}) == [
        ("odd", [1, 2], 3, True)
    ]


def test_supports_wide_tables_with_mixed_column_types(spark):
    constant_cols = (f"DATE '2020-01-01' AS `c.{i}`" for i in range(68))
    df = spark.range(12).selectExpr(
        "id % 3 AS first", *constant_cols, "id % 4 = 0 AS flag", "id DIV 3 AS last"
    )
    assert collect_sorted(find_minimal_keys(as_cell_rows(df, "wide")), "key") == [
        ([1, 71],)
    ]


def test_exceeding_max_candidates_raises():
    with pytest.raises(UsageError, match="max_candidates"):
        expand_frontier(
            [1 << bit for bit in range(20)],
            [3 << bit for bit in range(0, 20, 2)],
            room=1000,
        )


def test_discovers_all_sample_feed_keys_and_exports_catalog_stubs(
    spark, sample_tables, store
):
    rows_by_feed = defaultdict(set)
    keys_by_feed = defaultdict(list)
    trimmed_rows_sql = (
        f"SELECT feed, [trimmed(c) FOR c IN cells] FROM ({SQL_STATEMENTS['data_rows']})"
    )
    for feed, cells in expected_rows(sample_tables, trimmed_rows_sql):
        rows_by_feed[feed].add(tuple(cells))
    for row in candidate_keys_discover(
        spark, sample_tables, store.folder.location
    ).collect():
        key = list(map(int, row.positions.split(",")))
        keys_by_feed[row.feed].append((key, row.incomplete, row.suggested))
        assert row.headers == [
            FEED_COLUMNS[row.feed][pos - 1] for pos in key
        ] and is_unique_key(rows_by_feed[row.feed], key)
        assert not any(
            is_unique_key(rows_by_feed[row.feed], subset)
            for subset in combinations(key, len(key) - 1)
        )
    assert keys_by_feed.keys() == rows_by_feed.keys()
    for feed in (feed for feed in rows_by_feed if len(FEED_COLUMNS[feed]) <= 12):
        assert sorted(keys_by_feed[feed]) == sorted(
            brute_force_keys(rows_by_feed[feed])
        )

    (stub,) = Path(
        store.snapshot().export_path("catalog_stubs"), "feed=photo_index"
    ).glob("part-*")
    assert "  key: [photo_index.ImageID, photo_index.IndexID]\n" in stub.read_text()


def test_empty_source_returns_no_keys(spark, source):
    assert candidate_keys_discover(spark, source.path).collect() == []
