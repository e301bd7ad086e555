import random

from casegraph import RecordMapping
from casegraph.operators.records import (
    every,
    first,
    greatest,
    last,
    least,
    row_count,
    latest_rows_by_key,
)
from tests.support.tables import physical_plan, collect_sorted

SCHEMA = "row_id int, name string, value string"


def mapping_with_all_policies():
    policies = {
        policy.__name__: policy("value")
        for policy in (every, first, last, least, greatest)
    }
    return RecordMapping("things", {"name": "name"}, {**policies, "rows": row_count()})


def brute_force_records(rows):
    records = []
    for name in sorted({name for _, name, _ in rows if name}):
        values = [value for _, row_name, value in sorted(rows) if row_name == name]
        cleaned = [value.strip() for value in values if value and value.strip()] or [
            None
        ]
        records.append(
            (
                name,
                sorted(set(cleaned) - {None}),
                cleaned[0],
                cleaned[-1],
                min(cleaned),
                max(cleaned),
                len(values),
            )
        )
    return records


def test_policies_match_brute_force_for_full_and_incremental_merges(spark, store):
    rng = random.Random(1)
    rows = [
        (row_id, rng.choice([*"abcdefgh", None]), rng.choice([*"xyz", " x", "", None]))
        for row_id in range(40)
    ]
    rows.append((40, "only_blanks", " "))
    assert collect_sorted(
        mapping_with_all_policies().apply(spark.createDataFrame(rows, SCHEMA)).rows
    ) == brute_force_records(rows)

    rng.shuffle(rows)
    for batch in (rows[:5], rows[5:30], rows[30:]):
        store.merge(
            "stage",
            mapping_with_all_policies().apply(spark.createDataFrame(batch, SCHEMA)),
        )
    assert collect_sorted(store.read("things")) == brute_force_records(rows)
    store.compact("things")
    assert collect_sorted(store.read("things")) == brute_force_records(rows)


def test_row_with_incomplete_composite_key_is_rejected_with_its_values(spark):
    mapping = RecordMapping("things", {"name": "name", "value": "value"}, source="list")
    mapped = mapping.apply(
        spark.createDataFrame([(1, "a", "x"), (2, "a", " "), (3, "a", " ")], SCHEMA)
    )
    assert collect_sorted(mapped.rows) == [("a", "x")]
    assert collect_sorted(mapped.rejects) == [
        ("list", row_id, "things", "value", "missing_id", '{"name":"a"}')
        for row_id in "23"
    ]


def test_latest_row_overwrites_older_values_with_null(spark):
    df = spark.createDataFrame(
        [(2, "a", None), (1, "a", "old"), (1, "b", " kept ")], SCHEMA
    )
    assert collect_sorted(
        latest_rows_by_key(df, "things", ["name"], "row_id").rows
    ) == [("a", 2, None), ("b", 1, " kept ")]


def test_merge_uses_partial_aggregation_and_one_shuffle(spark):
    plan = physical_plan(
        mapping_with_all_policies()
        .apply(spark.createDataFrame([(1, "a", "x")], SCHEMA))
        .frame
    )
    assert plan.count("Exchange") == 1 and "partial_" in plan and "Window" not in plan
