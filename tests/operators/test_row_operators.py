import hashlib
import hmac

import pytest
from pyspark.sql.functions import col, md5

from casegraph import Entity, GraphMapping
from casegraph.operators.cleaning import (
    with_columns_evaluated_once,
    explode_list,
    move_bracketed_note,
)
from casegraph.operators.profiling import sketch_keys
from casegraph.operators.redaction import tokenize
from casegraph.operators.rejects import accepted, rejected
from casegraph.operators.row_functions import RowFunction, apply_row_functions
from casegraph.operators.selection import (
    compute_filter_stats,
    route,
    deterministic_sample,
)
from tests.support.tables import physical_plan, collect_sorted


def test_row_with_null_condition_takes_default_route(spark):
    df = spark.createDataFrame([(1,), (2,), (None,)], "n int")
    route_col = route({"small": col("n") < 2, "any": col("n") < 9}, "other")
    assert collect_sorted(df.withColumn("route", route_col)) == [
        (None, "other"),
        (1, "small"),
        (2, "any"),
    ]
    assert collect_sorted(compute_filter_stats(df, col("n") < 2)) == [(3, 1, 1 / 3)]


def test_sample_depends_on_seed_but_not_on_partitioning(spark):
    def collect_sample(num_partitions, seed):
        return collect_sorted(
            deterministic_sample(
                spark.range(0, 5000, 1, num_partitions), "id", 0.1, seed
            )
        )

    assert collect_sample(1, 42) == collect_sample(7, 42) != collect_sample(1, 43)


def test_explodes_lists_and_moves_bracketed_notes(spark):
    df = spark.createDataFrame(
        [("1, 2,", "12 MAIN [CAFE]", "X"), ("", "A [", ""), ("3", "B", "")],
        ["ids", "at", "note"],
    )
    expected_items = [("", 1), ("", 3), (" 2", 2), ("1", 1), ("3", 1)]
    assert (
        collect_sorted(explode_list(df, "ids", "position"), "ids", "position")
        == expected_items
    )
    assert collect_sorted(move_bracketed_note(df, "at", "note"), "at", "note") == [
        ("12 MAIN ", "CAFE], X"),
        ("A ", ""),
        ("B", ""),
    ]


def test_column_evaluated_once_is_not_inlined_into_filters(spark):
    df = with_columns_evaluated_once(
        spark.range(9), digest=md5(col("id").cast("string"))
    ).filter("digest > '2' AND digest < 'a'")
    assert physical_plan(df).count("md5(") == 1


# These are dummy secrets; the second is longer than one SHA-256 block.
@pytest.mark.parametrize("secret", ["made-up", "made-up" * 20])
def test_tokens_are_hmacs_and_secret_is_not_exposed_in_query_plan(spark, secret):
    tokens_df = tokenize(
        spark.createDataFrame([("Zoë",), (None,)], "name string"), ["name"], secret
    )
    assert collect_sorted(tokens_df) == [
        (None,),
        (hmac.new(secret.encode(), "Zoë".encode(), hashlib.sha256).hexdigest(),),
    ]
    plan = tokens_df._jdf.queryExecution().toString()
    assert "made-up" not in plan and "0x" not in plan


def test_rows_are_preserved_when_row_functions_raise_or_return_wrong_type(spark):
    df = spark.createDataFrame(
        [(1, "4"), (2, "x"), (3, "99999999999")], "row_id int, text string"
    ).coalesce(1)
    functions = {
        "number": RowFunction(lambda row: int(row["text"]), ["text"], "int"),
        "digits": RowFunction(
            lambda row: set(row["text"]) if row["row_id"] > 1 else "oops",
            ["row_id", "text"],
            "array<string>",
        ),
    }
    mapped_df = apply_row_functions(df, "notes", functions)
    assert collect_sorted(
        accepted(mapped_df), "row_id", "number", "digits", "failures"
    ) == [
        (1, 4, None, ["digits"]),
        (2, None, ["x"], ["number"]),
        (3, None, ["9"], ["number"]),
    ]
    failures = collect_sorted(
        rejected(mapped_df), "reject.source_row", "reject.field", "reject.text"
    )
    assert [failure[:2] for failure in failures] == [
        ("1", "digits"),
        ("2", "number"),
        ("3", "number"),
    ]
    assert failures[1][2].startswith("ValueError: invalid literal")

    graph = GraphMapping(
        "notes", [Entity("notes", "row_id", columns=["number", "digits"])]
    ).apply(mapped_df)
    assert collect_sorted(graph.rows.dropna(subset="value"), "id", "value") == [
        ("1", "4"),
        ("2", "x"),
        ("3", "9"),
    ]
    assert graph.rejects.count() == 3


def test_key_sketches_stay_within_error_bounds_at_high_cardinality(spark):
    key_expr = "CASE WHEN id % 100 = 0 THEN ' hot' WHEN id % 1000 BETWEEN 1 AND 4 THEN 'warm' ELSE string(id) END"
    df = spark.range(0, 400_000, 1, 8).selectExpr(
        f"{key_expr} AS key", "if(id % 2 = 0, ' ', NULL) AS unused"
    )
    key_stats, unused_stats = collect_sorted(sketch_keys(df, ["key", "unused"]))
    assert (
        key_stats[1] == 400_000
        and key_stats[2] == pytest.approx(394_402, rel=0.05)
        and key_stats[3] == ["hot"]
    )
    assert unused_stats == ("unused", 0, 0, [])
