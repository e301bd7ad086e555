import random

from pyspark.sql.functions import col, lit, spark_partition_id

from casegraph.operators.running import (
    max_before,
    min_after,
    nearest_join,
    sum_before,
    with_running_aggregates,
)
from casegraph.sources.literals import literal_table
from tests.support.tables import collect_sorted


def test_running_aggregates_carry_across_range_buckets(spark):
    rng = random.Random(1)
    sort_keys = {(rng.choice("aab"), rng.randrange(-80, 80)) for _ in range(120)}
    rows = sorted(
        (*sort_key, rng.choice([None, None, rng.randrange(99)]))
        for sort_key in sort_keys
    )

    def compute_expected(key, position):
        before, after = (
            [
                v
                for k, other, v in rows
                if k == key and (other - position) * sign > 0 and v is not None
            ]
            for sign in (-1, 1)
        )
        return sum(before), max(before, default=None), min(after, default=None)

    df = literal_table(spark, rows, "key string, at int, value long")
    value_col = col("value")
    aggregates = {
        "sum": sum_before(value_col),
        "greatest": max_before(value_col),
        "least": min_after(value_col),
    }
    assert collect_sorted(
        with_running_aggregates(df, ["key"], "at", 7, **aggregates)
    ) == [(*row, *compute_expected(*row[:2])) for row in rows]


def test_nearest_join_matches_brute_force_search(spark):
    rng = random.Random(2)
    anchors = [
        (rng.choice(["a", "b", None]), rng.randrange(200), anchor_id)
        for anchor_id in range(60)
    ]
    rows = [
        (row_id, rng.choice(["a", "b", "c", None]), rng.randrange(-9, 209))
        for row_id in range(300)
    ]

    def find_neighbours(key, position):
        matches = sorted(anchor[1:] for anchor in anchors if key and anchor[0] == key)
        preceding = max(
            (anchor for anchor in matches if anchor[0] < position),
            key=lambda anchor: anchor[0],
            default=None,
        )
        return (
            preceding,
            next((x for x in matches if x[0] == position), None),
            next((x for x in matches if x[0] > position), None),
        )

    left_df = literal_table(spark, rows, "row int, key string, at int")
    dfs = left_df, literal_table(spark, anchors, "key string, at int, n int")
    assert collect_sorted(nearest_join(*dfs, ["key"], "at", 10)) == [
        (*row, *find_neighbours(*row[1:])) for row in rows
    ]


def test_hot_key_is_sorted_across_multiple_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    df = session.range(40_000).selectExpr("id % 1 AS key", "id")
    counts_df = with_running_aggregates(
        df, ["key"], "id", 100, earlier=sum_before(lit(1))
    ).filter("earlier = id")
    partition_sizes = [
        size for _, size in counts_df.groupBy(spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 40_000 and max(partition_sizes) < 10_000
