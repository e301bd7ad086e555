import random
from collections import Counter

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, raise_error

from casegraph.operators.joins import (
    count_reachable,
    lookup,
    skew_safe_join,
    with_group_size,
)
from casegraph.operators.versions import newest, get_latest_matching_rows
from tests.support.tables import physical_plan, collect_sorted


@pytest.fixture
def small_cluster(spark):
    """Return a session with auto-broadcast disabled and a skew threshold that a few thousand rows exceed."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.shuffle.partitions", "32")
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "16k"
    )
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "16k")
    return session


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_hot_and_null_keys_are_split_without_changing_the_result(small_cluster, how):
    key_expr = "CASE id % 6 WHEN 0 THEN 0 WHEN 1 THEN 0 WHEN 2 THEN 1 WHEN 3 THEN NULL ELSE id END AS key"
    left_df = small_cluster.range(0, 60_000, 1, 8).selectExpr(
        key_expr, "id AS `row.id`"
    )
    right_df = small_cluster.range(0, 60_000).selectExpr(
        "id - id % 2 AS key", "id AS other"
    )
    joined_df = skew_safe_join(left_df, right_df, "key", how)
    assert collect_sorted(joined_df) == collect_sorted(
        left_df.join(right_df, "key", how)
    )
    assert "skew=true" in physical_plan(joined_df)


def test_group_size_uses_aqe_skew_join_on_duplicate_rows_unlike_plain_join(
    small_cluster,
):
    df = small_cluster.range(0, 600_000, 1, 8).selectExpr(
        "if(id % 10 > 0, 0, id) AS key"
    )
    baseline_df = (
        df.join(df.groupBy("key").count(), "key", "left")
        .groupBy("count")
        .agg(F.sum("key"))
    )
    skew_safe_df = (
        with_group_size(df, "key", "count").groupBy("count").agg(F.sum("key"))
    )
    assert sorted(baseline_df.collect()) == sorted(skew_safe_df.collect())
    assert "skew=true" in physical_plan(
        skew_safe_df
    ) and "skew=true" not in physical_plan(baseline_df)


def test_join_is_lazy_regardless_of_input_size(spark):
    failing_df = spark.range(10**9).select(
        raise_error("read too early").cast("bigint").alias("id")
    )
    assert "BroadcastHashJoin" in physical_plan(
        skew_safe_join(failing_df, spark.range(5), "id", "left")
    )
    assert "SortMergeJoin" in physical_plan(
        skew_safe_join(failing_df, spark.range(10**9), "id", "left")
    )


def test_join_key_type_mismatch_raises(spark):
    with pytest.raises(TypeError, match="id"):
        skew_safe_join(spark.range(1), spark.range(1).selectExpr("int(id) AS id"), "id")


def test_lookup_uses_first_match_and_preserves_all_rows(spark):
    df = spark.createDataFrame([("a",), ("a",), ("b",), (None,)], "key string")
    lookup_df = spark.createDataFrame(
        [("a", 2, "late"), ("a", 1, None), (None, 0, "never")],
        "key string, at int, v string",
    )
    assert collect_sorted(lookup(df, lookup_df, "key", "at")) == [
        (None, None, None),
        ("a", 1, None),
        ("a", 1, None),
        ("b", None, None),
    ]


def test_count_reachable_counts_distinct_destinations(spark):
    rng = random.Random(2)
    first_hop = {
        (rng.randrange(40), rng.choice([0, rng.randrange(30)])) for _ in range(150)
    }
    second_hop = {
        (rng.choice([0, rng.randrange(25)]), rng.randrange(50)) for _ in range(150)
    }
    reachable = {
        (src, dst)
        for src, via in first_hop
        for other, dst in second_hop
        if via == other
    }
    expected = sorted(
        {(src, sum(src == other for other, _ in reachable)) for src, _ in reachable}
    )
    hop_dfs = (
        spark.createDataFrame(sorted(hop), "a int, b int")
        for hop in (first_hop, second_hop)
    )
    assert collect_sorted(count_reachable(*hop_dfs, "ends")) == expected


def test_count_reachable_does_not_enumerate_paths_through_shared_hubs(spark):
    # Enumerating paths would take 2.5 billion rows. The hubs overlap by half, and each source also has a unique key.
    src_df = spark.range(50_000)
    dst_df = spark.range(50_000)
    first_hop_df = src_df.selectExpr("id", "explode(array(-1, -2, id))")
    second_hop_df = dst_df.selectExpr("stack(3, -1L, id, -2L, id + 25000, id, id * 2)")
    counts_df = (
        count_reachable(first_hop_df, second_hop_df, "ends")
        .groupBy("ends")
        .agg(F.min("id"), count("*"))
    )
    assert collect_sorted(counts_df) == [(75_000, 0, 37_500), (75_001, 37_500, 12_500)]


def test_count_reachable_handles_mixed_hub_and_low_degree_keys(spark):
    rng = random.Random(3)
    first_hop = {
        (rng.randrange(300), rng.randrange(rng.choice([5, 90]))) for _ in range(800)
    }
    second_hop = {
        (rng.randrange(rng.choice([4, 80])), rng.randrange(150)) for _ in range(700)
    }
    reachable = {
        (src, dst)
        for src, via in first_hop
        for other, dst in second_hop
        if via == other
    }
    hop_dfs = (
        spark.createDataFrame(sorted(hop), "a int, b int")
        for hop in (first_hop, second_hop)
    )
    assert collect_sorted(count_reachable(*hop_dfs, "ends")) == sorted(
        Counter(src for src, _ in reachable).items()
    )


def test_stale_version_is_not_returned_when_latest_version_is_filtered_out(spark):
    rows = [(1, 1, "in"), (1, 2, None), (2, 1, "out"), (2, 2, "in"), (2, 2, "in")]
    extracts_df = spark.createDataFrame(rows, "id int, upsize_ts int, place string")
    assert collect_sorted(newest(extracts_df, "place")) == [(1, None), (2, "in")]
    assert collect_sorted(
        get_latest_matching_rows(extracts_df, col("place") == "in").distinct()
    ) == [(2, 2, "in")]
