"""Similarity joins for fuzzy string matching without a cross join."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_intersect,
    broadcast,
    ceil,
    col,
    collect_set,
    count,
    datediff,
    explode,
    expr,
    ifnull,
    levenshtein,
    lit,
    pmod,
    posexplode_outer,
    regexp_extract_all,
    regexp_replace,
    sequence,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
)

from casegraph.folders import materialize
from casegraph.functions.text import Cell, column
from casegraph.operators.blocking import (
    Blocking,
    block_on_date_window,
    block_on_edit_distance,
)
from casegraph.operators.joins import skew_safe_join, with_group_size

TILE_ROWS = 2_000

_TILE_SLOTS = 1 << 20
_EPSILON = 1e-9


def tiled_join(
    left: DataFrame, right: DataFrame, bucket_col: str, tile_rows: int = TILE_ROWS
) -> DataFrame:
    """Inner join on a blocking key, salting skewed buckets to spread them across tasks.

    AQE detects skew by input bytes, but a bucket's cost is the product of its left and right row counts.
    The left rows of a skewed bucket are therefore salted into tiles, and its right rows are replicated to each tile.

    Bucket sizes are computed once, and skewed buckets are hashed into a table of at most ``_TILE_SLOTS`` rows that is
    broadcast to both sides. A bucket that collides with a skewed one is also salted, which does not affect the result.
    """
    slot = pmod(xxhash64(bucket_col), _TILE_SLOTS).alias("_slot")
    tile_counts_df = left.groupBy(bucket_col).agg(
        ceil(count("*") / tile_rows).alias("_tiles")
    )
    skewed_slots_df = broadcast(
        tile_counts_df.filter("_tiles > 1")
        .groupBy(slot)
        .agg(F.max("_tiles").alias("_tiles"))
    )
    left_slots_df, right_slots_df = (
        df.select("*", slot).join(skewed_slots_df, "_slot", "left")
        for df in (left, right)
    )
    num_tiles = ifnull("_tiles", lit(1))
    salted_df = left_slots_df.withColumn(
        "_tile",
        when(num_tiles > 1, pmod(xxhash64(*left.columns), num_tiles)).otherwise(0),
    )
    replicated_df = right_slots_df.withColumn(
        "_tile", explode(sequence(lit(0), num_tiles - 1))
    ).drop("_slot", "_tiles")
    return (
        salted_df.drop("_slot", "_tiles")
        .join(replicated_df.hint("merge"), [bucket_col, "_tile"])
        .drop(bucket_col, "_tile")
    )


def generate_candidate_pairs(
    left: DataFrame, right: DataFrame, *blockings: Blocking
) -> DataFrame:
    """Return candidate pairs as ``left, right`` structs, with one row per blocking key that the pair shares."""

    def explode_blocking_keys(df: DataFrame, side: str) -> DataFrame:
        keys = posexplode_outer(
            array(*(getattr(blocking, side) for blocking in blockings))
        ).alias("_at", "_keys")
        key_arrays_df = df.select(struct(*map(column, df.columns)).alias(side), keys)
        exploded_df = key_arrays_df.select(
            side, "_at", explode(array_distinct("_keys")).alias("_key")
        )
        return exploded_df.select(side, xxhash64("_at", "_key").alias("_bucket"))

    return tiled_join(
        explode_blocking_keys(left, "left"),
        explode_blocking_keys(right, "right"),
        "_bucket",
    )


def total_edit_distance(text_cols: Sequence[str], max_edits: int) -> Column:
    """Sum the Levenshtein distances between ``text_cols`` of ``left`` and ``right``; null if above ``max_edits``."""
    distances = (
        levenshtein(col("left")[name], col("right")[name], max_edits)
        for name in text_cols
    )
    # levenshtein returns -1 when the threshold is exceeded; pmod maps that to max_edits + 1.
    total = sum(pmod(distance, max_edits + 2) for distance in distances)
    return when(total <= max_edits, total)


def edit_distance_join(
    left: DataFrame,
    right: DataFrame,
    block_col: str,
    text_cols: Sequence[str],
    max_edits: int,
) -> DataFrame:
    """Return all pairs that match on ``block_col`` and whose ``text_cols`` differ by at most ``max_edits`` in total.

    Both inputs must be deduplicated. The result has ``left, right`` (structs) and ``edits``. Distances are computed
    only for pairs that share a segment, regardless of block size or string length.
    """
    candidates_df = generate_candidate_pairs(
        left, right, block_on_edit_distance(block_col, text_cols, max_edits)
    )
    return (
        candidates_df.withColumn("edits", total_edit_distance(text_cols, max_edits))
        .dropna(subset="edits")
        .distinct()
    )


def near_date_join(
    left: DataFrame, right: DataFrame, on: Sequence[str], date_col: str, max_days: int
) -> DataFrame:
    """Return ``left, right, day_gap`` for all pairs with equal ``on`` columns and dates at most ``max_days`` apart."""
    day_gap = F.abs(datediff(col("left")[date_col], col("right")[date_col]))
    return (
        generate_candidate_pairs(
            left, right, block_on_date_window(on, date_col, max_days)
        )
        .filter(day_gap <= max_days)
        .withColumn("day_gap", day_gap)
    )


def word_trigrams(text: Cell) -> Column:
    """Return the sorted, distinct character trigrams of the text's words, padding each word with ``_`` at both ends."""
    padded = regexp_replace(column(text), r"\P{L}*+(\p{L}++)\P{L}*+", "_$1_")
    trigrams = regexp_extract_all(padded, lit(r"(?=([_\p{L}]\p{L}[_\p{L}]))."), 1)
    return sort_array(array_distinct(trigrams))


def trigram_join(left: DataFrame, right: DataFrame, threshold: float) -> DataFrame:
    """Join two single-column DataFrames where their ``word_trigrams`` have Jaccard ``similarity >= threshold``."""
    left_col = left.columns[0]
    right_col = right.columns[0]
    combined_df = left.select(left_col, lit(True)).union(
        right.select(right_col, lit(False))
    )
    distinct_df = (
        combined_df.toDF("text", "is_left")
        .filter(col("text").rlike(r"\p{L}"))
        .distinct()
    )
    trigrams_df = materialize(
        distinct_df.withColumn("grams", word_trigrams("text")).withColumn(
            "set_id", xxhash64("grams")
        )
    )

    left_grams_df = trigrams_df.filter("is_left").selectExpr(
        "text AS left_text", "grams AS left_grams", "set_id AS left_set_id"
    )
    right_grams_df = trigrams_df.filter("NOT is_left").selectExpr(
        "text", "grams", "set_id AS right_set_id"
    )
    intersection_size = size(array_intersect("left_grams", "grams"))
    similarity = intersection_size / (
        size("left_grams") + size("grams") - intersection_size
    )
    # The Hamming distance between two fingerprints is a lower bound on the size of the sets' symmetric difference.
    # This bound prunes nearly all false positives inside the join, before the next shuffle.
    max_difference = (col("left_size") + col("right_size")) * (
        (1 - threshold) / (1 + threshold)
    ) + _EPSILON
    difference_lower_bound = expr(
        "greatest(bit_count(left_bits ^ right_bits), abs(left_size - right_size))"
    )
    candidates_df = (
        prefix_filter_pairs(trigrams_df, threshold)
        .filter(difference_lower_bound <= max_difference)
        .select("left_set_id", "right_set_id")
    )
    pairs_df = skew_safe_join(
        skew_safe_join(candidates_df.distinct(), left_grams_df, "left_set_id"),
        right_grams_df,
        "right_set_id",
    )
    scored_df = pairs_df.select("left_text", "text", similarity).toDF(
        left_col, right_col, "similarity"
    )
    return scored_df.filter(col("similarity") >= threshold)


def prefix_filter_pairs(trigrams_df: DataFrame, threshold: float) -> DataFrame:
    """Pair the left and right sets in ``trigrams_df`` (``is_left, set_id, grams``) sharing two of their rarest grams.

    Similar sets can differ by only a bounded number of grams. With grams sorted by ascending frequency, the first two
    shared grams must therefore be in a short prefix of each set (Wang, Li and Feng, "Can we beat the prefix filtering?",
    2012). There are no false negatives, and the frequent grams of common names sort too late to generate candidates.
    """
    exploded_df = trigrams_df.select(
        "is_left", "set_id", explode("grams").alias("gram")
    )
    min_overlap_sql = f"ceil(size(grams) * {threshold}D - {_EPSILON})"
    prefixes_df = materialize(
        with_group_size(
            exploded_df.withColumn("gram", xxhash64("gram")), "gram", "uses"
        )
        .groupBy("is_left", "set_id")
        .agg(sort_array(collect_set(struct("uses", "gram")))["gram"].alias("grams"))
        .selectExpr(
            "is_left",
            "set_id",
            "size(grams) AS size",
            "aggregate(grams, 0L, (bits, gram) -> bits ^ shiftleft(1L, int(gram & 63))) AS bits",
            f"slice(grams, 1, int(size(grams) - {min_overlap_sql} + 2)) AS rarest",
            # If one shared gram can meet the threshold, also pair each gram with itself.
            f"int({min_overlap_sql} < 2) AS with_itself",
        )
    )

    def explode_buckets(side: str, condition: str) -> DataFrame:
        aliased_cols = (
            f"{name} AS {side}_{name}" for name in ("set_id", "size", "bits")
        )
        pair_hashes_sql = "transform(rarest, (one, at) -> transform(slice(rarest, 1, at + with_itself), it -> xxhash64(one, it)))"
        return prefixes_df.filter(condition).selectExpr(
            *aliased_cols, f"explode(flatten({pair_hashes_sql})) AS bucket"
        )

    return tiled_join(
        explode_buckets("left", "is_left"),
        explode_buckets("right", "NOT is_left"),
        "bucket",
    )
