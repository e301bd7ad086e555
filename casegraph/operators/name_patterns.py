"""Index keys that encode the exact overlap between two names, so a search can skip pairwise comparison.

A *pattern* is a subset of a name's words with distinct phonetic codes, each represented by its code or its spelling.
Every name with a pattern matches a query with that pattern at least that well, and the largest pattern two names
share is their full overlap. A search therefore needs only the top few names per pattern, however many have it.

A name of ``n`` words has ``3 ** n - 1`` patterns, so a *long* name gets only single-word patterns and is
compared in full with the names that share more than one word with it.
"""

from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import array, col, dense_rank, explode, size, transform, when

from casegraph.folders import materialize
from casegraph.operators.joins import skew_safe_join

MAX_PATTERN_WORDS = 5
RESULTS_PER_TASK = 100_000


def is_long_name(words_col: str) -> Column:
    """Return whether a name has too many words to enumerate all its patterns."""
    return size(words_col) > MAX_PATTERN_WORDS


def patterns(names: DataFrame, *keep_cols: str) -> DataFrame:
    """Return a row per pattern: ``keep_cols``, ``key``, word count (``sounds``) and exact word count (``spelled``).

    ``names`` must have a ``words`` column, a sorted array of ``sound, word`` structs.
    """
    positions = range(MAX_PATTERN_WORDS)
    parts = when(
        is_long_name("words"), transform("words", lambda word: array(word))
    ).otherwise(array("words"))
    exploded = (
        names.filter("size(words) > 0")
        .select(*keep_cols, explode(parts).alias("_part"))
        .selectExpr(
            *keep_cols,
            "int(pow(3, size(_part))) AS _choices",
            *(f"get(_part, {i}).sound AS _sound{i}" for i in positions),
            *(f"'=' || get(_part, {i}).word AS _word{i}" for i in positions),
        )
    )
    # _choice has one base-3 digit per word: 0 = omitted, 1 = phonetic code, 2 = exact spelling.
    digits = [f"(_choice DIV {3**i} % 3)" for i in positions]
    token_exprs = (
        f"CASE {digits[i]} WHEN 1 THEN _sound{i} WHEN 2 THEN _word{i} END"
        for i in positions
    )
    duplicate_conditions = (
        f"{digits[i]} * {digits[j]} > 0 AND _sound{i} = _sound{j}"
        for i, j in combinations(positions, 2)
    )
    candidates = exploded.selectExpr(
        "*", "explode(sequence(1, _choices - 1)) AS _choice"
    )
    return candidates.filter(f"NOT ({' OR '.join(duplicate_conditions)})").selectExpr(
        *keep_cols,
        f"concat_ws(' ', {', '.join(token_exprs)}) AS key",
        f"{' + '.join(f'int({digit} > 0)' for digit in digits)} AS sounds",
        f"{' + '.join(f'int({digit} = 2)' for digit in digits)} AS spelled",
    )


def explode_shared_keys(
    names: DataFrame, keys: DataFrame, other_keys: DataFrame
) -> DataFrame:
    """Join each name to each ``key`` it shares with ``other_keys``. The first column of ``keys`` is the name's id.

    A long name has many keys, so keys are filtered first to avoid copying its words to keys with no match.
    """
    shared_keys = skew_safe_join(
        keys, other_keys.select("key").distinct().hint("merge"), "key", "left_semi"
    )
    return materialize(skew_safe_join(shared_keys, names, keys.columns[0]))


def top_n_per_group(
    df: DataFrame, top_n: int, group_cols: list[str], *order_cols: str
) -> DataFrame:
    """Keep the rows in the first ``top_n`` dense ranks of each group. Other rows are pruned before the shuffle."""
    rank = dense_rank().over(Window.partitionBy(group_cols).orderBy(*order_cols))
    return df.withColumn("_place", rank).filter(col("_place") <= top_n).drop("_place")


def repartition_by_query(hits: DataFrame, num_results: int) -> DataFrame:
    """Repartition hits by query id (``number``) into enough partitions for ``num_results`` results.

    Hits compress so well that a partition sized by bytes would be many times larger in memory.
    """
    num_partitions = max(
        hits.sparkSession.sparkContext.defaultParallelism,
        num_results // RESULTS_PER_TASK + 1,
    )
    return hits.repartition(num_partitions, "number")
