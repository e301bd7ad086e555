"""Discover inclusion dependencies (foreign key candidates) across any number of tables.

Columns are never joined pairwise. An inverted index maps each value to the columns that contain it, values with the
same column set are counted together, and only those few sets are expanded into pairs (Kruse et al., "Scaling out the
discovery of inclusion dependencies", 2015). The cost is one pass over the cells, regardless of the number of columns.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    count,
    expr,
    inline,
    lit,
    sort_array,
    struct,
)

from casegraph.folders import materialize
from casegraph.functions.text import column

_DIGEST_LENGTH = 64


@dataclass(frozen=True)
class ReferenceRule:
    """Thresholds that distinguish a foreign key from a coincidental overlap with a target column.

    The column needs at least ``min_values`` distinct values, and the target must contain ``min_share`` of them. The
    shared values must cover ``min_coverage`` of the target's values, which rules out cases like ages matching row
    numbers. The target must also be nearly unique, with at least ``min_uniqueness`` distinct values per non-null cell.
    """

    min_values: int = 20
    min_share: float = 0.5
    min_coverage: float = 0.05
    min_uniqueness: float = 0.75


def unpivot_to_cells(df: DataFrame, source: str, columns: Sequence[str]) -> DataFrame:
    """Unpivot the given columns into the ``source, column, value`` rows that :func:`column_overlaps` expects."""
    cells = (
        struct(lit(name).alias("column"), column(name).cast("string").alias("value"))
        for name in columns
    )
    return df.select(lit(source).alias("source"), inline(array(*cells)))


def column_overlaps(cells: DataFrame) -> DataFrame:
    """Count the distinct ``shared`` values for each ordered pair of columns with a value in common.

    Returns ``source, column, values, target_source, target_column, target_values, target_cells, shared``. Nulls are
    ignored. Duplicates are aggregated before the shuffle, so a value that fills a third of a table costs one row.
    """
    value = expr(
        f"if(length(value) < {_DIGEST_LENGTH}, value, sha2(value, 256)) AS value"
    )
    value_counts = (
        cells.dropna(subset="value").groupBy(value, "source", "column").count()
    )
    inverted_index = value_counts.groupBy("value").agg(
        sort_array(collect_list(struct("source", "column", "count"))).alias("by")
    )
    occurrences = inverted_index.selectExpr(
        "xxhash64(by.source, by.column) AS holders", "inline(by)"
    )
    totals = [count("*").alias("values"), F.sum("count").alias("cells")]
    column_sets = materialize(
        occurrences.groupBy("holders", "source", "column").agg(*totals)
    )

    column_stats = column_sets.groupBy("source", "column").agg(
        F.sum("values").alias("values"), F.sum("cells").alias("cells")
    )
    target_cols = [f"target_{name}" for name in column_stats.columns]
    pairs = column_sets.join(
        column_sets.select("holders", "source", "column").toDF(
            "holders", *target_cols[:2]
        ),
        "holders",
    )
    shared_counts = pairs.groupBy("source", "column", *target_cols[:2]).agg(
        F.sum("values").alias("shared")
    )
    with_stats = shared_counts.join(column_stats, ["source", "column"]).join(
        column_stats.toDF(*target_cols), target_cols[:2]
    )
    overlaps = with_stats.filter("source != target_source OR column != target_column")
    return overlaps.select("source", "column", "values", *target_cols, "shared")


def infer_foreign_keys(
    overlaps: DataFrame, rule: ReferenceRule = ReferenceRule()
) -> DataFrame:
    """Filter :func:`column_overlaps` output by ``rule`` and count the ``dangling`` values missing from the target."""
    values = col("values")
    shared = col("shared")
    target_values = col("target_values")
    return overlaps.filter(
        (values >= rule.min_values)
        & (shared >= rule.min_share * values)
        & (shared >= rule.min_coverage * target_values)
        & (target_values >= rule.min_uniqueness * col("target_cells"))
    ).select(
        *overlaps.drop("target_cells", "shared").columns,
        (values - shared).alias("dangling"),
    )
