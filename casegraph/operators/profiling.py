"""Column profiling for choosing data types and keys before a load."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    every,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    length,
    lit,
    sort_array,
    spark_partition_id,
    struct,
    when,
)

from casegraph.functions.text import clean, column, quoted

HOT_KEY_FRACTION = 0.01

_HLL_LOG_BUCKETS = 14
_MERGE_GROUPS = 512


def profile_cells(
    cells_df: DataFrame, group_cols: Sequence[str], value_col: str
) -> DataFrame:
    """Compute exact per-column statistics from an input with one row per trimmed, non-null cell.

    Returns ``records, blanks, distinct_values, max_length`` and the narrowest compatible ``datatype``.
    Cells are pre-aggregated by value, so length and regex checks run only once per distinct value.
    """
    value_counts_df = cells_df.groupBy(
        *group_cols, column(value_col).alias("_value")
    ).agg(count("*").alias("_copies"))
    value = col("_value")
    non_blank_count = count_if(value != "")
    datatype = (
        when(non_blank_count == 0, "String")
        .when(every(value.rlike(r"\A(?:-?\d{1,18})?\z")), "Int64")
        .when(every(value.rlike(r"\A(?:-?\d{1,18}(?:\.\d++)?)?\z")), "Double")
        .otherwise("String")
    )
    return value_counts_df.groupBy(*group_cols).agg(
        F.sum("_copies").alias("records"),
        F.sum(when(value == "", col("_copies")).otherwise(0)).alias("blanks"),
        non_blank_count.alias("distinct_values"),
        F.max(length(value)).alias("max_length"),
        datatype.alias("datatype"),
    )


def sketch_keys(
    df: DataFrame, columns: Sequence[str], hot_key_fraction: float = HOT_KEY_FRACTION
) -> DataFrame:
    """Return ``column_name, filled, distinct_estimate, hot_values`` for each candidate key in a single scan.

    Only fixed-size sketches are shuffled, and they are merged in two stages so that no task receives one
    from every input split. The HyperLogLog estimate has a standard error of about 1%. ``hot_values`` includes
    every value found in at least ``hot_key_fraction`` of the non-blank rows and none below half that fraction:
    the frequent-items sketch is sized for an error under a quarter of the fraction, and the threshold is
    midway between the two bounds.
    """
    top_k = int(2 / hot_key_fraction)
    max_items_tracked = int(20 / hot_key_fraction)
    cleaned_df = df.select(
        *(clean(column(name).cast("string")) for name in columns)
    ).toDF(*columns)
    # Append an all-null row so that an empty table still produces a sketch per column.
    padded_df = cleaned_df.union(
        df.sparkSession.range(1, numPartitions=1).select([lit(None)] * len(columns))
    )

    def build_sketches(name: str) -> Column:
        quoted_name = quoted(name)
        return struct(
            lit(name).alias("column_name"),
            count(quoted_name).alias("filled"),
            hll_sketch_agg(quoted_name, _HLL_LOG_BUCKETS).alias("seen"),
            expr(
                f"approx_top_k_accumulate({quoted_name}, {max_items_tracked}) FILTER (WHERE {quoted_name} IS NOT NULL) AS frequent"
            ),
        )

    grouped = padded_df.groupBy(spark_partition_id() % _MERGE_GROUPS)
    partial_df = grouped.agg(
        array(*map(build_sketches, columns)).alias("sketches")
    ).select(inline("sketches"))
    merged_df = partial_df.groupBy("column_name").agg(
        F.sum("filled").alias("filled"),
        hll_sketch_estimate(hll_union_agg("seen")).alias("distinct_estimate"),
        expr(
            f"approx_top_k_estimate(approx_top_k_combine(frequent, {max_items_tracked}), {top_k}) AS top"
        ),
    )
    hot_keys = F.filter(
        "top", lambda entry: entry["count"] >= col("filled") * (0.75 * hot_key_fraction)
    )
    return merged_df.withColumn("hot_values", sort_array(hot_keys["item"])).drop("top")
