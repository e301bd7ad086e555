"""Helpers for joining training labels to documents."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import avg, broadcast, col, crc32

from casegraph.llm.keys import prefilter


def join_labels(
    df: DataFrame, labels: DataFrame, max_broadcast_rows: int = 1_000_000
) -> DataFrame:
    """Inner-join ``df`` with the binary labels in ``labels`` (``doc_id, label``) on ``doc_id``.

    Null ids and labels other than 0 or 1 are ignored. Multiple labels for an id are resolved by majority vote, with
    ties going to 1. Up to ``max_broadcast_rows`` labels are broadcast; above that, ``df`` is prefiltered with a Bloom
    filter before a shuffle join.
    """
    typed_labels_df = labels.select(
        col("doc_id").cast("long").alias("doc_id"),
        col("label").cast("int").alias("label"),
    )
    majority_labels_df = (
        typed_labels_df.filter(col("label").isin(0, 1))
        .groupBy("doc_id")
        .agg(majority_label("label").alias("label"))
    )
    if typed_labels_df.count() <= max_broadcast_rows:
        return df.join(broadcast(majority_labels_df), "doc_id")
    return prefilter(df, typed_labels_df, "doc_id").join(majority_labels_df, "doc_id")


def majority_label(label_col: str) -> Column:
    return (avg(label_col) >= 0.5).cast("int")


def is_in_fold(fold: int, folds: int) -> Column:
    """Check whether the CRC-32 of ``doc_id`` as a string, modulo ``folds``, is ``fold``. Null ids are in no fold."""
    return (crc32(col("doc_id").cast("string")) % folds).eqNullSafe(fold)
