"""Row version history as validity intervals (SCD Type 2), with point-in-time snapshots and joins."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    ifnull,
    isnotnull,
    isnull,
    struct,
    timestamp_micros,
    unix_micros,
    when,
)

from casegraph.folders import materialize
from casegraph.operators.running import (
    max_before,
    min_after,
    nearest_join,
    with_running_aggregates,
)
from casegraph.operators.versions import ROW_VERSION_COLUMN

MATCHED = "matched"
NOT_YET = "not_yet"
UNKNOWN = "unknown"

# Bucket by hour so that sorting the versions of one id is spread across tasks.
_TIME_BUCKET_MICROS = 3_600_000_000


def build_validity_intervals(
    extracts: DataFrame,
    known_at_col: str = "snapshot_at",
    version_col: str = ROW_VERSION_COLUMN,
) -> DataFrame:
    """Return each version that was ever current for its id (the first column), with ``valid_from`` and ``valid_to``.

    The current version is the highest seen so far, so a version that arrives with or after a higher one is dropped.
    Intervals are half-open, ``[valid_from, valid_to)``, and ``valid_to`` is null for the latest version. The
    intervals of an id are non-empty and contiguous. Redelivered rows are deduplicated.
    """
    key = extracts.columns[0]
    value_cols = [name for name in extracts.columns[1:] if name != known_at_col]
    timestamped = extracts.dropna(subset=[key, known_at_col, version_col]).withColumn(
        "_at", unix_micros(known_at_col)
    )
    arrivals = timestamped.groupBy(key, "_at").agg(
        F.max(version_col).alias(version_col)
    )
    with_prior_max = with_running_aggregates(
        arrivals, [key], "_at", _TIME_BUCKET_MICROS, newest=max_before(col(version_col))
    )
    effective = materialize(
        with_prior_max.filter(
            isnull("newest") | (col(version_col) > col("newest"))
        ).drop("newest")
    )
    intervals = with_running_aggregates(
        effective, [key], "_at", _TIME_BUCKET_MICROS, until=min_after(col("_at"))
    )
    validity_cols = [
        timestamp_micros("_at").alias("valid_from"),
        timestamp_micros("until").alias("valid_to"),
    ]
    return (
        timestamped.dropDuplicates(effective.columns)
        .join(intervals, effective.columns)
        .select(key, *value_cols, *validity_cols)
    )


def get_snapshot_at(history: DataFrame, as_of: datetime | Column) -> DataFrame:
    """Return the version of each id that was current at ``as_of``."""
    return history.filter(
        (col("valid_from") <= as_of) & (isnull("valid_to") | (col("valid_to") > as_of))
    )


def as_of_join(
    df: DataFrame, history: DataFrame, key: str, timestamp_col: str
) -> DataFrame:
    """Join each row to the version of its key valid at its timestamp, adding a ``current`` struct and a ``status``.

    The status is ``matched``, ``not_yet`` if the key first appears later, or ``unknown`` otherwise. Each row is
    joined to that version only, so it never fans out to all versions of its key.
    """
    versions = history.select(
        key, unix_micros("valid_from").alias("_at"), struct("*").alias("version")
    )
    joined = nearest_join(
        df.withColumn("_at", unix_micros(timestamp_col)),
        versions,
        [key],
        "_at",
        _TIME_BUCKET_MICROS,
    )
    current = ifnull("anchor", "below")["version"]
    status = (
        when(current.isNotNull(), MATCHED)
        .when(isnotnull("above"), NOT_YET)
        .otherwise(UNKNOWN)
    )
    return joined.select(*df.columns, status.alias("status"), current.alias("current"))
