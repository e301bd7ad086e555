"""Select the latest rows from extracts in which each update to a record is a new row with a higher version."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import max_by, struct

ROW_VERSION_COLUMN = "upsize_ts"


def newest(
    extracts: DataFrame, *columns: str, version_column: str = ROW_VERSION_COLUMN
) -> DataFrame:
    """Return one row per id (the first column) with the given columns from its latest version, including nulls."""
    key = extracts.columns[0]
    return (
        extracts.groupBy(key)
        .agg(max_by(struct(*columns), version_column).alias("_row"))
        .select(key, "_row.*")
    )


def get_latest_matching_rows(
    extracts: DataFrame, condition: Column, version_column: str = ROW_VERSION_COLUMN
) -> DataFrame:
    """Return the latest version of each id if it matches ``condition``. Resent rows are not deduplicated.

    Filtering first could return a stale version when the latest one no longer matches. Ranking full
    rows first would shuffle the entire history. Instead, the predicate is pushed down to the scan of
    the wide rows, and only ids and versions are read for the rest.
    """
    return drop_superseded_rows(extracts.filter(condition), extracts, version_column)


def drop_superseded_rows(
    selected: DataFrame, extracts: DataFrame, version_column: str = ROW_VERSION_COLUMN
) -> DataFrame:
    """Return the selected rows whose id has no higher version in ``extracts``.

    The versions are never broadcast: Spark estimates two columns of a wide table as small, but they contain every id.
    """
    key = extracts.columns[0]
    latest = extracts.groupBy(key).agg(F.max(version_column).alias(version_column))
    return selected.join(
        latest.hint("merge"), [key, version_column], "left_semi"
    ).select(*extracts.columns)
