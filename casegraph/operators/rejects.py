"""Common schema and helpers for quarantining rejected records, entities and cells.

A DataFrame may have a ``reject`` column that is null for valid rows. Mappings pass rejected rows through
and add their own, and the store writes them to quarantine, so a load needs no second scan to find its rejects.
"""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    concat,
    explode,
    isnotnull,
    isnull,
    lit,
    nvl2,
    struct,
    when,
)

from casegraph.functions.text import clean, column

REJECT_COLUMN = "reject"
REJECT_TYPE = "struct<source:string,source_row:string,set_name:string,field:string,reason:string,text:string>"

BAD_QUOTING = "bad_quoting"
MISSING_ID = "missing_id"
MISSING_KEY = "missing_key"
NO_MATCH = "no_match"
UNPARSABLE = "unparsable"
WRONG_WIDTH = "wrong_width"

Detail = Column | str | None


def build_reject(
    source: Detail,
    source_row: Detail,
    reason: Detail,
    set_name: Detail = None,
    field: Detail = None,
    text: Detail = None,
) -> Column:
    """Build a struct for the ``reject`` column. Plain strings are treated as literals."""
    return struct(*map(lit, (source, source_row, set_name, field, reason, text))).cast(
        REJECT_TYPE
    )


def with_reject_column(df: DataFrame) -> DataFrame:
    """Add an all-null ``reject`` column if the DataFrame does not have one."""
    return (
        df
        if REJECT_COLUMN in df.columns
        else df.selectExpr("*", f"CAST(NULL AS {REJECT_TYPE}) AS {REJECT_COLUMN}")
    )


def accepted(df: DataFrame) -> DataFrame:
    """Return the valid rows, without the ``reject`` column."""
    return (
        df.filter(f"{REJECT_COLUMN} IS NULL").drop(REJECT_COLUMN)
        if REJECT_COLUMN in df.columns
        else df
    )


def rejected(df: DataFrame) -> DataFrame:
    """Return the ``reject`` column of the rejected rows."""
    return (
        with_reject_column(df)
        .filter(f"{REJECT_COLUMN} IS NOT NULL")
        .select(REJECT_COLUMN)
    )


def filter_preserving_rejects(df: DataFrame, condition: Column) -> DataFrame:
    """Filter valid rows by ``condition``, keeping all rejected rows for quarantine."""
    return df.filter(
        isnotnull(REJECT_COLUMN) | condition
        if REJECT_COLUMN in df.columns
        else condition
    )


def append_rejects(df: DataFrame, rejects: Iterable[Column]) -> DataFrame:
    """Keep every row, and add a rejected copy of each valid row for every non-null value in ``rejects``."""
    new_rejects = array_compact(array(*rejects).cast(f"array<{REJECT_TYPE}>"))
    reject_values = concat(
        array(REJECT_COLUMN), nvl2(REJECT_COLUMN, array(), new_rejects)
    )
    return with_reject_column(df).withColumn(REJECT_COLUMN, explode(reject_values))


def unparsable(
    source: str, row_id_col: str, raw_col: str, parsed: Column, field: str | None = None
) -> Column:
    """Build a reject for rows where ``raw_col`` is not blank but ``parsed`` is null."""
    reject = build_reject(
        source,
        column(row_id_col),
        UNPARSABLE,
        field=field or raw_col,
        text=column(raw_col),
    )
    return when(isnull(parsed) & isnotnull(clean(raw_col)), reject)
