"""Column and row cleaning transformations for DataFrames. None of them triggers a shuffle."""

from collections.abc import Callable, Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    concat_ws,
    expr,
    get,
    inline,
    lit,
    nullif,
    posexplode,
    split,
    struct,
    when,
)

from casegraph.functions.text import (
    clean_sql,
    column,
    null_to_empty,
    quoted,
    to_sql_literal,
    trim_sql,
)
from casegraph.operators.rejects import filter_preserving_rejects


def get_string_columns(df: DataFrame) -> list[str]:
    """Return the names of the string columns."""
    return [name for name, datatype in df.dtypes if datatype == "string"]


def _transform_columns(
    df: DataFrame, columns: Collection[str] | None, build_sql: Callable[[str], str]
) -> DataFrame:
    """Apply a SQL expression to the given columns (default: all string columns), preserving names and order."""
    selected = set(get_string_columns(df) if columns is None else columns)
    return df.selectExpr(
        *(
            (
                f"{build_sql(quoted(name))} AS {quoted(name)}"
                if name in selected
                else quoted(name)
            )
            for name in df.columns
        )
    )


def trim_cells(df: DataFrame, columns: Collection[str] | None = None) -> DataFrame:
    """Trim string values. Nulls are preserved and blank values become ``''``."""
    return _transform_columns(df, columns, trim_sql)


def clean_cells(df: DataFrame, columns: Collection[str] | None = None) -> DataFrame:
    """Trim string values and convert blanks to null."""
    return _transform_columns(df, columns, clean_sql)


def clean_padded_cells(
    df: DataFrame, columns: Collection[str] | None = None
) -> DataFrame:
    """Like :func:`clean_cells`, but skip the trim unless either end is padded. Faster when padding is rare.

    The expression reads each value several times, as would any filter that Spark pushes down through it.
    """

    def build_clean_expr(col_sql: str) -> str:
        is_unpadded = f"{col_sql} >= '!' AND substring(binary({col_sql}), -1) > X'20'"
        return f"if({is_unpadded}, {col_sql}, {clean_sql(col_sql)})"

    return _transform_columns(df, columns, build_clean_expr)


def normalize_spaces(
    df: DataFrame, columns: Collection[str] | None = None
) -> DataFrame:
    """Trim string values and collapse consecutive spaces into one."""
    return _transform_columns(
        df, columns, lambda c: f"regexp_replace({trim_sql(c)}, ' {{2,}}', ' ')"
    )


def clear_placeholder(
    df: DataFrame, placeholder: str, columns: Collection[str] | None = None
) -> DataFrame:
    """Trim string values, then replace nulls and exact matches of ``placeholder`` with ``''``."""
    return _transform_columns(
        df,
        columns,
        lambda c: f"ifnull(nullif({trim_sql(c)}, {to_sql_literal(placeholder)}), '')",
    )


def drop_page_headers(
    df: DataFrame, marker: str, columns: Collection[str]
) -> DataFrame:
    """Drop the repeated header rows of a paginated report, identified by ``marker`` in any of ``columns``."""
    contains_marker = " OR ".join(
        f"contains({quoted(name)}, {to_sql_literal(marker)})" for name in columns
    )
    return filter_preserving_rejects(df, expr(f"({contains_marker}) IS NOT TRUE"))


def explode_list(
    df: DataFrame, col_name: str, position: str, separator: str = ","
) -> DataFrame:
    """Explode a delimited string column, with a 1-based index in ``position``. Empty items are kept."""
    items = posexplode(split(null_to_empty(col_name), rf"\Q{separator}\E")).alias(
        "_index", "_piece"
    )
    exploded_df = df.select("*", items).withColumns(
        {col_name: col("_piece"), position: col("_index") + 1}
    )
    return exploded_df.drop("_index", "_piece")


def move_bracketed_note(df: DataFrame, source_col: str, target_col: str) -> DataFrame:
    """Truncate ``source_col`` at its first ``[`` and prepend the text after it to ``target_col``."""
    parts = split(column(source_col), r"\[", 2)
    note = get(parts, 1)
    existing = column(target_col)
    merged = when(note.isNull(), existing).otherwise(
        concat_ws(", ", note, nullif(existing, lit("")))
    )
    return df.withColumns({source_col: get(parts, 0), target_col: merged})


def with_columns_evaluated_once(df: DataFrame, **columns: Column) -> DataFrame:
    """Add expensive columns, ensuring that each is evaluated only once per row.

    Spark inlines a projected expression into every downstream filter that references it. It cannot do so
    through a generator, so the columns are produced by a generator that yields exactly one row.
    """
    values = struct(*(value.alias(name) for name, value in columns.items()))
    return df.select("*", inline(array(values)))
