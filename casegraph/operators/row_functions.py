"""Row-level UDF fallback for mapping logic that is only available as a Python function.

Rows are sent to Python in Arrow batches. Prefer native column expressions where possible: Python
UDFs are opaque to Spark's optimizer and many times slower.
"""

from collections.abc import Callable, Mapping, Sequence
from typing import Any, NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, array_compact, arrow_udf, col, struct, when
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from casegraph.functions.text import column, quoted
from casegraph.operators.rejects import build_reject, append_rejects

FUNCTION_FAILED = "function_failed"


class RowFunction(NamedTuple):
    """A function that takes a ``{column: value}`` row, with its input columns and Spark return type.

    For an array return type, the function may return any iterable; sets are sorted.
    """

    function: Callable[[dict[str, Any]], Any]
    reads: Sequence[str]
    returns: str = "string"


def apply_row_functions(
    df: DataFrame, source: str, functions: Mapping[str, RowFunction]
) -> DataFrame:
    """Add one column per function, plus a ``failures`` column listing the functions that failed on each row.

    If a function raises or returns the wrong type, its value is null. The row is kept and a reject with the
    error message is appended, so a downstream mapping or store reports the failure.
    """
    result_cols = {name: quoted(f"_outcome_{name}") for name in functions}
    results_df = df.withColumns(
        {
            f"_outcome_{name}": _apply_with_error_capture(row_function)
            for name, row_function in functions.items()
        }
    )
    errors = {
        name: col(f"{result_col}.error") for name, result_col in result_cols.items()
    }
    row_id = column(df.columns[0])
    rejects = [
        when(
            error.isNotNull(),
            build_reject(source, row_id, FUNCTION_FAILED, field=name, text=error),
        )
        for name, error in errors.items()
    ]
    failures = array_compact(
        array(*(when(error.isNotNull(), name) for name, error in errors.items()))
    )
    values = {
        name: col(f"{result_col}.value") for name, result_col in result_cols.items()
    }
    with_rejects_df = append_rejects(results_df, rejects).withColumns(
        {**values, "failures": failures}
    )
    return with_rejects_df.drop(*(f"_outcome_{name}" for name in functions))


def _apply_with_error_capture(row_function: RowFunction) -> Column:
    """Apply the function as an Arrow UDF and return a struct of ``value`` and ``error``."""
    function = row_function.function
    value_type = to_arrow_type(DataType.fromDDL(row_function.returns))
    returns_array = pa.types.is_list(value_type)

    def try_call(func: Callable[[Any], Any], argument: Any) -> dict[str, Any]:
        try:
            return {"value": func(argument)}
        except Exception as error:
            return {"error": f"{type(error).__name__}: {error}"}

    def evaluate_row(row: dict[str, Any]) -> Any:
        value = function(row)
        if returns_array and isinstance(value, (str, bytes)):
            raise TypeError("expected a collection, not a single text")
        if returns_array and value is not None:
            return sorted(value) if isinstance(value, (set, frozenset)) else list(value)
        return value

    def coerce_value(value: Any) -> Any:
        return pa.scalar(value, value_type).as_py()

    @arrow_udf(f"struct<value: {row_function.returns}, error: string>")
    def evaluate_batch(batch: pa.Array) -> pa.Array:
        result_type = pa.struct({"value": value_type, "error": pa.string()})
        results = [try_call(evaluate_row, row) for row in batch.to_pylist()]
        try:
            return pa.array(results, result_type)
        except (pa.ArrowException, OverflowError, TypeError, ValueError):
            coerced_results = [
                result if "error" in result else try_call(coerce_value, result["value"])
                for result in results
            ]
            return pa.array(coerced_results, result_type)

    return evaluate_batch.asNondeterministic()(struct(*map(quoted, row_function.reads)))
