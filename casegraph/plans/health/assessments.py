"""Assessments whose id and properties are computed by plain Python row functions.

The three row functions here are examples of user-defined functions: the library does not depend on their logic.
"""

import re
import sys
from collections.abc import Mapping

from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import isnotnull

from casegraph.functions.text import TRIM_CHARS
from casegraph.operators.rejects import REJECT_COLUMN, filter_preserving_rejects
from casegraph.operators.row_functions import RowFunction, apply_row_functions
from casegraph.sources.tables import read_table
from casegraph.store import Store

# Pickle these functions by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

Row = Mapping[str, str | None]


def assessment_id(row: Row) -> str | None:
    """Return the prefixed visit id, or None if it is blank."""
    visit_id = (row["visit_id"] or "").strip(TRIM_CHARS)
    return f"ASSESSMENT-{visit_id}" if visit_id else None


def systolic_pressure(row: Row) -> int | None:
    """Parse the systolic value from a reading like ``120/80``, raising ``ValueError`` if it is malformed."""
    reading = (row["bloodpressure"] or "").strip(TRIM_CHARS)
    if not reading:
        return None
    if not re.fullmatch("[0-9]{1,3}/[0-9]{1,3}", reading):
        raise ValueError(f"not a blood pressure: {reading!r}")
    return int(reading.partition("/")[0])


def symptom_terms(row: Row) -> set[str]:
    """Return the distinct words in the symptoms text, lowercased."""
    return {word.lower() for word in re.findall("[A-Za-z]+", row["symptoms"] or "")}


ASSESSMENT_FUNCTIONS = {
    "entity_id": RowFunction(assessment_id, ["visit_id"]),
    "systolic": RowFunction(systolic_pressure, ["bloodpressure"], "int"),
    "terms": RowFunction(symptom_terms, ["symptoms"], "array<string>"),
}


def user_function_mapping(
    spark: SparkSession,
    source_dir: str,
    store_dir: str | None = None,
    functions: Mapping[str, RowFunction] | None = None,
) -> DataFrame:
    """Apply row functions to derive an id, a value and a collection per visit, without failing the job on errors.

    ``functions`` overrides entries of ``ASSESSMENT_FUNCTIONS``. Each failure is quarantined with its error message.
    """
    functions = {**ASSESSMENT_FUNCTIONS, **(functions or {})}
    mapped = apply_row_functions(
        read_table(spark, source_dir, "health_visits"), "health_visits", functions
    )
    assessments = filter_preserving_rejects(mapped, isnotnull("entity_id")).selectExpr(
        "row_id",
        "entity_id",
        "systolic",
        "array_contains(failures, 'systolic') AS failed",
        "sort_array(array_distinct(ifnull(terms, array()))) AS terms",
        REJECT_COLUMN,
    )
    store = Store(spark, store_dir)
    with store.load("visit_assessments") as load:
        load.put("visit_assessments", assessments)
    return store.read("visit_assessments")
