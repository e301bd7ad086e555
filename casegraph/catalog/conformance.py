"""Validate a table against its catalog datatypes and identify PII columns."""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, expr, isnull, posexplode, when

from casegraph.catalog.model import Catalog, PropertyType
from casegraph.functions.datatypes import cast_cell
from casegraph.functions.text import clean, column, quoted
from casegraph.operators.cleaning import get_string_columns
from casegraph.operators.joins import union_all
from casegraph.operators.rejects import REJECT_COLUMN, append_rejects, unparsable
from casegraph.operators.selection import route
from casegraph.sources.literals import literal_table


class MappedProperty(NamedTuple):
    """A catalog property with its source column and declared datatype."""

    source_column: str
    fqn: str
    datatype: str | None


def get_mapped_properties(df: DataFrame, catalog: Catalog) -> list[MappedProperty]:
    """Return the declared properties that are mapped from string columns of ``df``."""
    pairs = catalog.mapped_columns(get_string_columns(df))
    return [
        MappedProperty(name, fqn, catalog.properties[fqn].datatype)
        for name, fqn in pairs
        if fqn in catalog.properties
    ]


def get_pii_flags(df: DataFrame, catalog: Catalog) -> dict[str, bool]:
    """Return a PII flag for each mapped string column. Undeclared properties are treated as PII."""
    pii_flags: dict[str, bool] = {}
    for name, fqn in catalog.mapped_columns(get_string_columns(df)):
        property_type = catalog.properties.get(fqn, PropertyType(personal=True))
        pii_flags[name] = pii_flags.get(name, False) or property_type.personal
    return pii_flags


def conform(df: DataFrame, source: str, catalog: Catalog) -> DataFrame:
    """Return the row ID and a typed ``<fqn>:<source column>`` column for each mapped property.

    Values that cannot be cast become null, and a reject with the original text is appended to the row.
    """
    row_id = df.columns[0]
    mapped = {
        f"{prop.fqn}:{prop.source_column}": prop
        for prop in get_mapped_properties(df, catalog)
    }
    typed_df = df.withColumns(
        {
            name: cast_cell(prop.source_column, prop.datatype)
            for name, prop in mapped.items()
        }
    )
    rejects = [
        unparsable(source, row_id, prop.source_column, column(name), prop.fqn)
        for name, prop in mapped.items()
    ]
    return append_rejects(typed_df, rejects).select(
        row_id, *map(quoted, mapped), REJECT_COLUMN
    )


def build_conformance_report(df: DataFrame, catalog: Catalog) -> DataFrame:
    """Count the blank, valid, rejected and distinct typed values of each mapped property."""
    properties = get_mapped_properties(df, catalog)
    rows = [(position, *prop) for position, prop in enumerate(properties)]
    metadata_df = literal_table(
        df.sparkSession,
        rows,
        "position int, source_column string, fqn string, datatype string",
    )
    by_property = union_all([metadata_df, _count_typed_values(df, properties)]).groupBy(
        "position"
    )
    report_df = by_property.agg(
        *(F.max(name).alias(name) for name in MappedProperty._fields),
        *(
            expr(f"sum(if(state = '{state}', cells, 0)) AS {state}")
            for state in ("blank", "valid", "rejected")
        ),
        expr("count_if(state = 'valid') AS distinct_values"),
        expr("min(row_id) FILTER (WHERE state = 'rejected') AS first_rejected"),
    )
    return report_df.drop("position")


def _count_typed_values(df: DataFrame, properties: list[MappedProperty]) -> DataFrame:
    """Count rows per property and typed value, with one group each for blank and rejected values."""
    values = array(*(clean(prop.source_column) for prop in properties)).cast(
        "array<string>"
    )
    value_counts_df = (
        df.select(
            column(df.columns[0]).alias("row_id"),
            posexplode(values).alias("position", "text"),
        )
        .groupBy("position", "text")
        .agg(count("*").alias("cells"), F.min("row_id").alias("row_id"))
    )

    # Cast each distinct string only once. Use one column per datatype so values are compared in their native type.
    casts = {}
    for index, datatype in enumerate(
        dict.fromkeys(prop.datatype for prop in properties)
    ):
        positions = [
            position
            for position, prop in enumerate(properties)
            if prop.datatype == datatype
        ]
        casts[f"value{index}"] = when(
            col("position").isin(positions), cast_cell("text", datatype)
        )
    is_valid = expr(" OR ".join(f"{name} IS NOT NULL" for name in casts) or "false")
    return (
        value_counts_df.withColumns(casts)
        .withColumn(
            "state", route({"blank": isnull("text"), "valid": is_valid}, "rejected")
        )
        .groupBy("position", "state", *casts)
        .agg(F.sum("cells").alias("cells"), F.min("row_id").alias("row_id"))
    )
