"""Catalogue-driven exports of health visits: cast to the declared types, or with PII redacted."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, explode, lit, map_from_arrays

from casegraph.catalog.conformance import (
    conform,
    build_conformance_report,
    get_pii_flags,
)
from casegraph.catalog.entries import read_modules
from casegraph.operators.cleaning import clean_cells
from casegraph.operators.redaction import get_redaction_secret, tokenize
from casegraph.sources.tables import read_table
from casegraph.store import Store


def catalog_conform(
    spark: SparkSession,
    source_dir: str,
    store_dir: str | None = None,
    table: str = "health_visits",
) -> DataFrame:
    """Cast each mapped property to its declared datatype, and report how many values conform per property.

    Every row is stored in ``conformed.<table>``; non-conforming values are set to null and quarantined.
    """
    df = read_table(spark, source_dir, table)
    catalog = read_modules(spark, source_dir, table)[table]
    with Store(spark, store_dir).load(f"conform.{table}") as load:
        load.declare(catalog)
        load.put(f"conformed.{table}", conform(df, table, catalog))
    return build_conformance_report(df, catalog)


def pii_redact(
    spark: SparkSession,
    source_dir: str,
    store_dir: str | None = None,
    table: str = "health_visits",
) -> DataFrame:
    """Export a table's mapped columns, tokenizing those that the catalogue flags as PII.

    ``tokenized.<table>`` holds the tokens and ``anonymous.<table>`` drops the PII columns. The result has
    one row per non-null exported value. The secret comes from the ``redaction.secret`` setting.
    """
    secret = get_redaction_secret(spark)
    df = read_table(spark, source_dir, table)
    pii_flags = get_pii_flags(df, read_modules(spark, source_dir, table)[table])
    pii_columns = [name for name, is_pii in pii_flags.items() if is_pii]
    cleaned_df = clean_cells(df.select(df.columns[0], *pii_flags))

    store = Store(spark, store_dir)
    with store.load(f"redact.{table}") as load:
        load.put(f"anonymous.{table}", cleaned_df.drop(*pii_columns))
        load.put(f"tokenized.{table}", tokenize(cleaned_df, pii_columns, secret))

    values_by_column = map_from_arrays(lit(list(pii_flags)), array(*pii_flags)).cast(
        "map<string,string>"
    )
    return (
        store.read(f"tokenized.{table}")
        .select(df.columns[0], explode(values_by_column).alias("source_column", "text"))
        .filter("text IS NOT NULL")
        .withColumn("personal", col("source_column").isin(pii_columns))
        .selectExpr(
            "* EXCEPT (text)",
            "if(personal, NULL, text) AS value",
            "if(personal, text, NULL) AS token",
        )
    )
