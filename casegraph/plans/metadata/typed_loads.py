"""Load timestamps, times of day, geographic points and binary data, validating each against its declared datatype."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnull, when

from casegraph.catalog.model import Catalog
from casegraph.functions.datatypes import SourceFormats, cast_source_value
from casegraph.functions.identifiers import partial_id
from casegraph.functions.text import base64_text, clean
from casegraph.operators.joins import union_all
from casegraph.operators.rejects import (
    REJECT_COLUMN,
    append_rejects,
    unparsable,
    with_reject_column,
)
from casegraph.operators.versions import newest
from casegraph.sources.feeds import read_feed
from casegraph.sources.images import read_images
from casegraph.sources.tables import read_table
from casegraph.store import Store

FORMATS = SourceFormats(instant="M/d/yy H:mm", zone="-06:00", time_of_day="H:mm")

# Set name -> (datatype of its single property, SQL expression that selects it in the report).
TYPED_SETS = {
    "arrest_times": ("DateTimeOffset", "value AS instant"),
    "report_times": ("TimeOfDay", "value AS time_of_day"),
    "call_points": ("GeographyPoint", "value.*"),
    "mugshot_bytes": ("Binary", "value AS content"),
}


def _read_raw_values(spark: SparkSession, source_dir: str) -> dict[str, DataFrame]:
    """Read the raw ``id, text`` rows for each set in ``TYPED_SETS``."""
    calls = newest(
        read_table(spark, source_dir, "dispatch_calls"), "latitude", "longitude"
    )
    sources = {
        "arrest_times": (
            read_table(spark, source_dir, "police_arrests"),
            clean("arrestdate"),
        ),
        "report_times": (
            read_feed(spark, source_dir, "incident_log"),
            clean("OLrep-time"),
        ),
        "call_points": (calls, partial_id(",", "latitude", "longitude")),
        "mugshot_bytes": (
            read_images(spark, source_dir, "mugshots"),
            base64_text("file_bytes"),
        ),
    }
    return {
        name: with_reject_column(rows).select(
            rows[0].cast("string").alias("id"), text.alias("text"), REJECT_COLUMN
        )
        for name, (rows, text) in sources.items()
    }


def checked_datatypes_load(
    spark: SparkSession, source_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Store four properties as typed values, keeping every record and quarantining unparsable text."""
    store = Store(spark, store_dir)
    with store.load("checked_datatypes") as load:
        for name, (datatype, _) in TYPED_SETS.items():
            load.declare(Catalog.for_set(name, ("id",), {"value": datatype.lower()}))
        property_types = load.preview().catalog.properties
        for name, raw_values in _read_raw_values(spark, source_dir).items():
            fqn = f"{name}.value"
            typed = raw_values.withColumn(
                "value",
                cast_source_value("text", property_types[fqn].datatype, FORMATS),
            )
            validated = append_rejects(
                typed, [unparsable(name, "id", "text", col("value"), fqn)]
            )
            rejected_text = when(isnull("value"), clean("text")).alias("refused")
            load.put(
                name, validated.select("id", "value", rejected_text, REJECT_COLUMN)
            )

    status = "CASE WHEN value IS NOT NULL THEN 'valid' WHEN refused IS NULL THEN 'blank' ELSE 'rejected' END AS status"
    report = union_all(
        store.read(name).selectExpr(
            f"'{datatype}' AS datatype", "id", status, value_expr, "refused"
        )
        for name, (datatype, value_expr) in TYPED_SETS.items()
    )
    return report.selectExpr("* EXCEPT (refused)", "refused AS rejected_text")
