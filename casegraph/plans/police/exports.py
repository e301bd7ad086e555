"""Loads for the overlapping quarterly arrest exports that several departments send with a shared schema."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, create_map, explode, expr, lit, row_number

from casegraph.folders import materialize
from casegraph.functions.dates import (
    parse_timestamp,
    short_us_date,
    format_utc_timestamp,
)
from casegraph.functions.identifiers import build_hashed_id, build_composite_id
from casegraph.operators.cleaning import clean_cells
from casegraph.operators.graph import Edge, Entity, GraphMapping
from casegraph.operators.joins import skew_safe_join
from casegraph.operators.records import RecordMapping, every, least
from casegraph.sources.schemas import TABLES, span
from casegraph.sources.tables import read_table
from casegraph.store import Store

# Fixed offset: the departments' systems do not observe daylight saving time.
DEPARTMENT_ZONE = "-06:00"
ARREST_KEY = ["agency", "arrest_number"]
ARREST_VALUES = ("offense", "statute", "arresttype")
MEMBER_KEYS = {
    "suspects": ("agency", "suspect_id"),
    "arrests": ("agency", "arrest_number"),
    "arrested_in": ("agency", "suspect_id", "arrest_number"),
}

_ARREST_COLUMNS = TABLES["police_arrests"].names


def arrest_mapping() -> GraphMapping:
    """Build the graph mapping for suspects and arrests, with agency-prefixed ids and sets versioned per agency."""
    suspect = Entity(
        "suspects",
        build_composite_id("-", *MEMBER_KEYS["suspects"]),
        columns=span(_ARREST_COLUMNS, "firstname", "ethnicity"),
        parsed={"dateofbirth": short_us_date},
    )
    arrest = Entity(
        "arrests",
        build_composite_id("-", *MEMBER_KEYS["arrests"]),
        columns=span(_ARREST_COLUMNS, "offense", "incident_address"),
        parsed=dict.fromkeys(
            ["arrestdate", "incidentdate"],
            lambda cell: format_utc_timestamp(
                parse_timestamp(cell, "M/d/yy H:mm", zone=DEPARTMENT_ZONE)
            ),
        ),
    )
    return GraphMapping(
        "police_arrests",
        [suspect, arrest, Edge("arrested_in", suspect, arrest)],
        scope="agency",
    )


def _read_exports(
    spark: SparkSession, source_dir: str, export_date: date | None
) -> DataFrame:
    exports = read_table(spark, source_dir, "police_arrests")
    return exports.filter(col("export_date") == export_date) if export_date else exports


def police_arrests_graph(
    spark: SparkSession, source_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Load all departments' arrests with one mapping. Only departments present in the input get new versions."""
    store = Store(spark, store_dir)
    mapping = arrest_mapping()
    store.replace(
        "police_arrests", mapping.apply(read_table(spark, source_dir, "police_arrests"))
    )
    return store.graph(*mapping.sets)


def composite_entity_ids(spark: SparkSession, source_dir: str) -> DataFrame:
    """Derive a stable, collision-free id for each row's suspect, arrest and edge from their composite keys."""
    arrests = clean_cells(read_table(spark, source_dir, "police_arrests"))
    ids = create_map(
        *(
            part
            for name, key in MEMBER_KEYS.items()
            for part in (lit(name), build_hashed_id(name, *key))
        )
    )
    return arrests.select("row_id", explode(ids).alias("set_name", "entity_id")).filter(
        "entity_id IS NOT NULL"
    )


def arrest_exports_upsert(
    spark: SparkSession,
    source_dir: str,
    store_dir: str | None = None,
    export_date: date | None = None,
) -> DataFrame:
    """Upsert all exports, or only those of ``export_date``, into the arrest set and return change counts per export.

    The ``arrest_values`` set has one row per arrest and value, with the earliest export that contained it. An
    arrest's presence in an export is also stored as a value, under the ``export`` property. This makes the upsert
    idempotent and order-independent, so any number of exports can be applied in a single merge.
    """
    store = Store(spark, store_dir)
    incoming_values = (
        clean_cells(_read_exports(spark, source_dir, export_date))
        .withColumn("export", col("export_date").cast("string"))
        .unpivot(
            ["row_id", *ARREST_KEY, "export_date"],
            ["export", *ARREST_VALUES],
            "property",
            "value",
        )
        .filter("value IS NOT NULL")
    )
    merge_key = {name: name for name in (*ARREST_KEY, "property", "value")}
    mapping = RecordMapping(
        "arrest_values",
        merge_key,
        {"export_date": least("export_date")},
        source="police_arrests",
    )
    store.merge("arrest_exports", mapping.apply(incoming_values))
    return _count_changes_by_export(store.read("arrest_values"))


def _count_changes_by_export(values: DataFrame) -> DataFrame:
    arrests_by_export = values.groupBy(*ARREST_KEY, "export_date").agg(
        expr("any(property != 'export') AS gained")
    )
    # Both windows have small partitions: one row per export date for each arrest here, and for each agency below.
    is_first = col("export_date") == F.min("export_date").over(
        Window.partitionBy(*ARREST_KEY)
    )
    counts = (
        arrests_by_export.withColumn("is_first", is_first)
        .groupBy("agency", "export_date")
        .agg(
            expr("count_if(is_first) AS inserted"),
            expr("count_if(NOT is_first AND gained) AS updated"),
            expr("count_if(NOT is_first AND NOT gained) AS unchanged"),
        )
    )
    return counts.withColumn(
        "stored",
        F.sum("inserted").over(Window.partitionBy("agency").orderBy("export_date")),
    )


def with_version_numbers(exports: DataFrame) -> DataFrame:
    """Add each stored export's ``version`` within its agency and its ``age`` in versions (0 for the latest)."""
    date_window = Window.partitionBy("agency").orderBy("export_date")
    versions = (
        exports.select("agency", "export_date")
        .distinct()
        .withColumn("version", row_number().over(date_window))
    )
    with_age = versions.withColumn(
        "age", F.max("version").over(Window.partitionBy("agency")) - col("version")
    )
    # Materialize the versions so Spark knows their size and can broadcast them instead of shuffling the arrests.
    return skew_safe_join(exports, materialize(with_age), ["agency", "export_date"])


def get_arrests_at_version(store: Store, version: int | None = None) -> DataFrame:
    """Return each agency's arrests as of the given version, defaulting to the latest."""
    versions = with_version_numbers(store.read("arrest_exports"))
    return versions.filter(
        col("age") == 0 if version is None else col("version") == version
    ).drop("age")


def arrest_set_versions(
    spark: SparkSession,
    source_dir: str,
    store_dir: str | None = None,
    export_date: date | None = None,
) -> DataFrame:
    """Store each export as a full snapshot and return the diff between the latest and previous versions.

    Every version stays readable through :func:`get_arrests_at_version`.
    """
    store = Store(spark, store_dir)
    merge_key = {name: name for name in ("agency", "export_date", "arrest_number")}
    mapping = RecordMapping(
        "arrest_exports",
        merge_key,
        {"offenses": every("offense")},
        source="police_arrests",
    )
    store.merge(
        "arrest_versions", mapping.apply(_read_exports(spark, source_dir, export_date))
    )

    comparison = (
        with_version_numbers(store.read("arrest_exports"))
        .filter("age <= 1")
        .groupBy(*ARREST_KEY)
        .agg(
            expr("max(version + age) AS version"),
            expr("max(offenses) FILTER (WHERE age = 0) AS offenses"),
            expr("max(offenses) FILTER (WHERE age = 1) AS earlier"),
        )
    )
    change_sql = """CASE WHEN earlier IS NULL THEN 'added'
                     WHEN offenses IS NULL THEN 'removed'
                     WHEN offenses = earlier THEN 'same'
                     ELSE 'changed' END"""
    return comparison.selectExpr(
        *ARREST_KEY, "version", f"{change_sql} AS change", "offenses"
    )
