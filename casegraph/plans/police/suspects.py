"""Loads for suspects and arrests from the city police and sheriff exports, each of which has its own schema."""

from pyspark.sql import Column, DataFrame, SparkSession

from casegraph.functions.dates import (
    parse_date,
    parse_timestamp,
    us_date,
    format_utc_timestamp,
    concat_date_time,
)
from casegraph.functions.identifiers import build_prefixed_id
from casegraph.functions.text import column
from casegraph.operators.graph import Edge, Entity, GraphMapping
from casegraph.operators.joins import skew_safe_join
from casegraph.operators.records import RecordMapping, last
from casegraph.plans.police.exports import DEPARTMENT_ZONE
from casegraph.plans.run_log import log_run, await_write_counts
from casegraph.sources.feeds import FEED_COLUMNS, read_feed
from casegraph.sources.literals import literal_table
from casegraph.sources.schemas import span
from casegraph.store import Store

# Id prefix for each agency.
CITY_PREFIX = "Madison"
SHERIFF_PREFIX = "DCSO"

_SHERIFF_TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss.SSS"


def is_suspect() -> Column:
    """Return a predicate that matches suspects, rather than victims or witnesses, in the city's export."""
    return column("Subject Type") == "Suspect"


def city_suspect_mapping() -> GraphMapping:
    """Build the mapping for city suspects and arrests, combining the date and time columns into a timestamp."""
    columns = FEED_COLUMNS["city_police"]
    suspect = Entity(
        "suspects",
        build_prefixed_id(CITY_PREFIX, "Jacket #"),
        columns=span(columns, "FirstName", "Ethnicty"),
        parsed={"DOB": us_date},
    )
    arrested_at = parse_timestamp(
        concat_date_time("Date", "Time"),
        "M/d/yyyy h:mm:ss a",
        "M/d/yy h:mm:ss a",
        zone=DEPARTMENT_ZONE,
    )
    arrest = Entity(
        "arrests",
        build_prefixed_id(CITY_PREFIX, "Arrest #"),
        columns=span(columns, "Description", "Weapons"),
        derived={"arrested": format_utc_timestamp(arrested_at)},
    )
    return GraphMapping(
        "city_police", [suspect, arrest, Edge("arrested_in", suspect, arrest)]
    )


def city_suspects_graph(
    spark: SparkSession,
    source_dir: str,
    store_dir: str | None = None,
    logged: bool = False,
) -> DataFrame:
    """Load only the suspects of the city police export; ``report.city_police`` has the share of rows kept.

    With ``logged``, the load's counts are also added to the store's run log.
    """
    store = Store(spark, store_dir)
    mapping = city_suspect_mapping()
    mapped_rows = mapping.apply_counted(
        read_feed(spark, source_dir, "city_police"), where=is_suspect()
    )
    with store.load("city_police") as load:
        load.replace(mapped_rows)
        (counts,) = await_write_counts(load, mapped_rows)
        report = literal_table(
            spark,
            [(counts.well_formed, counts.rows_mapped)],
            "rows_read long, rows_kept long",
        )
        load.put(
            "report.city_police",
            report.selectExpr("*", "try_divide(rows_kept, rows_read) AS ratio"),
        )
        if logged:
            log_run(load, mapped_rows, "city_suspects_graph")
    return store.graph(*mapping.sets)


def sheriff_arrests_load(
    spark: SparkSession, source_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Load the sheriff's padded booking export as suspects, arrests and edges; return each edge with both endpoints."""
    suspect_key = {"subject_id": build_prefixed_id(SHERIFF_PREFIX, "nmmain")}
    arrest_key = {"arrest_id": build_prefixed_id(SHERIFF_PREFIX, "arstnum")}
    suspect_properties = {
        "given": last("first"),
        "middle": last("middle"),
        "surname": last("last"),
        "sex": last("sex"),
        "race": last("race"),
        "birth_date": last(parse_date("birthd", _SHERIFF_TIMESTAMP_FORMAT)),
    }
    arrest_properties = {
        "arrested_at": last(
            parse_timestamp("bookdt", _SHERIFF_TIMESTAMP_FORMAT, zone=DEPARTMENT_ZONE)
        ),
        "disposition": last("dispos"),
        "event_type": last("classif"),
        "statute": last("judstat"),
        "category": last("arsttyp"),
    }
    mappings = (
        RecordMapping(
            "sheriff_suspects",
            suspect_key,
            suspect_properties,
            source="sheriff_arrests",
        ),
        RecordMapping("sheriff_arrests", arrest_key, arrest_properties),
        RecordMapping(
            "sheriff_arrested_in", suspect_key | arrest_key, source="sheriff_arrests"
        ),
    )
    store = Store(spark, store_dir)
    records = read_feed(spark, source_dir, "sheriff_arrests")
    with store.load("sheriff_arrests") as load:
        for mapping in mappings:
            load.replace(mapping.apply(records))

    suspects, arrests, edges = map(
        store.snapshot().read, (mapping.set_name for mapping in mappings)
    )
    joined = skew_safe_join(
        skew_safe_join(edges, suspects, "subject_id"), arrests, "arrest_id"
    )
    return joined.select(
        *suspect_key, *arrest_key, *suspect_properties, *arrest_properties
    )
