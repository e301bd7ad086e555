"""Loads for a city's arrest and incident logs, which contain compound fields and share case numbers."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, expr, ifnull, lit

from casegraph.functions.addresses import address_pair
from casegraph.functions.codes import decode
from casegraph.functions.dates import (
    parse_date,
    parse_timestamp,
    format_utc_timestamp,
    concat_date_time,
)
from casegraph.functions.descriptions import (
    height_and_weight,
    sex_and_race,
    statute_and_qualifier,
)
from casegraph.functions.identifiers import build_composite_id, build_prefixed_id
from casegraph.functions.names import split_name_suffixes
from casegraph.functions.text import clean
from casegraph.operators.graph import Edge, Entity, GraphMapping
from casegraph.operators.graph_views import get_edge_endpoints
from casegraph.operators.joins import count_reachable, union_all
from casegraph.operators.records import MergedProperty, RecordMapping, every, last
from casegraph.plans.police.races import ethnicity_term, race_term
from casegraph.plans.steps import run_steps
from casegraph.sources.feeds import read_valid_records, read_feed
from casegraph.store import Load, Snapshot, Store

LOG_PREFIX = "LPD"
LOG_ZONE = "America/New_York"
SEX_CODES = {"FEMALE": "F", "MALE": "M"}

_CASE_NUMBER_COLUMN = "Case # Off. Seq."


def arrestee_fields() -> dict[str, Column]:
    """Return expressions that parse the arrestee's attributes from the arrest log's compound fields."""
    name, suffixes = split_name_suffixes("Name")
    sex, race = sex_and_race("sex_race")
    height, weight = height_and_weight("Height- Weight")
    return {
        "given": name.given,
        "middle": name.middle_text,
        "surname": name.surname,
        "suffixes": suffixes,
        "sex": decode(sex, SEX_CODES),
        "race": race_term(race, "arrest_log"),
        "ethnicity": ethnicity_term(race, "arrest_log"),
        "height_in": height,
        "weight_lb": weight,
    }


def _parse_log_timestamp(
    date_col: str, time_col: str, default_time: str | None = None
) -> Column:
    return parse_timestamp(
        concat_date_time(date_col, time_col, default_time),
        "yyyy/M/d H:mm",
        zone=LOG_ZONE,
    )


def arrest_log_mapping() -> GraphMapping:
    """Build the arrest log mapping, with suspects keyed by name and birth date and arrest details on the edge."""
    arrest_address, incident_address = address_pair("arrest_incident_addresses")
    suspect = Entity(
        "suspects",
        build_composite_id(" ", "Name", "DOB"),
        parsed={"DOB": lambda cell: parse_date(cell, "yyyy/M/d")},
        derived=arrestee_fields(),
    )
    address = Entity("addresses", incident_address)
    incident = Entity(
        "incidents",
        build_prefixed_id(LOG_PREFIX, "Case Number"),
        derived={"incident_address": incident_address},
    )
    offense = Entity(
        "offenses", build_prefixed_id(LOG_PREFIX, "bookingnum"), columns=["Charge"]
    )
    arrest = Edge(
        "arrested_in",
        suspect,
        incident,
        columns=["bookingnum", "Charge", "type_charge"],
        derived={
            "arrest_address": arrest_address,
            "arrested": format_utc_timestamp(_parse_log_timestamp("arr_date", "Time")),
        },
    )
    edges = [arrest, Edge("occurred_at", incident, address)]
    return GraphMapping("arrest_log", [suspect, address, incident, offense, *edges])


def load_arrest_log(load: Load, source_dir: str) -> None:
    """Write new versions of the arrest log's sets, preserving data merged from incident files."""
    load.refresh(
        arrest_log_mapping().apply(read_feed(load.spark, source_dir, "arrest_log"))
    )


def arrest_log_graph(
    spark: SparkSession, source_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Load the arrest log as suspects, incidents, addresses and offenses."""
    store = Store(spark, store_dir)
    with store.load("arrest_log") as load:
        load_arrest_log(load, source_dir)
    return store.graph(*load.sets)


def arrestee_fields_parse(spark: SparkSession, source_dir: str) -> DataFrame:
    """Parse the arrest log's compound fields: name and suffixes, sex and race, height and weight, and two addresses."""
    fields = arrestee_fields()
    fields["arrest_address"], fields["incident_address"] = address_pair(
        "arrest_incident_addresses"
    )
    records = read_valid_records(spark, source_dir, "arrest_log")
    return records.select("record_id", *fields.values()).toDF("record_id", *fields)


def charge_text_parse(spark: SparkSession, source_dir: str) -> DataFrame:
    """Extract the statute and its qualifier from each distinct charge text in the arrest log."""
    charges = read_valid_records(spark, source_dir, "arrest_log").select(
        clean("Charge").alias("text")
    )
    charge_counts = charges.filter("text IS NOT NULL").groupBy("text").count()
    parsed = charge_counts.select("text", *statute_and_qualifier("text"), "count")
    return parsed.toDF("charge", "statute", "qualifier", "mentions")


def incident_details() -> dict[str, MergedProperty]:
    """Return the incident report properties and their merge rules. Missing times default to noon."""
    return {
        "reported_at": last(
            _parse_log_timestamp("Rpt. Date Rpt. Time Rpt. Day", "OLrep-time", "12:00")
        ),
        "started_at": last(
            _parse_log_timestamp(
                "From Date From Time From Day", "OLstart-time", "12:00"
            )
        ),
        "ended_at": last(
            _parse_log_timestamp("To Date To Time To Day", "OLend-time", "12:00")
        ),
        "status": last("Case Status"),
        "location": last("Location"),
        "narrative": last("comments"),
        "classes": every("Class"),
    }


def incident_mapping() -> GraphMapping:
    """Build the mapping that enriches the arrest log's incidents with report details and its addresses with beats."""
    values = {name: prop.value for name, prop in incident_details().items()}
    details = {
        name: format_utc_timestamp(value) if name.endswith("_at") else value
        for name, value in values.items()
    }
    incident = Entity(
        "incidents", build_prefixed_id(LOG_PREFIX, _CASE_NUMBER_COLUMN), derived=details
    )
    address = Entity(
        "addresses", "Location", derived={"beat": "Beat Sector Neighborhood"}
    )
    return GraphMapping("incident_log", [incident, address])


def load_incident_log(load: Load, source_dir: str) -> None:
    """Merge all incident files into the graph, tracking the latest values in ``incident_records``."""
    reports = read_feed(load.spark, source_dir, "incident_log")
    merge_key = {"incident_id": build_prefixed_id(LOG_PREFIX, _CASE_NUMBER_COLUMN)}
    load.merge(incident_mapping().apply(reports))
    load.merge(
        RecordMapping(
            "incident_records", merge_key, incident_details(), source="incident_log"
        ).apply(reports)
    )


def _load_incident_stubs(load: Load, source_dir: str) -> None:
    stub_mapping = GraphMapping(
        "arrest_log",
        [Entity("incidents", build_prefixed_id(LOG_PREFIX, "Case Number"))],
    )
    load.merge(stub_mapping.apply(read_feed(load.spark, source_dir, "arrest_log")))


def incident_log_upsert(
    spark: SparkSession, source_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Upsert all incident files into the incidents referenced by the arrest log, and their beats into the addresses."""
    store = Store(spark, store_dir)
    steps = {"incident_stubs": _load_incident_stubs, "incident_log": load_incident_log}
    run_steps(store, source_dir, steps, list(steps))
    case_ids = read_valid_records(spark, source_dir, "arrest_log").select(
        build_prefixed_id(LOG_PREFIX, "Case Number"), lit(True)
    )
    arrests = case_ids.toDF("incident_id", "has_arrest").dropna().distinct()
    reports = store.read("incident_records").withColumn("has_report", lit(True))
    outcome_sql = "CASE WHEN has_report IS NULL THEN 'untouched' WHEN has_arrest THEN 'updated' ELSE 'inserted' END"
    incidents = reports.join(arrests, "incident_id", "full").withColumn(
        "classes", ifnull("classes", array())
    )
    return incidents.selectExpr(
        "incident_id", f"{outcome_sql} AS outcome", *incident_details()
    )


def summarize_addresses(snapshot: Snapshot) -> DataFrame:
    """Aggregate beats and incident statistics for each stored address."""
    locations = get_edge_endpoints(snapshot.graph("occurred_at")).selectExpr(
        "target AS address", "id AS incident_id"
    )
    arrests = get_edge_endpoints(snapshot.graph("arrested_in")).select("target", "id")
    reports = snapshot.read("incident_records").select(
        "incident_id", "reported_at", "classes"
    )
    incidents = locations.join(reports, "incident_id", "left").selectExpr(
        "* EXCEPT (classes)",
        "classes IS NULL AS is_stub",
        "posexplode_outer(classes) AS (nth, class)",
    )
    beats = snapshot.graph("addresses").selectExpr(
        "id AS address", "if(property = 'beat', value, NULL) AS beat"
    )
    return (
        union_all([beats, incidents, count_reachable(locations, arrests, "suspects")])
        .groupBy("address")
        .agg(
            expr("sort_array(collect_set(beat)) AS beats"),
            expr(
                "count_if(incident_id IS NOT NULL AND ifnull(nth, 0) = 0) AS incidents"
            ),
            expr("count_if(is_stub) AS stubs"),
            expr("ifnull(max(suspects), 0) AS suspects"),
            expr("sort_array(collect_set(class)) AS classes"),
            expr("max(reported_at) AS last_reported_at"),
        )
    )


def police_logs_run(
    spark: SparkSession, source_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Load the arrest log and all incident files into one graph, and summarize each address across both."""
    store = Store(spark, store_dir)
    steps = {"arrest_log": load_arrest_log, "incident_log": load_incident_log}
    run_steps(store, source_dir, steps, list(steps))
    return summarize_addresses(store.snapshot())
