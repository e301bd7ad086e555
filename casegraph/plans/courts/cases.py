"""Load the court clerk's case and charge feeds, which join on the arrest tracking number (ATN)."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from casegraph.functions.dates import short_us_date
from casegraph.functions.identifiers import base64_id
from casegraph.functions.names import split_given_first
from casegraph.operators.graph import Edge, Entity, GraphMapping, map_graph
from casegraph.operators.records import RecordMapping, every, greatest, last
from casegraph.operators.rejects import REJECT_COLUMN
from casegraph.sources.feeds import FEED_COLUMNS, read_feed
from casegraph.sources.schemas import span
from casegraph.store import Store


def case_mapping() -> GraphMapping:
    """Build the mapping for a case, its charge stub and its defendant, whose id is derived from their attributes."""
    name = split_given_first("Defendant Name")
    defendant = Entity(
        "defendants",
        base64_id("Defendant Name", "Gender", "Race", "DOB"),
        columns=["Gender", "Race"],
        parsed={"DOB": short_us_date},
        derived={
            "given": name.given,
            "middle": name.first_middle,
            "surname": name.surname,
        },
    )
    case = Entity("cases", "Case", columns=["ATN"])
    charge = Entity("charges", "ATN")
    edges = [
        Edge("person_in", defendant, case),
        Edge("charge_in", charge, case),
        Edge("charged_with", charge, defendant),
    ]
    return GraphMapping("court_cases", [defendant, case, charge, *edges])


def charge_mapping() -> GraphMapping:
    """Build the mapping for charge details."""
    charge = Entity(
        "charges",
        "ATN",
        columns=span(FEED_COLUMNS["court_charges"], "Description", "Charge Status"),
        parsed={"Incident Date": short_us_date, "Referral Date": short_us_date},
    )
    return GraphMapping("court_charges", [charge])


def court_cases_graph(
    spark: SparkSession, source_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Load cases and defendants as new versions, and merge the charges from both feeds into one set."""
    store = Store(spark, store_dir)
    mappings = (case_mapping(), charge_mapping())
    graph = map_graph(
        *(
            (mapping, read_feed(spark, source_dir, mapping.source))
            for mapping in mappings
        )
    )
    store.merge("court_cases", graph, replacing=set(graph.sets) - {"charges"})
    return store.graph(*graph.sets)


def court_charges_upsert(
    spark: SparkSession, source_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Store a stub for each charge referenced by a case, then upsert the charge details.

    The graph's ``charges`` set accumulates all values, while ``charge_records`` tracks the latest.
    """
    details = {
        "incident_date": last(short_us_date("Incident Date")),
        "referral_date": last(short_us_date("Referral Date")),
        "plea": last("Plea"),
        "disposition": last("Dispo"),
        "status": last("Charge Status"),
        "descriptions": every("Description"),
    }
    source_flags = {
        "has_case": greatest("is_stub"),
        "has_details": greatest(~col("is_stub")),
    }
    charges = read_feed(spark, source_dir, "court_charges").withColumn(
        "is_stub", lit(False)
    )
    stubs = read_feed(spark, source_dir, "court_cases").selectExpr(
        "record_id", "ATN", "true AS is_stub", REJECT_COLUMN
    )
    empty_columns = {
        name: lit("") for name in FEED_COLUMNS["court_charges"] if name != "ATN"
    }
    inputs = {"court_cases": stubs.withColumns(empty_columns), "court_charges": charges}

    store = Store(spark, store_dir)
    with store.loads(list(inputs)) as loads:
        for feed, df in inputs.items():
            mapping = RecordMapping(
                "charge_records", {"atn": "ATN"}, details | source_flags, source=feed
            )
            loads[feed].merge(mapping.apply(df))
            loads[feed].merge(GraphMapping(feed, charge_mapping().members).apply(df))
    outcome = "CASE WHEN NOT has_details THEN 'stub' WHEN has_case THEN 'filled' ELSE 'inserted' END"
    return store.read("charge_records").selectExpr(
        "atn", f"{outcome} AS outcome", *details
    )
