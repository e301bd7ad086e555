"""Loads for a town's arrest and offense reports, which describe the same incidents."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import lit

from casegraph.functions.addresses import address_line
from casegraph.functions.dates import parse_date
from casegraph.functions.identifiers import case_root
from casegraph.functions.text import Cell
from casegraph.operators.graph import Edge, Entity, GraphMapping
from casegraph.plans.police.races import race_term
from casegraph.sources.feeds import read_feed
from casegraph.store import Store


def _parse_compact_date(cell: str) -> Column:
    return parse_date(cell, "yyyyMMdd")


def _incident_graph_elements() -> tuple[Entity, Entity, Edge]:
    """Build the incident, address and ``occurred_at`` edge shared by both report mappings."""
    incident = Entity(
        "incidents",
        case_root("casenum"),
        columns=["casenum", "ibrcode"],
        parsed={"reporteddate": _parse_compact_date},
    )
    address_key = address_line(
        "%s %s %s, %s", "StreetNum", "StreetName", "City", "State", allow_all_blank=True
    )
    address = Entity("addresses", address_key, columns=["City", "State"])
    return incident, address, Edge("occurred_at", incident, address)


def _person_entity(set_name: str, sex_col: str, person_type: Cell) -> Entity:
    return Entity(
        set_name,
        "SSN",
        columns=["lastname", "firstname"],
        parsed={"DOB": _parse_compact_date},
        derived={
            "sex": sex_col,
            "race": race_term("race", "town_arrests"),
            "persontype": person_type,
        },
    )


def town_arrest_mapping() -> GraphMapping:
    """Build the mapping that links each arrestee to the incident with ``appears_in`` and ``arrested_in`` edges."""
    incident, *location = _incident_graph_elements()
    arrestee = _person_entity("arrestees", "Sex", lit("Arrestee"))
    arrest = Edge(
        "arrested_in",
        arrestee,
        incident,
        columns=["casenum", "ibrcode", "TypeOfArrest"],
    )
    return GraphMapping(
        "town_arrests",
        [incident, *location, arrestee, arrest, Edge("appears_in", arrestee, incident)],
    )


def town_offense_mapping() -> GraphMapping:
    """Build the mapping for people named in offense reports, using a separate set because most are not suspects."""
    incident, *location = _incident_graph_elements()
    person = _person_entity("involved", "sex", "PersonType")
    return GraphMapping(
        "town_offenses",
        [incident, *location, person, Edge("involved_in", person, incident)],
    )


def town_police_graph(
    spark: SparkSession, source_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Load arrest reports as new versions, then merge offense reports into the same incidents and addresses."""
    store = Store(spark, store_dir)
    with store.load("town_police") as load:
        load.replace(
            town_arrest_mapping().apply(read_feed(spark, source_dir, "town_arrests"))
        )
        load.merge(
            town_offense_mapping().apply(read_feed(spark, source_dir, "town_offenses"))
        )
    return store.graph(*load.sets)
