"""Load the denormalized justice export, in which each row covers a person from arrest to sentencing."""

import json
from importlib import resources

from pyspark.sql import DataFrame, SparkSession

from casegraph.catalog.documents import iter_document_entries
from casegraph.catalog.mappings import build_entity_id
from casegraph.catalog.model import Catalog
from casegraph.functions.dates import us_date
from casegraph.functions.numbers import truncated_int
from casegraph.operators.graph import Edge, Entity, GraphMapping
from casegraph.sources.feeds import FEED_COLUMNS, read_feed
from casegraph.store import Store

# Maps each officer edge to that officer's badge and surname columns.
OFFICER_COLUMNS = {
    "arrested_by": ("ArrestingOfficerBadgeID", "ArrOfficerLastName"),
    "transported_by": ("TranspOfficerBadgeID", "TranspOfficerLastName"),
    "released_by": ("ReleaseOfficerBadgeID", "RelOfficerLastName"),
}
# Maps each remaining edge from the suspect to its target entity set.
RECORD_EDGES = {
    "arrested_in": "arrests",
    "charged_with": "charges",
    "in_incident": "incidents",
    "in_booking": "bookings",
    "in_case": "cases",
}
PARSERS = {
    "BirthDate": us_date,
    "IncidentDate": us_date,
    "ArrestDate": us_date,
    "SentenceTermDays": truncated_int,
}


def justice_catalog() -> Catalog:
    """Load the types and sets declared in ``justice_catalog.json``."""
    document = json.loads(
        resources.files(__package__).joinpath("justice_catalog.json").read_text()
    )
    return Catalog.from_entries(iter_document_entries(document))


def justice_mapping() -> GraphMapping:
    """Build a mapping of nine entities and eight edges around the suspect, using the catalog's keys and properties."""
    catalog = justice_catalog()
    columns_by_fqn = {
        f"justice.{name}".lower(): name for name in FEED_COLUMNS["justice"]
    }

    def build_entity(set_name: str) -> Entity:
        entity_type = catalog.type_of(set_name)
        columns = [
            columns_by_fqn[fqn]
            for fqn in entity_type.properties
            if fqn not in entity_type.key
        ]
        parsers = {name: PARSERS[name] for name in columns if name in PARSERS}
        return Entity(
            set_name,
            build_entity_id(catalog, set_name, columns_by_fqn),
            columns=columns,
            parsed=parsers,
        )

    suspect = build_entity("suspects")
    targets = {edge: build_entity(set_name) for edge, set_name in RECORD_EDGES.items()}
    for edge, (badge, surname) in OFFICER_COLUMNS.items():
        officer_id = build_entity_id(catalog, "officers", {"justice.Badge": badge})
        targets[edge] = Entity("officers", officer_id, derived={"surname": surname})
    edges = [Edge(edge, suspect, target) for edge, target in targets.items()]
    return GraphMapping("justice", [suspect, *targets.values(), *edges], catalog)


def justice_star_graph(
    spark: SparkSession, source_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Load each justice row as a star graph of nine entities and eight edges around the suspect."""
    store = Store(spark, store_dir)
    mapping = justice_mapping()
    store.replace("justice", mapping.apply(read_feed(spark, source_dir, "justice")))
    return store.graph(*mapping.sets)
