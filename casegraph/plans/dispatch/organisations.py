"""Load the businesses and institutions that appear as parties in calls."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, upper

from casegraph.functions.codes import decode
from casegraph.functions.names import is_organisation, organisation_name
from casegraph.operators.graph import Edge, Entity, GraphMapping
from casegraph.operators.records import RecordMapping, every
from casegraph.plans.dispatch.fields import home_address
from casegraph.plans.dispatch.mappings import PARTY_ROLES, party_id
from casegraph.sources.tables import read_table
from casegraph.store import Store


def organisation_mapping() -> GraphMapping:
    """Map each party to an organisation with its full name, linked by role to the shared ``calls`` set."""
    party = Entity(
        "organisations", party_id(), derived={"name": organisation_name("oname")}
    )
    call = Entity("calls", "dis_id")
    edge_properties = {"role": decode("person_type", PARTY_ROLES)}
    return GraphMapping(
        "dispatch_persons",
        [party, call, Edge("named_in", party, call, derived=edge_properties)],
    )


def dispatch_organisations_load(
    spark: SparkSession, source_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Load the organisations named in calls, and list each name with its spellings, calls, roles and addresses.

    A party can have several names over time, so per-name attributes are stored in ``organisation_names`` and
    name-to-party links in ``organisation_parties``.
    """
    aggregations = {
        "spellings": every(organisation_name("oname")),
        "calls": every("dis_id"),
        "roles": every(decode("person_type", PARTY_ROLES)),
        "addresses": every(home_address().id),
    }
    key = {"organisation": upper("oname")}
    names_mapping = RecordMapping(
        "organisation_names", key, aggregations, source="dispatch_persons"
    )
    parties_mapping = RecordMapping(
        "organisation_parties", key | {"party": party_id()}, source="dispatch_persons"
    )
    organisations = read_table(spark, source_dir, "dispatch_persons").filter(
        is_organisation("oname")
    )
    store = Store(spark, store_dir)
    with store.load("organisations") as load:
        for mapping in (organisation_mapping(), names_mapping, parties_mapping):
            load.merge(mapping.apply(organisations))
    party_counts = (
        store.read(parties_mapping.set_name)
        .groupBy(*key)
        .agg(count("*").alias("parties"))
    )
    spellings_column, *other_columns = aggregations
    return (
        store.read(names_mapping.set_name)
        .join(party_counts, list(key))
        .select(*key, spellings_column, "parties", *other_columns)
    )
