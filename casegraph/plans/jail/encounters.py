"""Encounters between subjects and officers, stored as parallel edges when they share the same endpoints."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import collect_set, expr, isnotnull, lit

from casegraph.functions.dates import us_date
from casegraph.operators.cleaning import clean_cells
from casegraph.operators.graph import EDGE_ID, Edge, Entity, GraphMapping
from casegraph.operators.joins import skew_safe_join, with_group_size
from casegraph.sources.schemas import OFFICER_ROLES
from casegraph.sources.tables import read_table
from casegraph.store import Store

ENCOUNTERS = "encountered"


def encounter_mapping() -> GraphMapping:
    """Map each booking to edges from its subject to the officer in each role, keyed by booking and role."""
    members: list[Entity | Edge] = [subject := Entity("subjects", "mni_no")]
    for role in OFFICER_ROLES:
        officer = Entity(
            "officers", f"{role}_officer_id", when=isnotnull(f"{role}_officer_id")
        )
        key = {"jail_id": "jail_id", "role": lit(role)}
        parsers = {"booked_on": ("date_in", us_date)}
        members += officer, Edge(
            ENCOUNTERS, subject, officer, key=key, columns=["charges"], parsed=parsers
        )
    return GraphMapping("jail_bookings", members)


def officer_encounters_load(
    spark: SparkSession, source_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Merge each subject-officer encounter into the store as a separate edge, with its dates and charges."""
    bookings, charges = (
        clean_cells(read_table(spark, source_dir, name))
        for name in ("jail_bookings", "jail_charges")
    )
    charges_by_booking = charges.groupBy("jail_id").agg(
        collect_set("charge").alias("charges")
    )
    with_charges = skew_safe_join(
        bookings, charges_by_booking, "jail_id", "left"
    ).select(*bookings.columns, "charges")
    store = Store(spark, store_dir)
    store.merge("encounters", encounter_mapping().apply(with_charges))

    def collect_values_sql(property_name: str, datatype: str = "string") -> str:
        return f"sort_array(collect_list({datatype}(if(property = '{property_name}', value, NULL))))"

    edges = (
        store.graph(ENCOUNTERS)
        .groupBy(expr("id AS subject_id"), expr("target AS officer_id"), EDGE_ID)
        .agg(
            expr(f"{collect_values_sql('jail_id')}[0] AS jail_id"),
            expr(f"{collect_values_sql('role')}[0] AS role"),
            expr(f"{collect_values_sql('booked_on', 'date')} AS booked_on"),
            expr(f"{collect_values_sql('charges')} AS charges"),
        )
    )
    return with_group_size(
        edges, ["subject_id", "officer_id"], "parallel_edges"
    ).select(
        "subject_id",
        "officer_id",
        "jail_id",
        "role",
        EDGE_ID,
        "booked_on",
        "charges",
        "parallel_edges",
    )
