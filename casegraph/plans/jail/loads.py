"""Jail load jobs. Bookings are a full export and create new versions; charges and photos are merged into them."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from casegraph.operators.graph import GraphMapping
from casegraph.operators.graph_views import get_edge_endpoints, find_dangling_endpoints
from casegraph.operators.joins import count_reachable
from casegraph.operators.set_rows import SetRows
from casegraph.plans.jail.mappings import booking_mapping, charge_mapping
from casegraph.plans.jail.photos import load_photos
from casegraph.plans.run_log import log_run
from casegraph.plans.steps import run_steps
from casegraph.sources.tables import read_table
from casegraph.store import Load, Snapshot, Store


def load_bookings(load: Load, source_dir: str, logged: bool = False) -> None:
    """Write new versions of subjects, bookings, records and officers, preserving merged charges and photos."""
    rows = _map_table(load, source_dir, booking_mapping(), logged)
    load.refresh(rows)
    if logged:
        log_run(load, rows, "jail_bookings_graph")


def load_charges(load: Load, source_dir: str, logged: bool = False) -> None:
    """Merge charges, offences and sentences, along with the booking properties that they provide."""
    rows = _map_table(load, source_dir, charge_mapping(), logged)
    load.merge(rows)
    if logged:
        log_run(load, rows, "jail_charges_graph")


def _map_table(
    load: Load, source_dir: str, mapping: GraphMapping, with_counts: bool
) -> SetRows:
    df = read_table(load.spark, source_dir, mapping.source)
    return mapping.apply_counted(df) if with_counts else mapping.apply(df)


LOADS = {"bookings": load_bookings, "charges": load_charges, "photos": load_photos}


def summarize_subjects(snapshot: Snapshot) -> DataFrame:
    """Count the bookings, charges, officers and photos for each stored subject."""
    subject_counts = (
        snapshot.graph("subjects", "booked_in", "interacted_with")
        .groupBy("id")
        .agg(
            expr("count_if(set_name = 'booked_in') AS bookings"),
            expr("count_if(set_name = 'interacted_with') AS officers"),
            expr("count_if(property = 'mugshot') AS photos"),
        )
    )
    booking_edges = get_edge_endpoints(snapshot.graph("booked_in"))
    charge_edges = get_edge_endpoints(snapshot.graph("appears_in")).select(
        "target", "id"
    )
    return subject_counts.join(
        count_reachable(booking_edges, charge_edges, "charges"), "id", "left"
    ).selectExpr(
        "id AS subject_id",
        "bookings",
        "ifnull(charges, 0) AS charges",
        "officers",
        "photos",
    )


def county_jail_run(
    spark: SparkSession,
    source_dir: str,
    store_dir: str | None = None,
    loads: Sequence[str] = tuple(LOADS),
) -> DataFrame:
    """Run the selected jail loads (bookings, charges, photos) against one store, and summarise each subject."""
    store = Store(spark, store_dir)
    run_steps(store, source_dir, LOADS, loads)
    return summarize_subjects(store.snapshot())


def jail_bookings_graph(
    spark: SparkSession,
    source_dir: str,
    store_dir: str | None = None,
    logged: bool = False,
) -> DataFrame:
    """Load wide booking rows as subjects, bookings, jail records and officers in four roles.

    If ``logged`` is true, the load's counts are appended to the store's run log.
    """
    store = Store(spark, store_dir)
    with store.load("bookings") as load:
        load_bookings(load, source_dir, logged)
    return store.graph(*load.sets)


def jail_charges_graph(
    spark: SparkSession,
    source_dir: str,
    store_dir: str | None = None,
    logged: bool = False,
) -> DataFrame:
    """Add charges, offences and sentences to the jail graph, and enrich the bookings that they reference.

    If ``logged`` is true, the load's counts are appended to the store's run log.
    """
    store = Store(spark, store_dir)
    with store.load("charges") as load:
        load_charges(load, source_dir, logged)
    return store.graph(*load.sets)


def jail_graph_integrity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Dry-run a purge of the jail's sets down to the latest bookings export, and return dangling edge endpoints.

    A load never creates an edge without both endpoints, but a version that drops data merged by other loads may
    lack entities that their edges reference. The dry run uses a temporary store and modifies no existing one.
    """
    store = Store(spark)
    with store.loads(["charges", "purge"]) as loads:
        load_charges(loads["charges"], source_dir)
        loads["purge"].replace(
            booking_mapping().apply(read_table(spark, source_dir, "jail_bookings"))
        )
    snapshot = store.snapshot()
    return find_dangling_endpoints(snapshot.graph(), snapshot.catalog)
