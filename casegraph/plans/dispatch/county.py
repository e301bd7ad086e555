"""Load the county's dispatch graph, either in full or one table at a time."""

from pyspark.sql import DataFrame, SparkSession

from casegraph.operators.graph import GraphMapping, map_graph, map_graph_with_metrics
from casegraph.operators.graph_views import summarize_sets
from casegraph.plans.dispatch import mappings
from casegraph.plans.run_log import log_run
from casegraph.session import short_generated_methods
from casegraph.sources.tables import read_table
from casegraph.store import Store

# A unit's id includes its timestamps, so merging an updated assignment would leave a stale unit behind.
REPLACED_SETS = ("units", "unit_in")


def load_dispatch(
    store: Store, source_dir: str, *graph_mappings: GraphMapping, logged: bool = False
) -> DataFrame:
    """Apply mappings to every row version of their source tables in one load, and return the target sets."""
    inputs = [
        (mapping, read_table(store.spark, source_dir, mapping.source))
        for mapping in graph_mappings
    ]
    graph = (
        map_graph_with_metrics(*inputs)
        if logged
        else map_graph(*inputs, by_member=True)
    )
    with short_generated_methods(store.spark), store.load("dispatch") as load:
        load.merge(graph.gathered(), replacing=REPLACED_SETS)
        if logged:
            log_run(load, graph)
    return store.graph(*graph.sets)


def county_dispatch_load(
    spark: SparkSession,
    source_dir: str,
    store_dir: str | None = None,
    logged: bool = False,
) -> DataFrame:
    """Merge all four dispatch tables into one stored graph, and summarize each of its sets.

    If ``logged`` is true, the load's counts are appended to the store's run log.
    """
    all_mappings = (
        mappings.staff_mapping(),
        mappings.call_mapping(),
        mappings.unit_mapping(),
        mappings.party_mapping(),
    )
    return summarize_sets(
        load_dispatch(Store(spark, store_dir), source_dir, *all_mappings, logged=logged)
    )


def dispatch_staff_graph(
    spark: SparkSession, source_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Load the dispatch system's logins as people, personnel records and works-as edges."""
    return load_dispatch(Store(spark, store_dir), source_dir, mappings.staff_mapping())


def dispatch_call_graph(
    spark: SparkSession, source_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Load calls for service with their zones, addresses, contacts, officers and operators."""
    return load_dispatch(Store(spark, store_dir), source_dir, mappings.call_mapping())


def dispatch_unit_graph(
    spark: SparkSession, source_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Load unit assignments as the vehicles and officers dispatched to each call."""
    return load_dispatch(Store(spark, store_dir), source_dir, mappings.unit_mapping())


def dispatch_person_graph(
    spark: SparkSession, source_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Load call parties as people, addresses and contacts, with role and age as edge properties."""
    return load_dispatch(Store(spark, store_dir), source_dir, mappings.person_mapping())


def dispatch_vehicle_graph(
    spark: SparkSession, source_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Merge each vehicle's records into one entity and link it to the calls that it was involved in."""
    return load_dispatch(
        Store(spark, store_dir), source_dir, mappings.vehicle_mapping()
    )
