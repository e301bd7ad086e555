"""Loads driven by mappings declared in the catalogue."""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from casegraph.catalog.entries import read_modules
from casegraph.catalog.mappings import resolve_mappings
from casegraph.catalog.model import PropertyType, normal_name
from casegraph.folders import materialize
from casegraph.operators.graph import FACT_SCHEMA, Entity, GraphMapping, map_graph
from casegraph.operators.graph_views import build_entity_table, find_uncastable_values
from casegraph.operators.rejects import accepted, rejected
from casegraph.sources.csv_files import read_raw_csv
from casegraph.sources.feeds import HEADERS, read_feed
from casegraph.sources.literals import literal_table
from casegraph.sources.schemas import TABLES
from casegraph.sources.tables import read_table
from casegraph.store import Store

DECLARED_MODULES = ("jail_bookings", "jail_charges", "police_arrests", "health_visits")

_log = logging.getLogger(__name__)


def _read_module_rows(spark: SparkSession, source_dir: str, module: str) -> DataFrame:
    """Read the known table or feed named after the module, falling back to CSV files in a directory of that name."""
    if module in TABLES:
        return read_table(spark, source_dir, module)
    if module in HEADERS:
        return read_feed(spark, source_dir, module)
    return read_raw_csv(spark, f"{source_dir}/{module}")


def catalog_driven_load(
    spark: SparkSession,
    source_dir: str,
    store_dir: str | None = None,
    modules: Sequence[str] = DECLARED_MODULES,
) -> DataFrame:
    """Apply each module's declared mappings to the source of the same name, using keys from the catalogue.

    Mappings that cannot be resolved are skipped before any data is read. The reasons are recorded in the
    store's ``skipped_mappings`` note.
    """
    inputs, skipped = [], {}
    for module, catalog in read_modules(spark, source_dir, *modules).items():
        rows = _read_module_rows(spark, source_dir, module)
        members, skipped[module] = resolve_mappings(catalog, rows.columns)
        for problem in skipped[module]:
            _log.warning("module %s skips %s", module, problem)
        if members:
            inputs.append((GraphMapping(module, members, catalog), rows))

    store = Store(spark, store_dir)
    with store.load("declared_mappings") as load:
        load.note("skipped_mappings", skipped)
        if inputs:
            load.replace(map_graph(*inputs))
    return store.graph(*load.sets) if inputs else literal_table(spark, [], FACT_SCHEMA)


def typed_entity_table(
    spark: SparkSession,
    source_dir: str,
    store_dir: str | None = None,
    module: str = "health_visits",
    set_name: str = "HealthVisitsAdmission",
) -> DataFrame:
    """Build a wide table for a declared entity set, with one row per entity and a typed array per mapped property.

    Column names are the qualified property names with dots replaced by ``_``. The table is stored as
    ``typed.<set>``, and values that cannot be cast to their declared datatype are quarantined under the same name.
    """
    catalog = read_modules(spark, source_dir, module)[module]
    rows = _read_module_rows(spark, source_dir, module)
    members = resolve_mappings(catalog, rows.columns).members
    entities = [
        member
        for member in members
        if isinstance(member, Entity) and member.set_name == normal_name(set_name)
    ]
    if not entities:
        return literal_table(spark, [], "id string")
    fqns = dict.fromkeys(fqn for entity in entities for fqn in entity.property_names)
    datatypes = {
        fqn: catalog.properties.get(fqn, PropertyType()).datatype for fqn in fqns
    }
    facts = materialize(GraphMapping(module, entities).apply(rows).frame)
    name = f"typed.{normal_name(set_name)}"
    table = build_entity_table(accepted(facts), normal_name(set_name), datatypes)
    store = Store(spark, store_dir)
    with store.load(name) as load:
        load.put(
            name, table.toDF(*(column.replace(".", "_") for column in table.columns))
        )
        load.quarantine(
            rejected(facts).union(
                find_uncastable_values(accepted(facts), module, datatypes)
            )
        )
    return store.read(name)
