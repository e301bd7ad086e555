"""Run all modules' mappings against the store's shared catalogue.

Many modules map the same columns with the same keys into their own sets. These facts are deduplicated and validated
once, as a *projection* (identified by the ``strand`` column), and fanned out to the target sets only at write time.
"""

from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import replace
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_set,
    explode,
    explode_outer,
    expr,
    get,
    ifnull,
    isnull,
    lit,
    sort_array,
    when,
)

from casegraph.catalog.entries import read_entries, read_modules
from casegraph.catalog.mappings import resolve_mappings
from casegraph.catalog.model import Catalog, DeclaredMapping, EntitySet
from casegraph.folders import materialize
from casegraph.functions.datatypes import is_castable
from casegraph.operators.graph import (
    FACT_COLUMNS,
    FACT_RULE,
    FACT_SCHEMA,
    Edge,
    Entity,
    GraphMapping,
    map_graph,
)
from casegraph.operators.rejects import (
    REJECT_COLUMN,
    UNPARSABLE,
    build_reject,
    with_reject_column,
)
from casegraph.operators.set_rows import SetRows
from casegraph.plans.metadata.catalogs import catalog_ensure
from casegraph.plans.metadata.declared_loads import DECLARED_MODULES
from casegraph.sources.literals import literal_table
from casegraph.sources.schemas import TABLES
from casegraph.sources.tables import read_table
from casegraph.store import Store

_MAPPINGS_SCHEMA = "entry_id bigint, module_name string, set_name string, loaded boolean, names array<string>"
_USAGES_SCHEMA = (
    "entry_id bigint, module_name string, set_name string, property string, strand int"
)
_ROUTES_SCHEMA = "strand int, set_name string, property string, modules array<string>"
# Each write task sorts its facts by set; this many rows fit in memory.
_FACTS_PER_TASK = 1_000_000


class _Projection(NamedTuple):
    """The entities or edges identified by ``keys`` or, if ``cells`` is set, their values in those source columns."""

    table: str
    keys: tuple[tuple[str, ...], ...]
    cells: tuple[str, ...] = ()
    datatype: str | None = None


class _ProjectionUsage(NamedTuple):
    """A mapping's use of a projection for one property or, if ``property`` is None, for its entities or edges."""

    entry_id: int
    module_name: str
    set_name: str
    property: str | None
    strand: int


class _ProjectionRegistry:
    """Tracks projections and the graph members that produce them, using projection ids as set and property names."""

    def __init__(self):
        self.numbers: dict[_Projection, int] = {}
        self._members: dict[_Projection, Entity | Edge] = {}

    def add(
        self, module: str, table: str, catalog: Catalog, members: list[Entity | Edge]
    ) -> Iterator[_ProjectionUsage]:
        """Register a module's resolved members and yield their projection usages.

        Members must be named after their mapping's entry id, and entities must come before edges.
        """
        mappings_by_id = {
            str(mapping.entry_id): mapping for mapping in catalog.mappings
        }
        for member in members:
            mapping = mappings_by_id[member.set_name]
            entities = (
                [member]
                if isinstance(member, Entity)
                else [member.source, member.target]
            )
            projection = _Projection(
                table,
                tuple(
                    _key_columns(mappings_by_id[entity.set_name], catalog)
                    for entity in entities
                ),
            )
            producer = self._maker(projection, member)
            yield _ProjectionUsage(
                mapping.entry_id,
                module,
                mapping.set_name,
                None,
                self._number(projection),
            )
            for fqn, value in member.derived.items():
                datatype = (
                    catalog.properties[fqn].datatype
                    if fqn in catalog.properties
                    else None
                )
                projection_id = self._number(
                    projection._replace(
                        cells=_source_columns(mapping, fqn), datatype=datatype
                    )
                )
                producer.derived[str(projection_id)] = value
                yield _ProjectionUsage(
                    mapping.entry_id, module, mapping.set_name, fqn, projection_id
                )

    def members(self, table: str) -> list[Entity | Edge]:
        return [
            member
            for projection, member in self._members.items()
            if projection.table == table
        ]

    def _maker(self, projection: _Projection, member: Entity | Edge) -> Entity | Edge:
        producer = replace(member, set_name=str(self._number(projection)), derived={})
        if isinstance(member, Edge):
            source, target = (
                self._members[_Projection(projection.table, (key,))]
                for key in projection.keys
            )
            producer = replace(producer, source=source, target=target)
        return self._members.setdefault(projection, producer)

    def _number(self, projection: _Projection) -> int:
        return self.numbers.setdefault(projection, len(self.numbers))


def shared_catalog_run(
    spark: SparkSession, source_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Register every module's declarations, then run its mappings using the stored keys and datatypes.

    Returns one row per mapping: whether it ran, the names on which its module conflicts with the stored catalogue,
    its item count, and its count of uncastable values. ``report.catalog_clashes`` holds both definitions for
    each conflict, and the ``skipped_mappings`` note records why mappings were skipped.
    """
    store = Store(spark, store_dir)
    conflicts = catalog_ensure(spark, source_dir, store.folder.location).filter(
        "action = 'conflict'"
    )
    module_conflicts = conflicts.join(
        read_entries(spark, source_dir).select("entry_id", "module_name"), "entry_id"
    )
    shared_catalog = store.snapshot().catalog

    registry = _ProjectionRegistry()
    usages = []
    mapping_rows = []
    skipped = {}
    for module, module_catalog in read_modules(spark, source_dir).items():
        table = _infer_source_table(module_catalog)
        catalog = replace(shared_catalog, mappings=module_catalog.mappings)
        members, skipped[module] = resolve_mappings(
            catalog, TABLES[table].names, lambda mapping: str(mapping.entry_id)
        )
        usages += registry.add(module, table, catalog, members)
        loaded_ids = {int(member.set_name) for member in members}
        for mapping in module_catalog.mappings:
            names = _referenced_names(mapping, shared_catalog)
            mapping_rows.append(
                (
                    mapping.entry_id,
                    module,
                    mapping.set_name or None,
                    mapping.entry_id in loaded_ids,
                    names,
                )
            )
    mappings = literal_table(spark, mapping_rows, _MAPPINGS_SCHEMA)
    validated = _validate_facts(
        _extract_projection_facts(spark, source_dir, registry), registry
    )
    observation = Observation()
    facts = materialize(
        validated.observe(observation, F.sum(_copies(registry, usages)).alias("total"))
    )
    mapping_counts = materialize(_count_by_mapping(facts, usages))
    estimated_rows = observation.get["total"] or 0

    with store.load("shared_catalog") as load:
        set_names = tuple(
            dict.fromkeys(
                set_name for _, _, set_name, is_loaded, _ in mapping_rows if is_loaded
            )
        )
        load.replace(
            SetRows(
                _build_set_facts(facts, usages, estimated_rows),
                col("set_name"),
                set_names,
                FACT_RULE,
            )
        )
        load.put("report.catalog_clashes", module_conflicts)
        load.note("skipped_mappings", skipped)
    return _summarize_mappings(
        mappings, mapping_counts, store.read("report.catalog_clashes")
    )


def _infer_source_table(catalog: Catalog) -> str:
    """Return the table containing the most columns referenced by a module's mappings. Ties go to the first table."""
    source_columns = {
        source for mapping in catalog.mappings for _, source in mapping.members
    }
    return max(
        DECLARED_MODULES,
        key=lambda table: len(source_columns.intersection(TABLES[table].names)),
    )


def _referenced_names(mapping: DeclaredMapping, shared_catalog: Catalog) -> list[str]:
    type_name = shared_catalog.sets.get(mapping.set_name, EntitySet("")).type_name
    return [mapping.set_name, type_name, *(fqn for fqn, _ in mapping.members)]


def _source_columns(mapping: DeclaredMapping, fqn: str) -> tuple[str, ...]:
    return tuple(source for mapped_fqn, source in mapping.members if mapped_fqn == fqn)


def _key_columns(mapping: DeclaredMapping, catalog: Catalog) -> tuple[str, ...]:
    return tuple(
        _source_columns(mapping, fqn)[0]
        for fqn in catalog.type_of(mapping.set_name).key
    )


def _extract_projection_facts(
    spark: SparkSession, source_dir: str, registry: _ProjectionRegistry
) -> DataFrame:
    """Return the distinct facts and rejects for all projections, scanning each table once."""
    members_by_table = {table: registry.members(table) for table in DECLARED_MODULES}
    inputs = [
        (GraphMapping(table, members), read_table(spark, source_dir, table))
        for table, members in members_by_table.items()
        if members
    ]
    return (
        map_graph(*inputs).frame
        if inputs
        else with_reject_column(literal_table(spark, [], FACT_SCHEMA))
    )


def _validate_facts(facts: DataFrame, registry: _ProjectionRegistry) -> DataFrame:
    """Add each fact's projection id as ``strand`` and flag uncastable values as ``misfit``.

    The datatype lookup is safe to broadcast because the catalogue's size is bounded.
    """
    datatype_rows = [
        (projection_id, projection.datatype)
        for projection, projection_id in registry.numbers.items()
    ]
    datatypes = literal_table(
        facts.sparkSession, datatype_rows, "strand int, datatype string"
    )
    typed = facts.withColumn("strand", expr("int(ifnull(property, set_name))")).join(
        broadcast(datatypes), "strand"
    )
    is_uncastable = isnull(REJECT_COLUMN) & ifnull(
        ~is_castable("value", "datatype"), lit(False)
    )
    producer_id = col("set_name").cast("int").alias("maker")
    return typed.select(
        producer_id,
        "strand",
        "id",
        "target",
        "value",
        is_uncastable.alias("misfit"),
        REJECT_COLUMN,
    )


def _copies(registry: _ProjectionRegistry, usages: list[_ProjectionUsage]) -> Column:
    """Return the number of times the mappings use each fact's projection."""
    usage_counts = Counter(usage.strand for usage in usages)
    return get(
        lit(
            [usage_counts[projection_id] for projection_id in registry.numbers.values()]
        ),
        "strand",
    )


def _count_by_mapping(facts: DataFrame, usages: list[_ProjectionUsage]) -> DataFrame:
    """Return the ``items`` count, ``rejected`` value count and ``first_id`` for each mapping that produced output."""
    # min() over strings requires a sort, so filter out the many valid property values first.
    items_and_uncastable = facts.filter(
        f"misfit OR {REJECT_COLUMN} IS NULL AND value IS NULL"
    )
    projection_counts = items_and_uncastable.groupBy("strand").agg(
        expr("count_if(NOT misfit) AS items"),
        expr("count_if(misfit) AS rejected"),
        expr("min(if(misfit, NULL, id)) AS first_id"),
    )
    joined = projection_counts.join(
        broadcast(literal_table(facts.sparkSession, usages, _USAGES_SCHEMA)), "strand"
    )
    sums = (F.sum(name).alias(name) for name in ("items", "rejected"))
    return joined.groupBy("entry_id").agg(*sums, F.min("first_id").alias("first_id"))


def _build_set_facts(
    facts: DataFrame, usages: list[_ProjectionUsage], estimated_rows: int
) -> DataFrame:
    """Return the distinct facts and rejects for every set, using ``estimated_rows`` to choose the partition count.

    Duplicates arise only when several projections feed the same property of a set, so only those facts are shuffled
    after the fan-out. Facts sorted by id compress much better in the store.
    """
    modules_by_route = defaultdict(set)
    for usage in usages:
        modules_by_route[usage.strand, usage.set_name, usage.property].add(
            usage.module_name
        )
    source_counts = Counter(route[1:] for route in modules_by_route)
    single_source_routes = []
    multi_source_routes = []
    for route, modules in modules_by_route.items():
        (
            single_source_routes
            if source_counts[route[1:]] == 1
            else multi_source_routes
        ).append((*route, sorted(modules)))
    sort_keys = (
        "maker",
        "id",
        "target",
        "strand",
        "value",
        f"{REJECT_COLUMN}.source_row",
    )
    sorted_facts = facts.repartitionByRange(
        estimated_rows // _FACTS_PER_TASK + 1, *sort_keys
    ).sortWithinPartitions(*sort_keys)
    return _fan_out_facts(sorted_facts, single_source_routes).union(
        _fan_out_facts(facts, multi_source_routes).distinct()
    )


def _fan_out_facts(facts: DataFrame, routes: list[tuple]) -> DataFrame:
    """Copy each fact to every set and property using its projection. Uncastable values are rejected once per module."""
    routed = facts.join(
        broadcast(literal_table(facts.sparkSession, routes, _ROUTES_SCHEMA)), "strand"
    )
    exploded = routed.withColumn(
        "module_name", explode_outer(when(col("misfit"), col("modules")))
    )
    cast_reject = build_reject(
        col("module_name"),
        col("id"),
        UNPARSABLE,
        *map(col, ("set_name", "property", "value")),
    )
    existing_reject = (
        col(REJECT_COLUMN)
        .withField("set_name", col("set_name"))
        .withField("field", col("property"))
    )
    return exploded.select(
        *FACT_COLUMNS,
        when(col("misfit"), cast_reject)
        .otherwise(existing_reject)
        .alias(REJECT_COLUMN),
    )


def _summarize_mappings(
    mappings: DataFrame, mapping_counts: DataFrame, conflicts: DataFrame
) -> DataFrame:
    conflicting_refs = mappings.withColumn("name", explode("names")).join(
        conflicts, ["module_name", "name"], "left_semi"
    )
    mapping_conflicts = conflicting_refs.groupBy("entry_id").agg(
        sort_array(collect_set("name")).alias("clashes")
    )
    return (
        mappings.join(mapping_conflicts, "entry_id", "left")
        .join(mapping_counts, "entry_id", "left")
        .selectExpr(
            "entry_id",
            "set_name",
            "loaded",
            "ifnull(clashes, array()) AS clashes",
            "ifnull(items, 0) AS items",
            "first_id",
            "ifnull(rejected, 0) AS rejected",
        )
    )
