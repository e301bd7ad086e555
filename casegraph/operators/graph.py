"""Mapping rows to a property graph.

::

    person = Entity("people", id="SSN", columns=["Name"], parsed={"DOB": us_date})
    arrest = Entity("arrests", id=build_prefixed_id("PD", "Arrest #"), columns=["Offense"])
    GraphMapping("arrest_report", [person, arrest, Edge("arrested_in", person, arrest)]).apply(rows)

A graph is a table of *facts*: ``set_name, id, target, property, value``. An entity row populates only the
first two columns, an edge row also has a ``target``, and each property value is an additional row. For keyed
edges, a sixth column, ``edge_id``, distinguishes parallel edges between the same endpoints.

Merging graphs is then a plain ``DISTINCT``. It pre-aggregates before the shuffle and partitions by the
whole fact, so an entity with millions of mentions or values is never collected in one task. A mapping costs
one scan and one shuffle regardless of how many sets it populates, and edges need no join because both
endpoints come from the same row.

Until they are unpacked, the facts that a row produces for one member (an entity or edge) are packed into an
array called a *bundle*. Large loads can merge bundles instead of individual facts; see :func:`map_graph`.
"""

from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass, field, replace
from functools import cached_property, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    broadcast,
    col,
    collect_set,
    concat,
    count,
    expr,
    flatten,
    get,
    ifnull,
    inline_outer,
    isnotnull,
    isnull,
    lit,
    nvl2,
    struct,
    transform,
    xxhash64,
)

from casegraph.catalog.model import Catalog
from casegraph.functions.identifiers import build_hashed_id, to_path_safe
from casegraph.functions.text import Cell, clean, column, quoted, to_sql_literal
from casegraph.operators.cleaning import clean_padded_cells, get_string_columns
from casegraph.operators.joins import union_all
from casegraph.operators.merge import MergeRule
from casegraph.operators.rejects import (
    MISSING_ID,
    MISSING_KEY,
    REJECT_COLUMN,
    UNPARSABLE,
    build_reject,
    with_reject_column,
)
from casegraph.operators.set_rows import PackedRows, SetRows
from casegraph.operators.tallies import (
    COPIES_COLUMN,
    MAPPED_COLUMN,
    TALLY_COLUMN,
    MappingMetrics,
    with_mapped_flag,
    with_tallies,
)

FACT_COLUMNS = ("set_name", "id", "target", "property", "value")
FACT_SCHEMA = ", ".join(f"{name} string" for name in FACT_COLUMNS)
FACT_RULE = MergeRule(FACT_COLUMNS)
EDGE_ID = "edge_id"
KEYED_FACT_RULE = MergeRule((*FACT_COLUMNS, EDGE_ID))

Parser = Callable[[str], Column]

_MENTION_FIELDS = ("set_name", "id", "target", EDGE_ID, "reason", "bundle")

# A member is a hot key if its distinct bundles in the sample reach the threshold (about 2,000 in the full input).
_SKEW_SAMPLE_FRACTION = 0.01
_HOT_KEY_SAMPLE_THRESHOLD = 20


@dataclass(frozen=True, eq=False, kw_only=True)
class _Member:
    """Base class for entities and edges that defines the sources of their properties.

    ``columns`` are copied under their own names. ``parsed`` applies a parser to the column named after the
    property, or to another column given as ``(column, parser)``; unparsable values are quarantined.
    ``derived`` accepts any expression, and an array produces multiple values. Both override a copied column
    of the same name. If ``when`` is set, only rows that satisfy the condition emit the member.
    """

    columns: Sequence[str] = ()
    parsed: Mapping[str, Parser | tuple[str, Parser]] = field(default_factory=dict)
    derived: Mapping[str, Cell] = field(default_factory=dict)
    when: Column | None = None

    @property
    def property_names(self) -> list[str]:
        return list(dict.fromkeys([*self.columns, *self.parsed, *self.derived]))

    def parsers(self) -> dict[str, tuple[str, Parser]]:
        """Return the source column and parser of each parsed property."""
        return {
            name: (name, entry) if callable(entry) else entry
            for name, entry in self.parsed.items()
        }

    def properties(self) -> dict[str, Cell]:
        """Return the source column or expression of each property."""
        parsed = {
            name: parse(source_col)
            for name, (source_col, parse) in self.parsers().items()
        }
        return {**{name: name for name in self.columns}, **parsed, **self.derived}


@dataclass(frozen=True, eq=False)
class Entity(_Member):
    """An entity that each row emits into a set. If its id is missing, it is quarantined along with its values."""

    set_name: str
    id: Cell

    def declaration(self) -> Catalog:
        """Return a catalog declaring the set and type inferred from this entity."""
        return Catalog.for_set(
            self.set_name, ("id",), dict.fromkeys(self.property_names, "string")
        )


@dataclass(frozen=True, eq=False)
class Edge(_Member):
    """An edge between two entities from the same row, emitted only when both exist.

    Edges with the same endpoints are merged unless they differ in their ``key`` or their generated ``id``. Key
    fields are also stored as properties. An edge with a missing key field or id is quarantined. A
    ``bidirectional`` edge set is stored once and traversed in both directions.
    """

    set_name: str
    source: Entity
    target: Entity
    key: Mapping[str, Cell] = field(default_factory=dict)
    id: Cell | None = None
    bidirectional: bool = False

    @property
    def is_keyed(self) -> bool:
        return bool(self.key) or self.id is not None

    @property
    def property_names(self) -> list[str]:
        return list(dict.fromkeys([*self.key, *super().property_names]))

    def properties(self) -> dict[str, Cell]:
        return {**super().properties(), **self.key}

    def own_id(self) -> Cell:
        """Return the generated id if set, otherwise a hash of the set name, both endpoint ids and the key."""
        if self.id is not None:
            return self.id
        parts = (self.source.id, self.target.id, *self.key.values())
        return build_hashed_id(
            self.set_name, *(clean(column(part).cast("string")) for part in parts)
        )

    def declaration(self) -> Catalog:
        """Return a catalog declaring the set and type inferred from this edge."""
        datatypes = dict.fromkeys(self.property_names, "string")
        endpoint_sets = (self.source.set_name, self.target.set_name)
        return Catalog.for_set(
            self.set_name,
            ("id", "target", *self.key),
            datatypes,
            endpoint_sets,
            self.bidirectional,
        )


@dataclass(frozen=True)
class GraphMapping:
    """A mapping from each row of one input to entities and edges.

    String inputs are trimmed and blanks converted to null before expressions are evaluated. Results are stored as
    trimmed strings, and blank results are dropped. ``source`` and the input's first column identify a quarantined
    row. Sets missing from ``catalog`` are inferred from the members. ``scope`` names a column, such as the
    sending agency; the data for each of its values is stored and versioned separately.
    """

    source: str
    members: Sequence[Entity | Edge]
    catalog: Catalog = field(default_factory=Catalog)
    scope: str | None = None

    def __post_init__(self) -> None:
        if not self.members:
            raise ValueError(f"the mapping of {self.source} is empty")
        for edge in self.members:
            if isinstance(edge, Edge) and not {edge.source, edge.target} <= set(
                self.members
            ):
                raise ValueError(
                    f"an end of {edge.set_name} is not a member of the mapping of {self.source}"
                )

    @property
    def sets(self) -> tuple[str, ...]:
        """The names of the sets that the mapping populates."""
        return tuple(dict.fromkeys(member.set_name for member in self.members))

    @property
    def keyed_edges(self) -> list[Edge]:
        return [
            member
            for member in self.members
            if isinstance(member, Edge) and member.is_keyed
        ]

    def declarations(self) -> Catalog:
        """Return the catalog, extended with inferred declarations for any undeclared sets."""
        undeclared = (
            member
            for member in self.members
            if self.catalog.type_of(member.set_name) is None
        )
        return reduce(
            Catalog.ensure,
            (member.declaration() for member in undeclared),
            self.catalog,
        )

    def apply(self, rows: DataFrame) -> SetRows:
        """Map the rows to deduplicated facts and rejects."""
        return map_graph((self, rows))

    def apply_counted(self, rows: DataFrame, where: Column | None = None) -> SetRows:
        """Like :meth:`apply`, but map only rows whose raw values satisfy ``where`` and collect metrics on all rows."""
        return map_graph_with_metrics((self, rows), where=where)


def map_graph(
    *inputs: tuple[GraphMapping, DataFrame], by_member: bool = False
) -> SetRows:
    """Apply each mapping to its DataFrame and combine the results into one graph with a single shuffle.

    ``by_member`` produces the same facts, but shuffles one row per member rather than per fact, both here and in
    :meth:`SetRows.gathered`, and keeps each member's facts adjacent. It suits large inputs that are cheap to
    read twice, because a sampling pass must first detect hot keys: members with too many values for one row.
    """
    mappings = [mapping for mapping, _ in inputs]
    codec = _BundleCodec(mappings)
    expanders = [_MappingExpander(mapping, rows, codec) for mapping, rows in inputs]
    mentions_df = union_all(expander.mentions() for expander in expanders)
    if not by_member:
        return _build_graph_rows(codec.unpack(mentions_df).distinct(), mappings)
    merged_df = _merge_bundles(
        mentions_df, union_all(expander.sampled_mentions() for expander in expanders)
    )
    return replace(
        _build_graph_rows(codec.unpack(merged_df), mappings),
        packed=PackedRows(merged_df, codec.unpack),
    )


def map_graph_with_metrics(
    *inputs: tuple[GraphMapping, DataFrame], where: Column | None = None
) -> SetRows:
    """Like :func:`map_graph`, but map only rows that satisfy ``where`` and collect metrics on all input rows."""
    mappings = [mapping for mapping, _ in inputs]
    codec = _BundleCodec(mappings)
    expanders = (
        _MappingExpander(mapping, with_mapped_flag(rows, where), codec)
        for mapping, rows in inputs
    )
    facts_df = codec.unpack(
        union_all(
            expander.mentions(tally_source=index)
            for index, expander in enumerate(expanders)
        )
    )
    metrics = MappingMetrics(
        *([member.set_name for member in mapping.members] for mapping in mappings)
    )
    distinct_df = metrics.watch(
        facts_df.groupBy(facts_df.columns).agg(count("*").alias(COPIES_COLUMN))
    )
    return replace(_build_graph_rows(distinct_df, mappings), meter=metrics)


def _build_graph_rows(facts_df: DataFrame, mappings: Sequence[GraphMapping]) -> SetRows:
    set_names = dict.fromkeys(name for mapping in mappings for name in mapping.sets)
    catalog = reduce(Catalog.ensure, (mapping.declarations() for mapping in mappings))
    scope = column("scope") if "scope" in facts_df.columns else None
    keyed_sets = {edge.set_name for mapping in mappings for edge in mapping.keyed_edges}
    unkeyed_rules = {name: FACT_RULE for name in set_names if name not in keyed_sets}
    merge_rule = KEYED_FACT_RULE if keyed_sets else FACT_RULE
    return SetRows(
        facts_df,
        column("set_name"),
        tuple(set_names),
        merge_rule,
        catalog,
        scope,
        unkeyed_rules,
    )


def _merge_bundles(mentions_df: DataFrame, sample_df: DataFrame) -> DataFrame:
    """Deduplicate facts into one bundle per member, or one bundle per fact for hot keys detected in the sample.

    The sample only affects how the work is distributed. Duplicate facts always end up in the same group.
    """
    key_columns = [name for name in mentions_df.columns if name != "bundle"]
    key_hash = xxhash64(*key_columns).alias("digest")
    bundle_counts_df = (
        sample_df.select(key_hash, xxhash64("bundle"))
        .distinct()
        .groupBy("digest")
        .count()
    )
    hot_keys_df = bundle_counts_df.filter(
        col("count") >= _HOT_KEY_SAMPLE_THRESHOLD
    ).selectExpr("digest", "true AS crowded")
    split_df = (
        mentions_df.select("*", key_hash)
        .join(broadcast(hot_keys_df), "digest", "left")
        .selectExpr("*", "explode_outer(if(crowded, bundle, NULL)) AS single")
        .withColumns(
            {
                "digest": xxhash64("digest", "single"),
                "bundle": expr("if(crowded, array(single), bundle)"),
            }
        )
    )
    # Spark sorts to compute collect_set, which is much faster when the first grouping key has high cardinality.
    grouped = split_df.groupBy("digest", *key_columns, "single")
    return grouped.agg(
        array_distinct(flatten(collect_set("bundle"))).alias("bundle")
    ).drop("digest", "single")


class _BundleCodec:
    """The bundle encoding: an array of strings, each a fixed-width property index followed by the value.

    Index 0 marks the member's existence. Null elements are ignored.
    """

    def __init__(self, mappings: Sequence[GraphMapping]):
        names = (
            name
            for mapping in mappings
            for member in mapping.members
            for name in member.property_names
        )
        self._numbers = {
            name: index for index, name in enumerate([None, *dict.fromkeys(names)])
        }
        self._width = len(str(len(self._numbers)))

    def prefix(self, property_name: str | None) -> str:
        """Return the zero-padded index that prefixes a property's encoded values."""
        return str(self._numbers[property_name]).zfill(self._width)

    def unpack(self, bundles_df: DataFrame) -> DataFrame:
        """Explode bundles into one row per fact. For rejected members, also copy each fact into the reject struct."""
        index_sql = f"int(substring(item, 1, {self._width}))"
        # Slice as binary, since a value may not be valid UTF-8.
        value_sql = f"string(substring(binary(item), {self._width + 1}))"
        facts_df = (
            bundles_df.selectExpr("*", "explode_outer(bundle) AS item")
            .filter("item IS NOT NULL")
            .withColumn(
                "property", get(_literal_array(list(self._numbers)), expr(index_sql))
            )
            .selectExpr("*", f"if(property IS NULL, NULL, {value_sql}) AS value")
        )
        original = col(REJECT_COLUMN)
        enriched = build_reject(
            original.source,
            original.source_row,
            original.reason,
            *map(column, ("set_name", "property", "value")),
        )
        reject = (
            F.when(isnotnull(REJECT_COLUMN) & isnotnull("set_name"), enriched)
            .otherwise(original)
            .alias(REJECT_COLUMN)
        )
        extra_columns = [
            name for name in bundles_df.columns if name not in (*FACT_COLUMNS, "bundle")
        ]
        return facts_df.select(
            *FACT_COLUMNS,
            *(reject if name == REJECT_COLUMN else name for name in extra_columns),
        )


class _MappingExpander:
    """Applies one mapping to one DataFrame, expanding each row into its members and their fact bundles.

    Every expression is first evaluated into its own intermediate column (a *slot*). An id is then computed once
    for an entity and all its edges, and Spark can reuse common subexpressions, e.g. across the parts of a name.
    """

    def __init__(self, mapping: GraphMapping, rows: DataFrame, codec: _BundleCodec):
        self._mapping = mapping
        self._packing = codec
        self._row_id = rows.columns[0]
        self._slots: dict[str, Column] = {}
        members = mapping.members
        self._conditions = {
            member: self._slot(member.when)
            for member in members
            if member.when is not None
        }
        self._ids = {
            member: self._slot(member.id)
            for member in members
            if isinstance(member, Entity)
        }
        self._edge_ids = {
            edge: self._slot(edge.own_id()) for edge in mapping.keyed_edges
        }
        self._values = {
            member: {
                name: self._slot(value) for name, value in member.properties().items()
            }
            for member in members
        }

        self._source_rows = rows
        self._rows = self._evaluated(rows)
        self._types = {name.lower(): datatype for name, datatype in self._rows.dtypes}

    def mentions(self, tally_source: int | None = None) -> DataFrame:
        """Return members with their bundles, plus rejects, without deduplicating. Already rejected rows pass through.

        If ``tally_source`` is set, only rows flagged as mapped emit facts, and every row emits a tally for the metrics.
        """
        return self._mentions(self._rows, tally_source)

    def sampled_mentions(self) -> DataFrame:
        """Return the mentions from a small sample of the input. Only the sampled rows are parsed."""
        return self._mentions(
            self._evaluated(
                self._source_rows.sample(fraction=_SKEW_SAMPLE_FRACTION, seed=0)
            )
        )

    def _evaluated(self, rows: DataFrame) -> DataFrame:
        evaluated_df = clean_padded_cells(with_reject_column(rows)).withColumns(
            self._slots
        )
        return clean_padded_cells(
            evaluated_df,
            [name for name in get_string_columns(evaluated_df) if name in self._slots],
        )

    @cached_property
    def _all_offers(self) -> Column:
        return array(
            *(
                mention
                for member in self._mapping.members
                for mention in self._offers(member)
            )
        )

    def _mentions(self, rows: DataFrame, tally_source: int | None = None) -> DataFrame:
        mapping = self._mapping
        scope = [to_path_safe(mapping.scope).alias("scope")] if mapping.scope else []
        emits_facts, tally_columns = isnull(REJECT_COLUMN), []
        if tally_source is not None:
            rows = with_tallies(rows, map(self._emits, mapping.members), tally_source)
            emits_facts, tally_columns = column(MAPPED_COLUMN), [TALLY_COLUMN]
        # Project the array into its own column so that it uses codegen; a generator's argument may be interpreted.
        mention_array = F.when(emits_facts, self._all_offers).alias("offers")
        mentions_df = (
            rows.select(
                column(self._row_id).alias("row_id"),
                *scope,
                *tally_columns,
                REJECT_COLUMN,
                mention_array,
            )
            .select("*", inline_outer("offers").alias(*_MENTION_FIELDS))
            .filter(
                " OR ".join(
                    f"{name} IS NOT NULL"
                    for name in ("set_name", REJECT_COLUMN, *tally_columns)
                )
            )
        )
        reject = build_reject(
            mapping.source, *map(column, ("row_id", "reason", "set_name"))
        )
        key_columns = [
            "set_name",
            "id",
            "target",
            *([EDGE_ID] if self._edge_ids else []),
        ]
        output_columns = [*key_columns, "scope"] if mapping.scope else key_columns
        bundle = expr(
            f"ifnull(bundle, array('{self._packing.prefix(None)}')) AS bundle"
        )
        return mentions_df.select(
            *output_columns,
            *tally_columns,
            nvl2("reason", reject, REJECT_COLUMN).alias(REJECT_COLUMN),
            bundle,
        )

    def _emits(self, member: Entity | Edge) -> Column:
        """Build a predicate for whether a row emits the member: its conditions hold and no required id is null."""
        required_members = (
            [member]
            if isinstance(member, Entity)
            else [member, member.source, member.target]
        )
        conditions = [
            slot
            for owner, slot in self._conditions.items()
            if owner in required_members
        ]
        id_checks = [
            f"{quoted(slot)} IS NOT NULL"
            for owner, slot in (self._ids | self._edge_ids).items()
            if owner in required_members
        ]
        return expr(" AND ".join([*conditions, *id_checks]))

    def _offers(self, member: Entity | Edge) -> Iterator[Column]:
        """Yield a mention struct for the member and its values, then a reject mention for each unparsable value."""
        entities = (
            [member] if isinstance(member, Entity) else [member.source, member.target]
        )
        id_columns = [self._ids[entity] for entity in entities]
        conditions = [
            slot
            for owner, slot in self._conditions.items()
            if owner in (member, *entities)
        ]
        if isinstance(member, Edge):
            conditions += [f"{quoted(slot)} IS NOT NULL" for slot in id_columns]

        reason = expr(f"if({quoted(id_columns[0])} IS NULL, '{MISSING_ID}', NULL)")
        if edge_id := self._edge_ids.get(member):
            id_columns, reason = [*id_columns, edge_id], expr(
                f"if({quoted(edge_id)} IS NULL, '{MISSING_KEY}', NULL)"
            )
        yield _build_mention(
            conditions, member.set_name, id_columns, reason, self._bundle(member)
        )
        for name, (source_col, _) in member.parsers().items():
            parse_failed = [
                *conditions,
                f"{quoted(self._values[member][name])} IS NULL",
                f"{quoted(source_col)} IS NOT NULL",
            ]
            bundle = expr(f"array({self._item(name, source_col)})")
            yield _build_mention(
                parse_failed, member.set_name, [], lit(UNPARSABLE), bundle
            )

    def _bundle(self, member: Entity | Edge) -> Column:
        """Build the member's bundle: its existence marker followed by its encoded property values."""
        slots = self._values[member]
        scalar_names = [
            name
            for name, slot in slots.items()
            if not self._type(slot).startswith("array")
        ]
        items = [
            f"'{self._packing.prefix(None)}'",
            *(self._item(name, slots[name]) for name in scalar_names),
        ]
        arrays = (
            self._items(name, slot)
            for name, slot in slots.items()
            if name not in scalar_names
        )
        return reduce(concat, arrays, expr(f"array({', '.join(items)})"))

    def _item(self, property_name: str, slot: str) -> str:
        return (
            f"concat('{self._packing.prefix(property_name)}', string({quoted(slot)}))"
        )

    def _items(self, property_name: str, slot: str) -> Column:
        prefix = lit(self._packing.prefix(property_name))
        return transform(
            ifnull(column(slot), array()),
            lambda item: concat(prefix, clean(item.cast("string"))),
        )

    def _slot(self, value: Cell) -> str:
        if isinstance(value, str):
            return value
        slot = f"_slot{len(self._slots)}"
        self._slots[slot] = value
        return slot

    def _type(self, slot: str) -> str:
        if slot.lower() not in self._types:
            raise ValueError(
                f"the mapping of {self._mapping.source} reads {slot!r}, which is not a column of its rows"
            )
        return self._types[slot.lower()]


def _literal_array(values: list[str | None]) -> Column:
    """Build an array column of string literals."""
    return expr(
        f"array({', '.join('string(NULL)' if value is None else to_sql_literal(value) for value in values)})"
    )


def _build_mention(
    conditions: list[str],
    set_name: str,
    id_columns: list[str],
    reason: Column,
    bundle: Column,
) -> Column:
    """Build the mention struct for one member of a row. It is null unless all the SQL conditions hold."""
    id_values = (
        expr(f"string({id_sql})")
        for id_sql in [*map(quoted, id_columns), "NULL", "NULL", "NULL"][:3]
    )
    values = (lit(set_name), *id_values, reason, bundle)
    mention = struct(
        *(value.alias(name) for value, name in zip(values, _MENTION_FIELDS))
    )
    return F.when(expr(" AND ".join(conditions)), mention) if conditions else mention
