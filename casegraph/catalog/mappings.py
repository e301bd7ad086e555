"""Resolve mappings whose types and keys are declared in a catalog rather than in code."""

from collections.abc import Callable, Sequence
from operator import attrgetter
from typing import NamedTuple

from pyspark.sql.functions import array

from casegraph.catalog.model import Catalog, DeclaredMapping, normal_name
from casegraph.functions.identifiers import build_composite_id
from casegraph.functions.text import Cell, column
from casegraph.operators.graph import Edge, Entity


class UnresolvedMappingError(ValueError):
    """Raised when a mapping references a set, type, column, key or endpoint that does not exist."""


class ResolvedMappings(NamedTuple):
    """The resolved entities and edges, plus an error message for each unresolved mapping."""

    members: list[Entity | Edge]
    problems: list[str]


def resolve_mappings(
    catalog: Catalog,
    columns: Sequence[str],
    get_destination: Callable[[DeclaredMapping], str] = attrgetter("set_name"),
) -> ResolvedMappings:
    """Resolve a catalog's mappings against its types and a table's columns without reading any data.

    ``get_destination`` returns the destination name for each mapping's facts, by default its set name.
    """
    column_lookup = {normal_name(name): name for name in columns}
    resolved = ResolvedMappings([], [])
    entities: dict[DeclaredMapping, Entity] = {}
    for mapping in sorted(catalog.mappings, key=lambda mapping: bool(mapping.src)):
        try:
            sources = _get_source_columns(catalog, mapping, column_lookup)
            values = {
                fqn: _combine_columns(names) for fqn, names in sources.items() if fqn
            }
            if mapping.src:
                endpoints = (
                    _resolve_endpoint(catalog, entities, aliases)
                    for aliases in (mapping.src, mapping.dst)
                )
                resolved.members.append(
                    Edge(get_destination(mapping), *endpoints, derived=values)
                )
            else:
                key = build_entity_id(
                    catalog,
                    mapping.set_name,
                    {fqn: names[0] for fqn, names in sources.items()},
                )
                entity = Entity(get_destination(mapping), key, derived=values)
                resolved.members.append(entities.setdefault(mapping, entity))
        except UnresolvedMappingError as error:
            resolved.problems.append(f"mapping {mapping.alias!r}: {error}")
    return resolved


def build_entity_id(catalog: Catalog, set_name: str, values: dict[str, Cell]) -> Cell:
    """Build a pipe-delimited entity ID from the key properties declared by the set's type."""
    entity_type = catalog.type_of(set_name)
    values_by_fqn = {normal_name(fqn): value for fqn, value in values.items()}
    if entity_type is None or not entity_type.key:
        raise UnresolvedMappingError(f"set {set_name!r} has no declared key")
    unmapped = [fqn for fqn in entity_type.key if not fqn or fqn not in values_by_fqn]
    if unmapped:
        raise UnresolvedMappingError(f"the key properties {unmapped} are not mapped")
    return build_composite_id(
        "|", *(column(values_by_fqn[fqn]).cast("string") for fqn in entity_type.key)
    )


def _get_source_columns(
    catalog: Catalog, mapping: DeclaredMapping, column_lookup: dict[str, str]
) -> dict[str, list[str]]:
    """Return the source columns of each property, in declaration order."""
    if catalog.type_of(mapping.set_name) is None:
        raise UnresolvedMappingError(
            f"set {mapping.set_name!r} or its type is not declared"
        )
    sources: dict[str, list[str]] = {}
    for fqn, source in mapping.members:
        if source not in column_lookup:
            raise UnresolvedMappingError(f"there is no column {source!r}")
        sources.setdefault(fqn, []).append(column_lookup[source])
    return sources


def _combine_columns(names: list[str]) -> Cell:
    return (
        names[0]
        if len(names) == 1
        else array(*(column(name).cast("string") for name in names))
    )


def _resolve_endpoint(
    catalog: Catalog, entities: dict[DeclaredMapping, Entity], aliases: Sequence[str]
) -> Entity:
    alias = aliases[0] if aliases else ""
    endpoint_mapping = next(
        (mapping for mapping in catalog.mappings if alias and mapping.alias == alias),
        None,
    )
    if endpoint_mapping not in entities:
        raise UnresolvedMappingError(
            f"endpoint {alias!r} is not a usable entity mapping"
        )
    return entities[endpoint_mapping]
