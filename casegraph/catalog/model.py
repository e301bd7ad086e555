"""In-memory model of one module's declarations, used to build query plans.

Name comparison ignores case and surrounding whitespace. The first declaration of a name takes precedence.
"""

from collections.abc import Iterable, Mapping
from dataclasses import asdict, dataclass, field, replace
from typing import Any

from pyspark.sql.types import ArrayType, DataType

from casegraph.functions.text import TRIM_CHARS

TYPE_KINDS = ("entity_type", "association_type")

_SPARK_TO_CATALOG_TYPES = {
    "bigint": "int64",
    "binary": "binary",
    "boolean": "boolean",
    "date": "date",
    "double": "double",
    "int": "int32",
    "smallint": "int16",
    "timestamp": "datetimeoffset",
}


def normal_name(name: str | None) -> str:
    """Trim and lowercase a catalog name for comparison. ``None`` becomes ``''``."""
    return (name or "").strip(TRIM_CHARS).lower()


def to_catalog_datatype(datatype: DataType) -> str:
    """Convert a Spark type to a catalog datatype name. Arrays use their element type."""
    element_type = datatype.elementType if isinstance(datatype, ArrayType) else datatype
    return _SPARK_TO_CATALOG_TYPES.get(element_type.simpleString(), "string")


def _normalize_names(names: Iterable[str | None] | None) -> tuple[str, ...]:
    return tuple(map(normal_name, names or ()))


def _ordered_union(first: Iterable[str], second: Iterable[str]) -> tuple[str, ...]:
    return tuple(dict.fromkeys([*first, *second]))


@dataclass(frozen=True)
class PropertyType:
    """A property's lowercase datatype, with flags for PII and phonetic search."""

    datatype: str | None = "string"
    personal: bool = False
    phonetic: bool = False


@dataclass(frozen=True)
class EntityType:
    """An entity type, or an association type if it declares ``src`` and ``dst`` types."""

    key: tuple[str, ...]
    properties: tuple[str, ...]
    src: tuple[str, ...] = ()
    dst: tuple[str, ...] = ()
    bidirectional: bool = False


@dataclass(frozen=True)
class EntitySet:
    """A named collection of a single entity or association type, with its contacts."""

    type_name: str
    contacts: tuple[str, ...] = ()


@dataclass(frozen=True)
class DeclaredMapping:
    """A declarative mapping of ``(fqn, source column)`` pairs, with endpoint aliases for edges."""

    alias: str
    set_name: str
    members: tuple[tuple[str, str], ...]
    src: tuple[str, ...] = ()
    dst: tuple[str, ...] = ()
    entry_id: int | None = None


@dataclass
class Catalog:
    """Declarations keyed by normalized name, plus mappings in declaration order."""

    properties: dict[str, PropertyType] = field(default_factory=dict)
    types: dict[str, EntityType] = field(default_factory=dict)
    sets: dict[str, EntitySet] = field(default_factory=dict)
    mappings: list[DeclaredMapping] = field(default_factory=list)

    @classmethod
    def from_entries(cls, entries: Iterable[Mapping[str, Any]]) -> "Catalog":
        """Build a catalog from rows with the ``catalog_entries`` schema, given in declaration order."""
        catalog = cls()
        for entry in entries:
            catalog._declare(entry)
        return catalog

    @classmethod
    def for_set(
        cls,
        name: str,
        key: tuple[str, ...],
        datatypes: Mapping[str, str],
        endpoints: tuple[str, ...] = (),
        bidirectional: bool = False,
    ) -> "Catalog":
        """Build a catalog for one set, with a type and a property namespace of the same name.

        For an edge set, ``endpoints`` names the source and target sets.
        """
        name, endpoints = normal_name(name), _normalize_names(endpoints)
        properties = {
            f"{name}.{normal_name(prop)}": PropertyType(datatypes.get(prop, "string"))
            for prop in key
        }
        properties |= {
            f"{name}.{normal_name(prop)}": PropertyType(datatype)
            for prop, datatype in datatypes.items()
        }
        entity_type = EntityType(
            tuple(properties)[: len(key)],
            tuple(properties),
            endpoints[:1],
            endpoints[1:],
            bidirectional,
        )
        return cls(properties, {name: entity_type}, {name: EntitySet(name)})

    def type_of(self, set_name: str) -> EntityType | None:
        """Return the type of a set, or ``None`` if the set or its type is not declared."""
        entity_set = self.sets.get(normal_name(set_name))
        return self.types.get(entity_set.type_name) if entity_set else None

    def ensure(self, required: "Catalog") -> "Catalog":
        """Return a copy of this catalog with any missing declarations added from ``required``.

        Existing types gain missing properties and endpoint types. Keys and datatypes are never overwritten.
        """
        types = dict(self.types)
        for name, required_type in required.types.items():
            existing = types.get(name, required_type)
            types[name] = replace(
                existing,
                properties=_ordered_union(
                    existing.properties, required_type.properties
                ),
                src=_ordered_union(existing.src, required_type.src),
                dst=_ordered_union(existing.dst, required_type.dst),
            )
        return Catalog(
            required.properties | self.properties,
            types,
            required.sets | self.sets,
            self.mappings,
        )

    def definitions(self) -> list[tuple[str, str, str]]:
        """Return ``(kind, name, definition)`` tuples for each property's datatype, type's key and set's type."""
        return [
            *(
                ("property", name, prop.datatype or "")
                for name, prop in self.properties.items()
            ),
            *(
                (TYPE_KINDS[bool(type_def.src)], name, ",".join(type_def.key))
                for name, type_def in self.types.items()
            ),
            *(
                ("entity_set", name, entity_set.type_name)
                for name, entity_set in self.sets.items()
            ),
        ]

    def redefined(self, definitions: Iterable[tuple[str, str, str]]) -> "Catalog":
        """Return a copy with the given :meth:`definitions` applied as overrides. The last duplicate takes precedence."""
        updated = Catalog(dict(self.properties), dict(self.types), dict(self.sets))
        for kind, name, definition in definitions:
            if kind == "property":
                updated.properties[name] = replace(
                    self.properties.get(name, PropertyType()), datatype=definition
                )
            elif kind == "entity_set":
                updated.sets[name] = replace(
                    self.sets.get(name, EntitySet(definition)), type_name=definition
                )
            else:
                key = tuple(definition.split(",")) if definition else ()
                updated.types[name] = replace(
                    self.types.get(name, EntityType(key, key)), key=key
                )
        return updated

    def clashes(self, required: "Catalog") -> list[dict[str, str]]:
        """Return conflicts with ``required``, including both definitions. :meth:`ensure` keeps the stored one."""
        existing = {
            (kind in TYPE_KINDS or kind, name): definition
            for kind, name, definition in self.definitions()
        }
        return [
            {"kind": kind, "name": name, "stored": stored, "required": definition}
            for kind, name, definition in required.definitions()
            if (stored := existing.get((kind in TYPE_KINDS or kind, name), definition))
            != definition
        ]

    def mapped_columns(self, columns: Iterable[str]) -> list[tuple[str, str]]:
        """Return the distinct ``(column, fqn)`` pairs mapped from the given columns."""
        column_lookup = {normal_name(name): name for name in columns}
        members = (member for mapping in self.mappings for member in mapping.members)
        return list(
            dict.fromkeys(
                (column_lookup[source], fqn)
                for fqn, source in members
                if source in column_lookup
            )
        )

    def to_json(self) -> dict[str, Any]:
        """Serialize properties, types and sets to a dict. Mappings are job-specific and are excluded."""
        return {
            name: section
            for name, section in asdict(self).items()
            if name != "mappings"
        }

    @classmethod
    def from_json(cls, data: Mapping[str, Any]) -> "Catalog":
        """Deserialize a catalog from the output of :meth:`to_json`."""

        def parse_section(name: str, item_cls: type) -> dict[str, Any]:
            return {
                key: item_cls(
                    **{
                        attr: tuple(value) if isinstance(value, list) else value
                        for attr, value in item.items()
                    }
                )
                for key, item in data[name].items()
            }

        return cls(
            parse_section("properties", PropertyType),
            parse_section("types", EntityType),
            parse_section("sets", EntitySet),
        )

    def _declare(self, entry: Mapping[str, Any]) -> None:
        kind = entry["entry_kind"]
        name = normal_name(entry.get("entry_name"))
        refers_to = normal_name(entry.get("refers_to"))
        members = [member or {} for member in entry.get("members") or ()]
        fqns = _normalize_names(member.get("fqn") for member in members)
        src = _normalize_names(entry.get("src"))
        dst = _normalize_names(entry.get("dst"))
        if kind == "properties":
            for fqn in filter(None, fqns):
                self._declare_property(fqn, entry)
        elif kind == "mapping":
            columns = _normalize_names(
                member.get("source_column") for member in members
            )
            pairs = tuple(zip(fqns, columns))
            self.mappings.append(
                DeclaredMapping(name, refers_to, pairs, src, dst, entry.get("entry_id"))
            )
        elif name and kind in TYPE_KINDS:
            key = _normalize_names(entry.get("key_fqns"))
            self.types.setdefault(
                name, EntityType(key, fqns, src, dst, bool(entry.get("bidirectional")))
            )
        elif name and kind == "entity_set":
            self.sets.setdefault(
                name, EntitySet(refers_to, _normalize_names(entry.get("contacts")))
            )

    def _declare_property(self, fqn: str, entry: Mapping[str, Any]) -> None:
        """Register a property. The first datatype is kept, but any declaration can flag it as PII or phonetic."""
        datatype = entry.get("datatype")
        existing = self.properties.get(
            fqn, PropertyType(datatype and normal_name(datatype))
        )
        self.properties[fqn] = replace(
            existing,
            personal=existing.personal or bool(entry.get("pii")),
            phonetic=existing.phonetic
            or normal_name(entry.get("analyzer")) == "metaphone",
        )
