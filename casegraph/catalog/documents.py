"""Parse catalog files written in YAML or JSON.

::

    propertyTypes:
    - {datatype: String, piiField: true, analyzer: METAPHONE, properties: [{type: who.Surname, title: Surname}]}
    entityTypes:
    - {type: who.Person, key: [who.Id], properties: [who.Id, who.Surname]}
    associationTypes:
    - {type: {type: who.Knows, key: [], properties: []}, src: [who.Person], dst: [who.Person]}
    entitySets:
    - {name: People, type: who.Person, contacts: [records@example.org]}
    mappings:
    - {alias: person, set: People, properties: [{type: who.Id, column: person_no}]}
"""

import json
from collections.abc import Iterator, Mapping
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from casegraph.folders import Folder
from casegraph.sources.schemas import TABLES

try:
    import yaml
except ImportError:
    yaml = None

CATALOG_FILE_EXTENSIONS = (".json", ".yaml", ".yml")

Document = Mapping[str, Any]


def parse_document(text: str, file_name: str) -> Document:
    """Parse a catalog file as JSON or YAML, depending on its extension."""
    if file_name.endswith(".json"):
        return json.loads(text)
    if yaml is None:
        raise ImportError(f"reading {file_name} needs PyYAML; JSON catalogues do not")
    return yaml.safe_load(text) or {}


def iter_document_entries(document: Document) -> Iterator[dict[str, Any]]:
    """Yield a document's declarations as ``catalog_entries`` rows, without ``entry_id`` or ``module_name``."""
    for group in document.get("propertyTypes") or ():
        yield {
            "entry_kind": "properties",
            "datatype": group.get("datatype"),
            "pii": group.get("piiField"),
            "analyzer": group.get("analyzer"),
            "members": [
                {"fqn": item["type"], "title": item.get("title")}
                for item in group.get("properties") or ()
            ],
        }
    for declaration in document.get("entityTypes") or ():
        yield _build_type_entry("entity_type", declaration)
    for association in document.get("associationTypes") or ():
        endpoint_fields = {
            name: association.get(name) for name in ("src", "dst", "bidirectional")
        }
        yield _build_type_entry(
            "association_type", association["type"]
        ) | endpoint_fields
    for declaration in document.get("entitySets") or ():
        yield {
            "entry_kind": "entity_set",
            "entry_name": declaration["name"],
            "refers_to": declaration.get("type"),
            "contacts": declaration.get("contacts"),
        }
    for mapping in document.get("mappings") or ():
        items = mapping.get("properties") or ()
        yield {
            "entry_kind": "mapping",
            "entry_name": mapping["alias"],
            "refers_to": mapping.get("set"),
            "members": [
                {"fqn": item["type"], "source_column": item["column"]} for item in items
            ],
            **{
                endpoint: [mapping[endpoint]]
                for endpoint in ("src", "dst")
                if endpoint in mapping
            },
        }


def _build_type_entry(kind: str, declaration: Document) -> dict[str, Any]:
    return {
        "entry_kind": kind,
        "entry_name": declaration["type"],
        "refers_to": declaration.get("baseType"),
        "key_fqns": declaration.get("key"),
        "members": [{"fqn": fqn} for fqn in declaration.get("properties") or ()],
    }


def read_documents(spark: SparkSession, path: str) -> DataFrame:
    """Read a folder of catalog files into a ``catalog_entries`` table, using each file stem as the module name."""
    folder = Folder(spark, path)
    entries = [
        {**entry, "module_name": name.rpartition(".")[0]}
        for name in folder.children()
        if name.endswith(CATALOG_FILE_EXTENSIONS)
        for entry in iter_document_entries(parse_document(folder.read_text(name), name))
    ]
    rows = [
        {**entry, "entry_id": entry_id}
        for entry_id, entry in enumerate(entries, start=1)
    ]
    return spark.createDataFrame(rows, TABLES["catalog_entries"])
