import json
from datetime import date

import pytest

from casegraph.catalog.documents import iter_document_entries
from casegraph.catalog.mappings import resolve_mappings
from casegraph.catalog.model import Catalog
from casegraph.plans.metadata.catalogs import (
    catalog_ensure,
    catalog_load,
    mapping_validate,
)
from casegraph.plans.metadata.declared_loads import (
    catalog_driven_load,
    typed_entity_table,
)
from tests.support.tables import collect_sorted


def mapping(alias, set_name, columns, **endpoints):
    return {
        "alias": alias,
        "set": set_name,
        "properties": [{"type": fqn, "column": name} for fqn, name in columns],
        **endpoints,
    }


LICENCES = {
    "propertyTypes": [
        {
            "datatype": "String",
            "piiField": True,
            "analyzer": "METAPHONE",
            "properties": [{"type": "who.Name"}],
        },
        {"datatype": "Date", "properties": [{"type": "who.Born"}]},
        {"datatype": "Int16", "properties": [{"type": "pet.Tag"}]},
    ],
    "entityTypes": [
        {
            "type": "who.Owner",
            "key": ["who.Name", "who.Born"],
            "properties": ["who.Name", "who.Born"],
        },
        {"type": "pet.Dog", "key": ["pet.Tag"], "properties": ["pet.Tag"]},
    ],
    "associationTypes": [
        {"type": {"type": "pet.Owns"}, "src": ["who.Owner"], "dst": ["pet.Dog"]}
    ],
    "entitySets": [
        {"name": name, "type": type_name}
        for name, type_name in [
            ("Owners", "WHO.owner"),
            ("Dogs", "pet.Dog"),
            ("Owns", "pet.Owns"),
        ]
    ],
    "mappings": [
        mapping(
            "owner", "Owners", [("who.Born", "Born"), ("who.Name", "Owner's name")]
        ),
        mapping("dog", "Dogs", [("pet.Tag", "Tag no.")]),
        mapping("owns", "Owns", [], src="owner", dst="dog"),
        mapping("backwards", "Owns", [("pet.Colour", "Colour")], src="dog", dst="cat"),
    ],
}


@pytest.fixture
def licences(tmp_path):
    """Create a source with no built-in support, consisting of a catalog file and a CSV file."""
    for folder in ("catalog", "licences"):
        (tmp_path / folder).mkdir()
    (tmp_path / "catalog" / "licences.json").write_text(json.dumps(LICENCES))
    (tmp_path / "licences" / "all.csv").write_text(
        "Owner's name,Born,Tag no.\nDoe,1980-01-02,7\nRoe,,8\n"
    )
    return str(tmp_path)


def test_new_source_requires_only_a_catalog_file(spark, store, licences):
    graph = catalog_driven_load(
        spark, licences, store.folder.location, modules=["licences"]
    )
    assert collect_sorted(
        graph.filter("property IS NULL"), "set_name", "id", "target"
    ) == [
        ("dogs", "7", None),
        ("dogs", "8", None),
        ("owners", "Doe|1980-01-02", None),
        ("owns", "Doe|1980-01-02", "7"),
    ]
    assert store.snapshot().notes["skipped_mappings"] == {
        "licences": ["mapping 'backwards': there is no column 'colour'"]
    }
    assert collect_sorted(store.quarantine("declared_mappings"), "text") == [
        (None,),
        ("Roe",),
    ]

    owners = typed_entity_table(spark, licences, module="licences", set_name="Owners")
    assert owners.columns == ["id", "who_born", "who_name"]
    assert collect_sorted(owners) == [("Doe|1980-01-02", [date(1980, 1, 2)], ["Doe"])]


def test_validation_reports_every_mapping_problem(spark, licences):
    assert collect_sorted(mapping_validate(spark, licences), "problem", "detail") == [
        ("bad_src", "dog"),
        ("not_in_type", "pet.colour"),
        ("undeclared_property", "pet.colour"),
        ("unknown_alias", "cat"),
    ]


def test_unmapped_key_skips_entity_and_its_edges(spark):
    partial_catalog = {
        **LICENCES,
        "mappings": [
            mapping("owner", "Owners", [("who.Name", "name")]),
            *LICENCES["mappings"][1:3],
        ],
    }
    members, problems = resolve_mappings(
        Catalog.from_entries(iter_document_entries(partial_catalog)),
        ["Name", "Tag no."],
    )
    assert [member.set_name for member in members] == ["dogs"] and len(problems) == 2


def test_ensure_preserves_existing_definitions_and_round_trips_through_json():
    existing = Catalog.for_set("people", ("id",), {"age": "int16"})
    merged = existing.ensure(
        Catalog.for_set("People", ("ssn",), {"age": "string", "name": "string"})
    )
    assert merged.type_of("people").key == ("people.id",)
    assert (
        merged.properties["people.age"].datatype == "int16"
        and "people.name" in merged.type_of("people").properties
    )
    assert Catalog.from_json(json.loads(json.dumps(merged.to_json()))) == merged


def test_catalog_ensure_is_idempotent(spark, store, sample_tables):
    first, second = (
        catalog_ensure(spark, sample_tables, store.folder.location) for _ in range(2)
    )
    assert (
        collect_sorted(second)
        == collect_sorted(first.replace("created", "exists", "action"))
        != collect_sorted(first)
    )


def test_flattened_catalog_is_stored_as_four_tables(spark, store, licences):
    items = catalog_load(spark, licences, store.folder.location)
    assert items.filter("relation = 'key'").count() == 3
    assert collect_sorted(
        store.read("catalog.property_types"), "name", "datatype", "pii", "analyzer"
    ) == [
        ("pet.tag", "int16", False, "STANDARD"),
        ("who.born", "date", False, "STANDARD"),
        ("who.name", "string", True, "METAPHONE"),
    ]
    assert collect_sorted(store.read("catalog.entity_types"), "key_fqns") == [
        (["pet.tag"],),
        (["who.name", "who.born"],),
    ]
    assert collect_sorted(store.read("catalog.association_types"), "src", "dst") == [
        (["who.owner"], ["pet.dog"])
    ]
    assert collect_sorted(store.read("catalog.entity_sets"), "type") == [
        ("pet.dog",),
        ("pet.owns",),
        ("who.owner",),
    ]
