"""Test multiple jobs and reruns writing to a shared store. All records are synthetic."""

from datetime import UTC, date, datetime

import pytest

from casegraph import Entity, GraphMapping
from casegraph.catalog.model import Catalog
from casegraph.folders import materialize
from casegraph.plans.registry import JOBS
from casegraph.store.images import IMAGE_SET
from tests.support.tables import collect_sorted, track_scratch_reads


@pytest.fixture
def run(spark, source, store):
    return lambda job, **options: JOBS[job](
        spark, source.path, store.folder.location, **options
    )


def collect_property_values(store, set_name):
    return collect_sorted(
        store.graph(set_name).filter("value IS NOT NULL"), "id", "property", "value"
    )


def test_upserts_incident_details_and_beats_into_edge_target_sets(run, source, store):
    source.feed("arrest_log", '"DOE, JO",1980/1/2,,,1,,,,,,A St|B St')
    source.feed(
        "incident_log", "1,2017/1/2,,,,,,THEFT,,B St,North,", ",,,,,,,,,C St,South,"
    )
    for job in ("arrest_log_graph", "incident_log_upsert", "arrest_log_graph"):
        run(job)
    assert collect_property_values(store, "addresses") == [
        ("B St", "beat", "North"),
        ("C St", "beat", "South"),
    ]
    assert [fact[1:] for fact in collect_property_values(store, "incidents")] == [
        ("classes", "THEFT"),
        ("incident_address", "B St"),
        ("location", "B St"),
        ("reported_at", "2017-01-02 17:00:00"),
    ]
    assert collect_sorted(run("police_logs_run").drop("last_reported_at")) == [
        ("B St", ["North"], 1, 0, 1, ["THEFT"]),
        ("C St", ["South"], 0, 0, 0, []),
    ]


def test_charge_upsert_populates_stub_entities(run, source, store):
    source.feed("court_cases", "c,a,,,,,,")
    run("court_cases_graph")
    source.feed("court_charges", "a,,,THEFT,,,,")
    run("court_charges_upsert")
    assert collect_property_values(store, "charges") == [("a", "Description", "THEFT")]


@pytest.mark.parametrize(
    ("job", "repeated", "counted"),
    [
        ("county_jail_run", ["bookings", "photos"], "photos"),
        ("sheriff_records_run", ["mugshots"], "mugshots"),
    ],
)
def test_images_are_deduplicated_across_reruns_and_counted_without_scanning(
    run, source, store, job, repeated, counted
):
    paths = ["booking/1.jpg", "booking/2.jpg", "mugshots/7.jpg", "mugshots/7.side.jpg"]
    files = [{"file_path": path, "file_bytes": b"picture"} for path in paths]
    source.table(
        "photo_files",
        [*files, {"file_path": "booking/unlisted.jpg", "file_bytes": b"other"}],
    )
    source.table("jail_bookings", [{"mni_no": "{m}", "jail_id": "b"}])
    source.feed("photo_list", "p1,1.jpg", "p2,2.jpg")
    source.feed("photo_index", "p1,m", "p2,m")
    for summary_df in (run(job), *(run(job, loads=[load]) for load in repeated)):
        assert collect_sorted(summary_df, counted) == [(1,)]
        assert not any(f"set={IMAGE_SET}" in path for path in summary_df.inputFiles())
    ((digest, content),) = collect_sorted(store.snapshot().read_unmerged(IMAGE_SET))
    assert content == b"picture" and collect_sorted(
        store.graph().filter("property = 'mugshot'"), "value"
    ) == [(digest,)]


def test_new_bookings_export_overwrites_only_values_from_previous_export(
    run, source, store
):
    source.table(
        "jail_charges", [{"charge_id": "c", "jail_id": "b", "how_rel": "BOND"}]
    )
    for reason, loads in (("OLD", ["charges", "bookings"]), ("NEW", ["bookings"])):
        source.table("jail_bookings", [{"jail_id": "b", "reasoncode": reason}])
        run("county_jail_run", loads=loads)
        store.compact("bookings")
    assert collect_property_values(store, "bookings") == [
        ("b", "how_rel", "BOND"),
        ("b", "reasoncode", "NEW"),
    ]


def test_parallel_encounter_edges_remain_distinct_across_batches(run, source, store):
    endpoints = {"mni_no": "m", "arrest_officer_id": "o"}
    source.table(
        "jail_charges",
        [{"jail_id": "a", "charge": "THEFT"}, {"jail_id": "b", "charge": "FRAUD"}],
    )
    first = {**endpoints, "jail_id": "a", "date_in": "1/2/2017"}
    second = {**endpoints, "jail_id": "b", "date_in": "3/4/2017"}
    for batch in ([first, endpoints], [second, first]):
        source.table("jail_bookings", batch)
        run("jail_bookings_graph")
        encounters_df = run("officer_encounters_load")
    assert collect_sorted(
        encounters_df, "jail_id", "booked_on", "charges", "parallel_edges"
    ) == [
        ("a", [date(2017, 1, 2)], ["THEFT"], 2),
        ("b", [date(2017, 3, 4)], ["FRAUD"], 2),
    ]
    assert collect_sorted(
        store.graph("subjects", "officers").filter("property IS NULL"), "id"
    ) == [("m",), ("o",)]
    assert set(
        collect_sorted(store.quarantine("encounters"), "set_name", "reason")
    ) == {("encountered", "missing_key")}


def test_typed_values_round_trip_and_invalid_values_are_quarantined(run, source, store):
    source.table(
        "dispatch_calls",
        [
            {"latitude": "-90", "longitude": "0"},
            {"latitude": "91", "longitude": " 0"},
            {},
        ],
    )
    source.table("police_arrests", [{"arrestdate": "7/1/17 20:05"}])
    run("checked_datatypes_load")
    assert collect_sorted(store.read("call_points"), "id", "value") == [
        ("1", (-90.0, 0.0)),
        ("2", None),
        ("3", None),
    ]
    assert store.read("arrest_times").first().value.astimezone(UTC) == datetime(
        2017, 7, 2, 2, 5, tzinfo=UTC
    )
    rejects = collect_sorted(
        store.quarantine("checked_datatypes"), "source_row", "field", "text"
    )
    assert rejects == [("2", "call_points.value", "91,0")]


def module(name, key, age_datatype):
    """Build the catalog entries for a module that maps visits."""
    members = [
        {"fqn": f"v.{column}", "source_column": column}
        for column in ("visit_id", "subject_id", "age")
    ]
    entries = [
        {"entry_kind": "properties", "datatype": age_datatype, "members": members[2:]},
        {
            "entry_kind": "entity_type",
            "entry_name": "v.Visit",
            "key_fqns": [key],
            "members": members,
        },
        {"entry_kind": "entity_set", "entry_name": "Visits", "refers_to": "v.Visit"},
        {
            "entry_kind": "mapping",
            "entry_name": "visit",
            "refers_to": "Visits",
            "members": members,
        },
    ]
    return [{"module_name": name, **entry} for entry in entries]


def test_load_enforces_catalog_stored_by_previous_run(run, source, store):
    source.table("catalog_entries", module("first", "v.visit_id", "Int16"))
    run("catalog_ensure")
    assert store.snapshot().catalog.type_of("visits").key == ("v.visit_id",)

    source.table("catalog_entries", module("second", "v.subject_id", "String"))
    source.table(
        "health_visits",
        [{"visit_id": "v", "subject_id": "p", "age": "NA"}, {"subject_id": "q"}],
    )
    for _ in range(2):
        assert collect_sorted(run("shared_catalog_run")) == [
            (4, "visits", True, ["v.age", "v.visit"], 1, "v", 1)
        ]
        assert collect_property_values(store, "visits") == [
            ("v", "v.subject_id", "p"),
            ("v", "v.visit_id", "v"),
        ]
    assert collect_sorted(
        store.read("report.catalog_clashes"), "definition", "stored_definition"
    ) == [("string", "int16"), ("v.subject_id", "v.visit_id")]
    rejects = collect_sorted(
        store.quarantine("shared_catalog").dropna(), "set_name", "reason", "text"
    )
    assert rejects == [("visits", "missing_id", "q"), ("visits", "unparsable", "NA")]


def test_facts_shared_by_modules_are_computed_once_and_stored_in_each_set(
    run, source, store, monkeypatch
):
    def build_module_entries(name, set_name):
        overrides = (
            {key: set_name for key, value in entry.items() if value == "Visits"}
            for entry in entries
        )
        return [
            {**entry, **override, "module_name": name}
            for entry, override in zip(entries, overrides)
        ]

    def spy_materialize(df):
        materialized_dfs.append(materialize(df))
        return materialized_dfs[-1]

    entries = module("", "v.visit_id", "Int16")
    materialized_dfs = []
    set_by_module = {"a": "east", "b": "west", "c": "west", "d": "north"}
    monkeypatch.setattr(
        "casegraph.plans.metadata.shared_loads.materialize", spy_materialize
    )
    source.table(
        "catalog_entries",
        [
            entry
            for pair in set_by_module.items()
            for entry in build_module_entries(*pair)
        ],
    )
    source.table(
        "health_visits", [{"visit_id": "v", "subject_id": "p", "age": "NA"}] * 2
    )
    assert (
        collect_sorted(run("shared_catalog_run"), "items", "first_id", "rejected")
        == [(1, "v", 1)] * 4
    )
    assert max(df.count() for df in materialized_dfs) == 4
    for set_name in ("east", "west", "north"):
        assert collect_property_values(store, set_name) == [
            ("v", "v.subject_id", "p"),
            ("v", "v.visit_id", "v"),
        ]
    rejects = collect_sorted(
        store.quarantine("shared_catalog"), "source", "set_name", "field", "text"
    )
    assert rejects == [(*pair, "v.age", "NA") for pair in set_by_module.items()]


def test_shared_facts_are_counted_in_one_pass_over_items_and_rejects(
    run, spark, source, monkeypatch
):
    rows_read = track_scratch_reads(
        spark, monkeypatch, "casegraph.plans.metadata.shared_loads"
    )
    source.table("catalog_entries", module("first", "v.visit_id", "Int16"))
    source.table(
        "health_visits",
        [
            {"visit_id": visit, "subject_id": "p", "age": "NA"}
            for visit in ("é", "z", "Z")
        ],
    )
    assert collect_sorted(
        run("shared_catalog_run"), "items", "first_id", "rejected"
    ) == [(3, "Z", 3)]
    fact_count = 12
    item_and_reject_count = 6
    mapping_count = 1
    assert rows_read.value == fact_count + item_and_reject_count + mapping_count


def test_shared_counts_are_zero_if_every_mapping_is_skipped(run, source):
    source.table("catalog_entries", module("first", "v.unmapped", "Int16"))
    assert collect_sorted(
        run("shared_catalog_run"), "loaded", "items", "first_id", "rejected"
    ) == [(False, 0, None, 0)]


@pytest.mark.parametrize(
    "visits, counts",
    [
        ([], (0, None, 0)),
        ([{"age": "NA"}, {"visit_id": " "}], (0, None, 0)),
        (
            [{"visit_id": "é", "age": age} for age in ("NA", "NA", "?", "7", None)]
            + [{"age": "NA"}],
            (1, "é", 2),
        ),
    ],
)
def test_shared_counts_exclude_duplicates_and_visits_without_id(
    run, source, visits, counts
):
    source.table("catalog_entries", module("first", "v.visit_id", "Int16"))
    source.table("health_visits", visits)
    assert collect_sorted(
        run("shared_catalog_run"), "items", "first_id", "rejected"
    ) == [counts]


def test_stored_definition_takes_precedence_and_conflicting_loads_are_reported(
    run, spark, source, store
):
    df = spark.sql("SELECT 'a' AS code")
    for name, key in (("first", "code"), ("second", "name")):
        mapping = GraphMapping(
            name, [Entity("v.visit", "code")], Catalog.for_set("v.visit", (key,), {})
        )
        store.merge(name, mapping.apply(df))
    conflict = {
        "kind": "entity_type",
        "name": "v.visit",
        "stored": "v.visit.code",
        "required": "v.visit.name",
    }
    assert store.snapshot().notes["clashes.second"] == [conflict]
    source.table("catalog_entries", module("late", "v.visit_id", "Int16"))
    assert collect_sorted(
        run("catalog_ensure").filter("action = 'conflict'"), "stored_definition"
    ) == [("v.visit.code",)]


def test_typed_table_quarantines_cast_failures(run, source, store):
    source.table("catalog_entries", module("health_visits", "v.visit_id", "Int16"))
    source.table(
        "health_visits", [{"visit_id": "v", "age": age} for age in ("37", "40000")]
    )
    assert collect_sorted(run("typed_entity_table", set_name="Visits"), "v_age") == [
        ([37],)
    ]
    assert collect_sorted(
        store.quarantine("typed.visits"), "source_row", "field", "text"
    ) == [("v", "v.age", "40000")]
