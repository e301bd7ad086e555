"""Test jobs' side effects on the store and how later runs use the persisted state. All records are synthetic."""

import csv
from datetime import date
from pathlib import Path

import pytest

from casegraph.catalog.documents import iter_document_entries, parse_document
from casegraph.catalog.model import Catalog
from casegraph.operators.row_functions import RowFunction
from casegraph.plans.linking.names import find_similar_surnames
from casegraph.plans.police.exports import get_arrests_at_version
from casegraph.plans.registry import JOBS
from casegraph.sources.feeds import FEED_COLUMNS
from tests.support.expected import SQL_STATEMENTS, expected_rows
from tests.support.tables import physical_plan, collect_sorted, have_same_rows


@pytest.fixture
def run(spark, source, store):
    def run_job(job, source_dir=None, **options):
        return JOBS[job](
            spark, source_dir or source.path, store.folder.location, **options
        )

    return run_job


def read_exported_csv(export_dir):
    """Return the header and sorted rows of a directory's CSV part files, as an external consumer would parse them."""
    headers, rows = set(), []
    for path in Path(export_dir).glob("part-*"):
        with path.open(newline="", encoding="utf-8") as file:
            header, *records = csv.reader(file)
        headers.add(tuple(header))
        rows += records
    (header,) = headers
    return list(header), sorted(rows)


def test_jail_loads_can_run_individually(run, source, store):
    source.table(
        "jail_bookings", [{"mni_no": "{m}", "jail_id": "b", "dob": "2/30/1980"}]
    )
    source.table("jail_charges", [{"charge_id": "c", "jail_id": "b"}])
    source.table("photo_files", [{"file_path": "booking/1.jpg", "file_bytes": b"A"}])
    source.feed("photo_list", "p1,1.jpg", "p2,1.jpg")
    source.feed("photo_index", "p1,m", "p1,other")
    for load, summary in (
        ("bookings", (1, 0, 0, 0)),
        ("charges", (1, 1, 0, 0)),
        ("photos", (1, 1, 0, 1)),
    ):
        assert collect_sorted(run("county_jail_run", loads=[load])) == [
            ("{m}", *summary)
        ]
    assert ("unparsable", "2/30/1980") in collect_sorted(
        store.quarantine("bookings"), "reason", "text"
    )
    assert collect_sorted(store.quarantine("photos"), "reason") == [("not_indexed",)]
    assert collect_sorted(store.read("photo_index_problems"), "problem") == [
        ("conflict",)
    ]


def test_date_standardization_keeps_all_rows_and_quarantines_only_invalid_dates(
    run, source, store
):
    source.table(
        "jail_bookings",
        [{"dob": "1-jan-80", "date_in": "0.00", "date_out": "2/30/2017"}],
    )
    run("date_columns_standardize")
    assert collect_sorted(
        store.read("typed.jail_bookings"), "dob", "date_in", "date_out"
    ) == [(date(1980, 1, 1), None, None)]
    assert collect_sorted(store.quarantine("jail_dates"), "field", "text") == [
        ("date_out", "2/30/2017")
    ]


def test_sheriff_cad_load_is_idempotent(run, source, store):
    source.feed("gangs", "1,NULL" + "," * 17)
    source.feed("cad", '1,e1,"2, 3",,,,,', "cut,off")
    summary = collect_sorted(run("sheriff_records_run"))
    assert summary == [
        ("1", 0, 1, 0, 0, 0, False),
        ("2", 0, 0, 1, 0, 0, True),
        ("3", 0, 0, 1, 0, 0, True),
    ]
    assert collect_sorted(run("sheriff_records_run", loads=["cad"])) == summary
    assert ("wrong_width", "cut,off") in collect_sorted(
        store.quarantine("cad"), "reason", "text"
    )


def test_cleaned_custody_export_has_repaired_header(run, source, store):
    source.feed("custody", '1,  9,,,,,"a,   ""b""",,,,,')
    run("custody_export_clean")
    header, rows = read_exported_csv(store.snapshot().export_path("custody_cleaned"))
    assert header[7] == "Top Charge Description" and rows == [
        ["1", "9", "", "", "", "", 'a, "b"', "", "", "", "", ""]
    ]


def test_incremental_export_upserts_are_order_independent_and_idempotent(
    run, source, store
):
    april, july = date(2017, 4, 1), date(2017, 7, 1)
    arrests = [
        (april, "1", "THEFT"),
        (april, "2", None),
        (july, "1", "FRAUD"),
        (july, "3", None),
    ]
    source.table(
        "police_arrests",
        [
            {
                "agency": "Elm",
                "export_date": export_date,
                "arrest_number": number,
                "offense": offense,
            }
            for export_date, number, offense in arrests
        ],
    )
    for export_date in (july, april, july):
        changes_df = run("arrest_exports_upsert", export_date=export_date)
    assert collect_sorted(changes_df) == [
        ("Elm", april, 2, 0, 0, 2),
        ("Elm", july, 1, 1, 0, 3),
    ]

    for export_date in (april, july):
        diff_df = run("arrest_set_versions", export_date=export_date)
    assert collect_sorted(diff_df, "arrest_number", "change") == [
        ("1", "changed"),
        ("2", "removed"),
        ("3", "added"),
    ]
    assert collect_sorted(
        get_arrests_at_version(store), "arrest_number", "offenses"
    ) == [("1", ["FRAUD"]), ("3", [])]
    assert collect_sorted(
        get_arrests_at_version(store, 1), "arrest_number", "offenses"
    ) == [("1", ["THEFT"]), ("2", [])]


@pytest.mark.parametrize(
    "job",
    [
        "court_charges_upsert",
        "incident_log_upsert",
        "mugshots_upsert",
        "state_arrests_load",
    ],
)
def test_job_is_idempotent(run, sample_tables, job):
    assert have_same_rows(run(job, sample_tables), run(job, sample_tables))


def test_reports_suspect_ratio(run, source, store):
    source.feed(
        "city_police",
        *(role + "," * 15 for role in ("Suspect", "Victim", " Suspect", "Witness")),
        "cut",
    )
    run("city_suspects_graph")
    assert collect_sorted(store.read("report.city_police")) == [(4, 1, 0.25)]


def test_referrals_create_cases_and_edges_and_keep_rows_with_invalid_dates(
    run, source, store
):
    source.feed(
        "prosecutor", "DA1,Filed,Elm,,1/2/17,Doe,,,", "DA1,Closed,,,someday,Roe,,,"
    )
    assert collect_sorted(run("prosecutor_cases_load"), "surname", "bad_date") == [
        ("Doe", False),
        ("Roe", True),
    ]
    assert collect_sorted(store.read("da_cases")) == [
        ("DA1", "Closed", "Elm", None, date(2017, 1, 2))
    ]
    assert store.read("da_defendant_in").count() == 2
    assert collect_sorted(store.quarantine("prosecutor"), "field", "text") == [
        ("Ref Date", "someday")
    ]


def test_code_list_can_be_overridden(run, source, tmp_path):
    (tmp_path / "codes.csv").write_text(
        "feed,code,race\ntown_arrests,I,amindian\ntown_arrests,I,amindian\n"
    )
    source.feed("town_arrests", ",,,,,,,,I,,,,,", ",,,,,,,,W,,,,,")
    decoded_df = run("race_codes_decode", code_list_path=str(tmp_path / "codes.csv"))
    assert collect_sorted(decoded_df, "code", "listed", "race", "records") == [
        ("I", True, "amindian", 1),
        ("W", False, None, 1),
    ]


def test_user_function_overrides_builtin_and_failures_are_quarantined(
    run, source, store
):
    source.table(
        "health_visits",
        [{"visit_id": "v1", "age": "4"}, {"visit_id": "v2", "age": "0"}],
    )
    functions = {
        "systolic": RowFunction(lambda row: 400 // int(row["age"]), ["age"], "int")
    }
    assert collect_sorted(
        run("user_function_mapping", functions=functions), "systolic", "failed"
    ) == [(None, True), (100, False)]
    ((source_row, message),) = collect_sorted(
        store.quarantine("visit_assessments"), "source_row", "text"
    )
    assert source_row == "2" and message.startswith("ZeroDivisionError")


def test_geocoding_stores_places_and_quarantines_unmatched_addresses(
    run, source, store
):
    point = {
        "house_number": "1",
        "street": "A ST",
        "city": "ELM",
        "formatted_address": "1 A St, Elm",
    }
    source.table("address_points", [{**point, "latitude": 1.0, "longitude": 2.0}])
    source.feed("addresses", "1,a  st,,Elm,", "1,A ST,2,ELM,", "9,B ST,,ELM,")
    run("address_geocode")
    assert collect_sorted(store.read("places")) == [("1 A St, Elm", 1, 1.0, 2.0)]
    assert collect_sorted(store.quarantine("addresses"), "reason", "text") == [
        ("no_match", "9 B ST , ELM ")
    ]


def test_conformed_rows_are_typed_and_each_rejected_cell_is_quarantined(
    run, store, sample_tables
):
    report = run("catalog_conform", sample_tables).collect()
    conformed_df = store.read("conformed.health_visits")
    assert [(conformed_df.count(),)] == expected_rows(
        sample_tables, "SELECT count(*) FROM health_visits"
    )
    assert dict(conformed_df.dtypes)["who.age:age"] == "smallint"
    assert (
        store.quarantine("conform.health_visits").count()
        == sum(row.rejected for row in report)
        > 0
    )


def test_accepted_records_round_trip_and_rejects_are_quarantined(
    run, store, awkward_tables
):
    report = run("csv_feed_validation", awkward_tables).collect()
    accepted = expected_rows(
        awkward_tables,
        f"SELECT feed, cells FROM ({SQL_STATEMENTS['data_rows']}) WHERE record_text <> header_line",
    )
    for feed, columns in FEED_COLUMNS.items():
        exported = read_exported_csv(
            f"{store.snapshot().export_path('accepted_feeds')}/feed={feed}"
        )
        assert exported == (
            columns,
            sorted(cells for row_feed, cells in accepted if row_feed == feed),
        )
    rejected_df = store.quarantine("feed_validation").filter("reason != 'bad_header'")
    assert rejected_df.count() == sum(row.records - row.accepted for row in report)


def test_generated_stub_parses_as_catalog(run, source, store):
    pytest.importorskip("yaml")
    source.feed("airports", "1,Elm,,,,,1.5,-2,7")
    run("source_scaffold_profile")
    (stub_path,) = Path(store.snapshot().export_path("catalog_stubs")).glob(
        "feed=airports/part-*"
    )
    catalog = Catalog.from_entries(
        iter_document_entries(parse_document(stub_path.read_text(), "stub.yaml"))
    )
    assert [
        catalog.properties[f"airports.{name}"].datatype
        for name in ("airportid", "name", "latitude")
    ] == ["int64", "string", "double"]
    assert catalog.mappings[0].members[1] == ("airports.name", "name")


def test_soundex_lookup_finds_matches_with_predicate_pushdown(run, source, store):
    source.table(
        "jail_bookings",
        [
            {"mni_no": "m1", "jname": "ASHCRAFT, JO"},
            {"mni_no": "m2", "jname": "PFISTER"},
        ],
    )
    run("phonetic_name_index")
    matches_df = find_similar_surnames(store, "Ashcroft")
    assert collect_sorted(matches_df, "source_id", "code") == [("m1", "A261")]
    assert "EqualTo(code,A261)" in physical_plan(matches_df)


def test_exact_matches_link_health_and_jail_graphs_and_resolve_to_master_ids(
    run, source, store
):
    source.table(
        "health_visits",
        [
            {
                "subject_id": "p",
                "firstname": "Jo",
                "lastname": "Doe",
                "birthdate": "1980-01-02",
            }
        ],
    )
    source.table(
        "jail_bookings", [{"mni_no": "m", "jname": "DOE, JO A", "dob": "1/2/1980"}]
    )
    run("link_health_jail_exact")
    assert collect_sorted(store.graph("same_person"), "id", "target", "value") == [
        ("PERSON-p", "m", None),
        ("PERSON-p", "m", "1"),
    ]
    run("master_person_index")
    assert collect_sorted(store.read("person_identities")) == [
        ("health:p", "health:p"),
        ("jail:m", "health:p"),
    ]


def test_agency_missing_from_export_retains_previous_version(run, source, store):
    source.table(
        "police_arrests",
        [{"agency": agency, "arrest_number": "1"} for agency in ("Elm", "Oak")],
    )
    run("police_arrests_graph")
    source.table("police_arrests", [{"agency": "Elm", "arrest_number": "2"}])
    assert collect_sorted(run("police_arrests_graph"), "id") == [("Elm-2",), ("Oak-1",)]


def test_incident_addresses_accumulate_beats_across_files(run, source, store):
    source.feed("incident_log", "1,,,,,,,,,1 A ST,north,", file_name="2016.csv")
    source.feed("incident_log", "2,,,,,,,,,1 A ST,east,", file_name="2017.csv")
    run("incident_log_upsert")
    assert collect_sorted(store.graph("addresses"), "id", "value") == [
        ("1 A ST", beat) for beat in (None, "east", "north")
    ]
