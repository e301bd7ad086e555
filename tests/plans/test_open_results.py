"""Test the invariants of jobs whose exact output is unspecified."""

import math
from collections import Counter

import pyarrow.parquet as pq
import pytest

from casegraph.plans.health.exports import pii_redact
from casegraph.plans.jail.tables import trial_sample
from casegraph.plans.linking.learned import link_dispatch_jail_learned
from casegraph.plans.linking.names import (
    link_names_approx,
    phonetic_people,
    sound_alike_search,
)
from casegraph.plans.metadata.declared_loads import typed_entity_table
from casegraph.plans.police.exports import MEMBER_KEYS, composite_entity_ids
from casegraph.plans.quality.loads import approx_key_profile
from casegraph.session import UsageError
from casegraph.sources.tables import read_table
from tests.support.expected import SQL_STATEMENTS, expected_rows
from tests.support.tables import collect_sorted

OPEN_JOBS = [
    approx_key_profile,
    composite_entity_ids,
    link_dispatch_jail_learned,
    link_names_approx,
    pii_redact,
    sound_alike_search,
    trial_sample,
    typed_entity_table,
]


@pytest.fixture(params=["sample_tables", "awkward_tables"])
def tables(request):
    return request.getfixturevalue(request.param)


def is_one_to_one(pairs):
    distinct = set(pairs)
    return (
        len(distinct)
        == len({left for left, _ in distinct})
        == len({right for _, right in distinct})
    )


@pytest.mark.parametrize("job", OPEN_JOBS)
def test_empty_tables_produce_empty_result(spark, source, job):
    result_df = job(spark, source.path)
    assert (
        result_df.filter("filled > 0") if job is approx_key_profile else result_df
    ).isEmpty()


def test_trial_sample_selects_about_ten_percent_of_each_half(spark, store, tables):
    sample = collect_sorted(trial_sample(spark, tables, store.folder.location))
    all_rows = expected_rows(
        tables,
        "SELECT row_id, jail_id, mni_no, jname FROM jail_bookings ORDER BY row_id",
    )
    assert set(sample) <= set(all_rows) and len(set(sample)) == len(sample)
    for subset in (
        all_rows,
        all_rows[: len(all_rows) // 2],
        all_rows[len(all_rows) // 2 :],
    ):
        assert (
            abs(len(set(sample) & set(subset)) - len(subset) / 10)
            <= 1.5 * math.sqrt(len(subset)) + 1
        )
    assert (
        store.read("sample.jail_bookings").columns
        == read_table(spark, tables, "jail_bookings").columns
    )


def test_composite_ids_map_one_to_one_to_set_and_key(spark, tables):
    ids = {
        (row, set_name): entity_id
        for row, set_name, entity_id in composite_entity_ids(spark, tables).collect()
    }
    keys = {
        (row, set_name): (set_name, *parts)
        for set_name, key in MEMBER_KEYS.items()
        for row, *parts in expected_rows(
            tables, f"SELECT row_id, cleaned(COLUMNS({list(key)})) FROM police_arrests"
        )
        if None not in parts
    }
    assert ids.keys() == keys.keys() and is_one_to_one(
        (ids[member], keys[member]) for member in ids
    )


def test_redaction_tokenizes_pii_and_preserves_other_values(spark, store, tables):
    cells = {
        row[:2]: row
        for row in pii_redact(spark, tables, store.folder.location).collect()
    }
    expected = {
        row[:2]: row[2:] for row in expected_rows(tables, "exported_visit_cells")
    }
    assert cells.keys() == expected.keys()
    for cell_key, (is_pii, text) in expected.items():
        cell = cells[cell_key]
        assert (cell.personal, cell.value, len(cell.token or "")) == (
            (True, None, 64) if is_pii else (False, text, 0)
        )
    assert is_one_to_one(
        (cells[cell_key].token, text)
        for cell_key, (is_pii, text) in expected.items()
        if is_pii
    )
    pii_columns = {column for (_, column), (is_pii, _) in expected.items() if is_pii}
    assert pii_columns and not pii_columns & set(
        store.read("anonymous.health_visits").columns
    )


def test_redaction_raises_without_secret(spark, sample_tables, monkeypatch):
    monkeypatch.delenv("CASEGRAPH_REDACTION_SECRET", raising=False)
    session = spark.newSession()
    session.conf.set("spark.casegraph.redaction.secret", "")
    with pytest.raises(UsageError, match="secret"):
        pii_redact(session, sample_tables)


def test_key_profile_estimates_are_within_error_bounds(spark, tables):
    profile = approx_key_profile(spark, tables).collect()
    assert len(profile) == 9
    for table, column, non_null_count, approx_distinct, hot_keys in profile:
        counts = Counter(
            value
            for (value,) in expected_rows(
                tables, f"SELECT cleaned({column}::VARCHAR) FROM {table}"
            )
            if value
        )
        assert non_null_count == counts.total() and abs(
            approx_distinct - len(counts)
        ) <= max(2, 0.05 * len(counts))
        assert {
            value for value, count in counts.items() if count >= 0.01 * non_null_count
        } <= set(hot_keys)
        assert hot_keys == sorted(hot_keys) and all(
            counts[value] >= 0.005 * non_null_count for value in hot_keys
        )


def test_approximate_name_links_against_all_pairs(spark, tables):
    actual = collect_sorted(link_names_approx(spark, tables))
    expected = set(expected_rows(tables, "similar_name_pairs"))
    fuzzy_matches = {pair for pair in expected if pair[2] < 1}
    assert (
        len(actual) == len(set(actual))
        and expected - fuzzy_matches <= set(actual) <= expected
    )
    assert len(fuzzy_matches & set(actual)) >= 0.95 * len(fuzzy_matches) > 0


def test_search_ranks_exact_name_match_first(spark, sample_tables):
    hits_df = sound_alike_search(spark, sample_tables)
    known_names = collect_sorted(
        phonetic_people(spark, sample_tables).select("name").distinct()
    )
    assert collect_sorted(hits_df.filter("rank = 1"), "query", "name") == [
        (name, name) for (name,) in known_names
    ]
    assert {name for (name,) in hits_df.select("set_name").distinct().collect()} == {
        "healthvisitspatient",
        "jailbookingsofficer",
        "jailbookingssubject",
        "policearrestssuspect",
    }


def test_search_finds_phonetic_matches(spark, source, sample_tables):
    source.table(
        "catalog_entries",
        pq.read_table(f"{sample_tables}/catalog_entries.parquet").to_pylist(),
    )
    source.table(
        "jail_bookings",
        [
            {"mni_no": "m1", "jname": "PHILLIPS, CATHERINE"},
            {"mni_no": "m2", "jname": "DOE, JO"},
        ],
    )
    source.table(
        "health_visits",
        [
            {
                "subject_id": "p1",
                "firstname": "Bo",
                "lastname": "Philips",
                "provider": "Kathryn",
            }
        ],
    )
    hits_df = sound_alike_search(spark, source.path, names=["Kathryn Filips"])
    assert collect_sorted(hits_df, "rank", "id", "match") == [
        (1, "m1", "name_sounds_alike"),
        (2, "p1", "word_sounds_alike"),
    ]
    source.table(
        "name_searches",
        [{"search_text": text} for text in ("Kathryn Filips", "???", None)],
    )
    assert collect_sorted(
        sound_alike_search(spark, source.path, logged=True)
    ) == collect_sorted(hits_df)


def test_typed_entity_table_matches_catalog_driven_graph(spark, sample_tables):
    typed_df = typed_entity_table(spark, sample_tables)
    assert {
        "care_visitdate": "array<date>",
        "who_age": "array<smallint>",
    }.items() <= dict(typed_df.dtypes).items()
    expected_sql = f"""
        SELECT id, all_values(if(property = 'care.seizure', flag_of(value), NULL)),
               all_values(if(property = 'care.substance', value, NULL))
        FROM ({SQL_STATEMENTS["catalog_driven_load"]}) WHERE set_name = 'healthvisitsadmission' GROUP BY id ORDER BY id"""
    assert collect_sorted(
        typed_df, "id", "care_seizure", "care_substance"
    ) == expected_rows(sample_tables, expected_sql)
