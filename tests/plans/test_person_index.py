import random
from datetime import date

import pytest
from pyspark.sql.functions import isnotnull, struct, when

from casegraph.plans.linking.person_index import (
    ENTRIES,
    MERGE_LOG,
    REDIRECTS,
    apply_person_batch,
    read_person_index,
    person_index_incremental,
    person_index_update,
    with_current_person_ids,
)
from casegraph.plans.linking.timeline import (
    person_contact_timeline,
    get_person_timeline,
)
from casegraph.sources.literals import literal_table
from tests.support.expected import SQL_STATEMENTS, expected_rows
from tests.support.tables import physical_plan, collect_sorted


def recompute_index(batches):
    """Return the expected index and merge log by recomputing all person clusters after each ``(batch, mentions)``."""
    clusters, first_batch, id_history, issued_at, merges = [], {}, {}, {}, set()
    for step, (batch, mentions) in enumerate(batches):
        for identity, signature in mentions:
            nodes = {identity, (signature,)} - {(None,)}
            clusters = [
                nodes.union(*(c for c in clusters if c & nodes)),
                *(c for c in clusters if not c & nodes),
            ]
            first_batch.setdefault(identity, batch)
        for cluster in clusters:
            identities = [member for member in cluster if member in first_batch]
            previous_ids = {
                id_history[identity][-1]
                for identity in identities
                if identity in id_history
            }
            surviving_id = min(
                previous_ids,
                key=lambda person_id: (issued_at[person_id], person_id),
                default=min(identities),
            )
            issued_at.setdefault(surviving_id, step)
            merges |= {
                (batch, retired_id, surviving_id)
                for retired_id in previous_ids - {surviving_id}
            }
            for identity in identities:
                id_history[identity] = list(
                    dict.fromkeys([*id_history.get(identity, ()), surviving_id])
                )
    return sorted(
        (identity, first_batch[identity], ids[-1], ids[:-1])
        for identity, ids in id_history.items()
    ), sorted(merges)


def create_mentions_df(store, rows):
    df = literal_table(store.spark, rows, "identity string, name string")
    return df.select(
        "identity", when(isnotnull("name"), struct("name")).alias("signature")
    )


def test_merge_keeps_oldest_id_and_writes_only_redirects(store):
    batches = [
        (3, [("z", "Z"), ("loner", None)]),
        (1, [("m", "M"), *((f"n{i}", "N") for i in range(500))]),
        (4, [("m", "N"), ("a", "M"), ("other", None)]),
        (2, [("n7", "X"), ("b", "X"), ("b", "Z"), ("b", "Z")]),
    ]
    for batch, rows in [*batches, batches[1]]:
        apply_person_batch(store, batch, create_mentions_df(store, rows))
    index, merges = recompute_index(batches)
    assert ("n9", 1, "z", ["n0", "m"]) in index and collect_sorted(
        read_person_index(store)
    ) == index
    assert (
        collect_sorted(store.read(MERGE_LOG))
        == merges
        == [(2, "m", "z"), (4, "n0", "m")]
    )
    assert (
        store.read(ENTRIES).count() == len(index) + 4
        and store.snapshot().read_unmerged(REDIRECTS).count() == 3
    )
    ids_df = literal_table(
        store.spark,
        enumerate(["n0", "m", "z", "loner", "stranger", None]),
        "row int, id string",
    )
    resolved_ids = collect_sorted(with_current_person_ids(store, ids_df, "id"))
    assert resolved_ids == list(enumerate(["z", "z", "z", "loner", "stranger", None]))


def test_out_of_order_batches_produce_same_clusters_as_full_load(store):
    rng = random.Random(4)
    batches = [
        (batch, [(f"i{rng.randrange(90)}", str(rng.randrange(90))) for _ in range(35)])
        for batch in range(3)
    ]
    for batch, rows in reversed(batches):
        apply_person_batch(store, batch, create_mentions_df(store, rows))
    index = collect_sorted(read_person_index(store))
    assert (index, collect_sorted(store.read(MERGE_LOG))) == recompute_index(
        reversed(batches)
    )

    full_load_index, _ = recompute_index(
        [(1, [row for _, rows in batches for row in rows])]
    )
    id_pairs = {
        (actual[2], expected[2]) for actual, expected in zip(index, full_load_index)
    }
    assert (
        len(id_pairs)
        == len({row[2] for row in index})
        == len({row[2] for row in full_load_index})
    )


def test_failed_batch_is_not_committed_and_update_needs_only_new_rows(
    spark, source, store
):
    source.table(
        "jail_bookings", [{"mni_no": "7", "jname": "DOE, JO", "dob": "1/2/1980"}]
    )
    person_index_update(spark, source.path, store.folder.location, batch=1)
    with pytest.raises(Exception, match="stopped"):
        failing_df = create_mentions_df(store, [("x", "X")]).filter(
            "assert_true(identity = '', 'stopped') IS NULL"
        )
        apply_person_batch(store, 2, failing_df)
    source.table("jail_bookings", [])
    visit = {
        "subject_id": "1",
        "firstname": "Jo",
        "lastname": "Doe",
        "birthdate": "1980-01-02",
    }
    source.table("health_visits", [visit])
    assert collect_sorted(
        person_index_update(spark, source.path, store.folder.location, batch=2)
    ) == [
        ("health:1", 2, "jail:7", []),
        ("jail:7", 1, "jail:7", []),
    ]


def test_sample_index_matches_replay_of_four_batches(spark, sample_tables):
    cutoff_dates = ("2016-07-01", "2017-01-01", "2017-07-01")
    batch_offset_sql = " + ".join(
        f"coalesce(recorded >= '{cutoff}', true)::INTEGER" for cutoff in cutoff_dates
    )
    signature_sql = "CASE WHEN signed THEN (given, surname, born)::VARCHAR END"
    mentions_sql = f"SELECT 1 + {batch_offset_sql}, system || ':' || id, {signature_sql} FROM ({SQL_STATEMENTS['person_rows']})"
    rows = expected_rows(sample_tables, mentions_sql)
    index, merges = recompute_index(
        (batch, {row[1:] for row in rows if row[0] == batch}) for batch in (1, 2, 3, 4)
    )
    assert (
        merges
        and collect_sorted(person_index_incremental(spark, sample_tables)) == index
    )


def test_timeline_counts_trailing_365_days_and_pushes_down_person_filter(
    spark, source, store
):
    patient = {
        "subject_id": "1",
        "firstname": "Jo",
        "lastname": "Doe",
        "birthdate": "1980-01-02",
    }
    dates = {"a": "2017-01-01", "b": "2017-12-31", "c": "2018-01-01", "d": "never"}
    source.table(
        "health_visits",
        [
            {**patient, "visit_id": visit, "visitdate": day}
            for visit, day in dates.items()
        ],
    )
    booking = {"mni_no": "7", "jname": "DOE, JO", "dob": "1/2/1980", "jail_id": "z"}
    source.table(
        "jail_bookings",
        [{**booking, "date_in": day} for day in ("3/1/2017", "1/1/2017")],
    )
    person_contact_timeline(spark, source.path, store.folder.location)
    timeline_df = get_person_timeline(store, "health:1")
    assert [row[2:] for row in timeline_df.collect()] == [
        ("z", date(2017, 1, 1), 1, None, 2, 2),
        ("a", date(2017, 1, 1), 2, 0, 2, 2),
        ("b", date(2017, 12, 31), 3, 364, 3, 2),
        ("c", date(2018, 1, 1), 4, 1, 2, 1),
        ("d", *[None] * 5),
    ]
    assert "EqualTo(person_id" in physical_plan(timeline_df)
