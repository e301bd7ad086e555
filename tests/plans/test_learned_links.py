"""Test ML-based record linkage between dispatch parties and jail subjects. Names in the inline tables are synthetic."""

from datetime import date, timedelta

import pyarrow.parquet as pq
import pytest

from casegraph import Store
from casegraph.plans.linking.learned import (
    extract_booking_features,
    extract_party_features,
    link_dispatch_jail_learned,
    party_fold,
    generate_candidate_pairs,
)
from casegraph.sources.tables import read_table
from tests.support.expected import expected_rows
from tests.support.tables import collect_sorted


@pytest.fixture(scope="module")
def learned(spark, sample_tables):
    store = Store(spark)
    return store, collect_sorted(
        link_dispatch_jail_learned(spark, sample_tables, store.folder.location)
    )


def test_precision_and_recall_on_held_out_labels(learned, sample_tables):
    store, links = learned
    latest_parties_sql = """SELECT person_row_id, cleaned(mni_no), cleaned(oname) FROM dispatch_persons
                QUALIFY row_number() OVER (PARTITION BY person_row_id ORDER BY upsize_ts DESC) = 1"""
    parties = {
        row[0]: row[1:] for row in expected_rows(sample_tables, latest_parties_sql)
    }
    booked_mnis = {
        mni
        for (mni,) in expected_rows(
            sample_tables, "SELECT cleaned(mni_no) FROM jail_bookings"
        )
        if mni
    }

    assert [party for party, _, _ in links] == sorted(parties)
    for party, subject, score in links:
        assert (subject in booked_mnis and 0 <= score <= 1 and parties[party][1]) or (
            subject,
            score,
        ) == (None, None)
    labelled_pairs = [
        (parties[party][0], subject) for party, subject, _ in links if parties[party][0]
    ]
    true_positives = sum(label == subject for label, subject in labelled_pairs)
    precision = true_positives / sum(
        subject is not None for _, subject in labelled_pairs
    )
    recall = true_positives / sum(label in booked_mnis for label, _ in labelled_pairs)
    assert precision >= 0.9 and recall >= 0.9
    assert collect_sorted(store.read("report.party_links"), "precision", "recall") == [
        (precision, recall)
    ]


def test_no_label_leakage_within_fold(learned, spark, source, sample_tables):
    parties_df = read_table(spark, sample_tables, "dispatch_persons")
    fold_ids = {
        party
        for (party,) in parties_df.filter(party_fold() == 0)
        .select("person_row_id")
        .collect()
    }
    rows = pq.read_table(f"{sample_tables}/dispatch_persons.parquet").to_pylist()
    source.table(
        "dispatch_persons",
        [
            {**row, "mni_no": "wrong"} if row["person_row_id"] in fold_ids else row
            for row in rows
        ],
    )
    source.table(
        "jail_bookings",
        pq.read_table(f"{sample_tables}/jail_bookings.parquet").to_pylist(),
    )
    relabelled = collect_sorted(link_dispatch_jail_learned(spark, source.path))
    assert [link for link in relabelled if link[0] in fold_ids] == [
        link for link in learned[1] if link[0] in fold_ids
    ]


def test_saved_model_scores_new_unlabelled_data(learned, spark, source):
    source.table(
        "dispatch_persons",
        [{"oname": "JOHN DOE", "dob": "1980-01-02 00:00:00.0"}, {"oname": "JANE ROE"}],
    )
    source.table(
        "jail_bookings", [{"mni_no": " m1", "jname": "DOE, JOHN Q", "dob": "1/2/1980"}]
    )
    links_df = link_dispatch_jail_learned(
        spark, source.path, learned[0].folder.location, retrain=False
    )
    assert collect_sorted(links_df, "person_row_id", "predicted_mni") == [
        (1, "m1"),
        (2, None),
    ]


def test_handles_edge_case_rows(spark, awkward_tables):
    links_df = link_dispatch_jail_learned(spark, awkward_tables)
    assert [(links_df.count(),)] == expected_rows(
        awkward_tables, "SELECT count(DISTINCT person_row_id) FROM dispatch_persons"
    )


def collect_proposals(spark, source):
    persons_df, bookings_df = (
        read_table(spark, source.path, name)
        for name in ("dispatch_persons", "jail_bookings")
    )
    return collect_sorted(
        generate_candidate_pairs(
            extract_party_features(persons_df), extract_booking_features(bookings_df)
        ),
        "mni_no",
    )


def test_candidates_include_all_subjects_with_same_name(spark, source):
    birth_dates = [date(1970, 1, 1) + timedelta(days) for days in range(300)]
    source.table("dispatch_persons", [{"oname": "JO DOE"}])
    source.table(
        "jail_bookings",
        [
            {"jname": "DOE, JO", "dob": f"{dob:%m/%d/%Y}", "mni_no": str(dob)}
            for dob in birth_dates
        ],
    )
    assert collect_proposals(spark, source) == [(str(dob),) for dob in birth_dates]


def test_candidates_with_identical_features_are_pruned_to_most_booked_subject(
    spark, source
):
    source.table("dispatch_persons", [{"oname": "JO DOE"}])
    source.table(
        "jail_bookings",
        [{"jname": "DOE, JO", "mni_no": mni} for mni in ("a", "b", "b", "c")],
    )
    assert collect_proposals(spark, source) == [("b",)]


def test_attribute_similarity_outweighs_booking_count_for_same_name(
    learned, spark, source
):
    party = {
        "osex": "M",
        "orace": "W",
        "eyes": "BLU",
        "hair": "RED",
        "height": "70",
        "weight": "170",
    }
    similar = {
        "sex": "M",
        "race": "W",
        "oeyes": "BLU",
        "ohair": "RED",
        "oheight": "71",
        "oweight": "175",
    }
    dissimilar = {
        "sex": "F",
        "race": "B",
        "oeyes": "BRO",
        "ohair": "BLK",
        "oheight": "60",
        "oweight": "110",
    }
    shared = {"jname": "DOE, JOHN", "dob": "1/2/1980"}
    source.table(
        "dispatch_persons",
        [{"oname": "JOHN DOE", "dob": "1980-01-02 00:00:00", **party}],
    )
    source.table(
        "jail_bookings",
        [
            {"mni_no": "rare", **shared, **similar},
            *[{"mni_no": "usual", **shared, **dissimilar}] * 5,
        ],
    )
    links_df = link_dispatch_jail_learned(
        spark, source.path, learned[0].folder.location, retrain=False
    )
    assert collect_sorted(links_df, "predicted_mni") == [("rare",)]
