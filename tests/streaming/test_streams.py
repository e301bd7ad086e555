"""Each test stops its query between batches, so every batch after the first is processed after a restart."""

from datetime import UTC, datetime, timedelta
from itertools import count

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from casegraph import Store
from casegraph.folders import Folder, materialize, materialize_all
from casegraph.operators.selection import compute_id_ranges
from casegraph.operators.set_rows import SetRows
from casegraph.sources.feeds import HEADERS
from casegraph.streaming import custody, dispatch
from casegraph.streaming.runner import stream_loads, watch_extracts
from tests.support.tables import arrow_table, collect_sorted


class LandingDirectory:
    def __init__(self, spark, folder, table):
        self.folder = folder / table
        self.table = table
        self.numbers = count()
        self.folder.mkdir()
        self.stream = watch_extracts(spark, str(self.folder), table)

    def drop(self, *rows):
        pq.write_table(
            arrow_table(self.table, rows), self.folder / f"{next(self.numbers)}.parquet"
        )


@pytest.fixture
def drop_folder(spark, tmp_path):
    return lambda table: LandingDirectory(spark, tmp_path, table)


def test_upsert_ignores_late_arriving_older_call_version(store, drop_folder):
    calls = drop_folder("dispatch_calls")
    for batch in (
        [
            {"dis_id": 1, "upsize_ts": 5, "type_id": " FIRE "},
            {"dis_id": 2, "upsize_ts": 1, "type_id": "ALARM"},
        ],
        [
            {"dis_id": 1, "upsize_ts": 4, "type_id": "OLD", "clearedby": "OLD"},
            {"dis_id": 2, "upsize_ts": 2},
        ],
    ):
        calls.drop(*batch)
        dispatch.upsert_calls(calls.stream, store).awaitTermination()
    assert collect_sorted(
        dispatch.current_calls(store), "dis_id", "type_id", "clearedby"
    ) == [(1, "FIRE", None), (2, None, None)]


def test_deduplicates_unit_versions_and_evicts_expired_state(store, drop_folder):
    def make_unit_row(assignment_id, version, day):
        return {
            "dispatch_type_id": assignment_id,
            "upsize_ts": version,
            "snapshot_at": datetime(2017, 1, 1, tzinfo=UTC) + timedelta(day),
        }

    units = drop_folder("dispatch_units")
    for batch in (
        [make_unit_row(1, 2, 10), make_unit_row(1, 2, 10), make_unit_row(2, 1, 90)],
        [make_unit_row(1, 2, 10), make_unit_row(1, 1, 0)],
        [make_unit_row(3, 1, 400)],
    ):
        units.drop(*batch)
        query = dispatch.dedupe_units(units.stream, store)
        query.awaitTermination()
    assert collect_sorted(
        dispatch.unit_versions(store), "dispatch_type_id", "upsize_ts"
    ) == [(1, 1), (1, 2), (2, 1), (3, 1)]
    assert query.lastProgress.stateOperators[0].numRowsTotal == 1


def test_stream_graph_preserves_data_from_earlier_batches(store, drop_folder):
    early = datetime(2016, 3, 13, 2, 30, 0, 5)
    late = datetime(2017, 1, 1)
    units = drop_folder("dispatch_units")
    for batch in (
        [
            {"officerid": "o", "unit_name": "B", "dis_id": 1, "timedisp": late},
            {"unit_name": "ENGINE 4", "dis_id": 1},
        ],
        [
            {"officerid": " o", "unit_name": "A", "dis_id": 1, "timedisp": early},
            {"officerid": "p"},
        ],
    ):
        units.drop(*batch)
        dispatch.stream_graph(
            units.stream, dispatch.officer_mapping(), store
        ).awaitTermination()
    assert collect_sorted(dispatch.summarize_officers(store)) == [
        ("o", ["A", "B"], 1, early, late),
        ("p", [], 0, None, None),
    ]


def test_edge_is_pending_until_call_arrives_and_uses_latest_endpoint_versions(
    store, drop_folder
):
    calls = drop_folder("dispatch_calls")
    persons = drop_folder("dispatch_persons")

    def link_and_collect_edges():
        dispatch.link_parties(calls.stream, persons.stream, store).awaitTermination()
        return collect_sorted(
            dispatch.party_edges(store),
            "person_row_id",
            "status",
            "person_type",
            "type_id",
        )

    persons.drop(
        {"person_row_id": 1, "dis_id": 7, "person_type": "2", "upsize_ts": 3},
        {"person_row_id": 9},
    )
    assert link_and_collect_edges() == [(1, "waiting", "2", None)]
    calls.drop({"dis_id": 7, "upsize_ts": 2, "type_id": "FIRE"})
    assert link_and_collect_edges() == [(1, "linked", "2", "FIRE")]
    calls.drop({"dis_id": 7, "upsize_ts": 1, "type_id": "OLD"})
    persons.drop(
        {"person_row_id": 1, "dis_id": 7, "person_type": "OLD"},
        {"person_row_id": 2, "dis_id": 7},
    )
    assert link_and_collect_edges() == [
        (1, "linked", "2", "FIRE"),
        (2, "linked", None, "FIRE"),
    ]


def test_outlier_id_does_not_widen_batch_id_ranges(spark):
    batch_df = spark.range(9_000_000, 9_000_500).union(spark.sql("VALUES (17), (NULL)"))
    ranges = compute_id_ranges(batch_df, "id")
    assert (
        ranges[0] == (17, 17) and sum(last - first + 1 for first, last in ranges) == 501
    )
    assert (
        compute_id_ranges(batch_df, "id", at_most=1) == [(17, 9_000_499)]
        and compute_id_ranges(batch_df.limit(0), "id") == []
    )


def write_custody_file(folder, file_name, *records):
    (folder / file_name).write_text(
        "\r\n".join([HEADERS["custody"], *records]) + "\r\n", newline=""
    )


def test_custody_files_load_exactly_once_despite_crash_after_commit(
    spark, store, tmp_path
):
    class FailAfterCommitStore(Store):
        def _commit(self, made_by, change):
            super()._commit(made_by, change)
            raise OSError("stopped before Spark could record the batch")

    folder = tmp_path / "drop"
    folder.mkdir()
    write_custody_file(
        folder,
        "part-1.csv",
        '4,"cut',
        '1,9,,,,,"PC   1",,,,,',
        HEADERS["custody"],
        "2, ,,,,,,,,,,",
        "a,b",
    )
    with pytest.raises(StreamingQueryException):
        custody.load_custody_files(
            str(folder), FailAfterCommitStore(spark, store.folder.location)
        ).awaitTermination()

    write_custody_file(folder, "part-2.csv", "3,9 ,,,,,PC 1,,,,,", '5,9,a"b,,,,,,,,,')
    custody.load_custody_files(str(folder), store).awaitTermination()
    assert collect_sorted(custody.custody_bookings(store)) == [
        ("9", ["1", "3"], ["PC 1"], 2, 2)
    ]
    reasons = [
        reason
        for (reason,) in collect_sorted(store.quarantine("custody_files"), "reason")
    ]
    assert reasons == ["bad_quoting", "bad_quoting", "missing_id", "wrong_width"]


def test_batch_cleans_up_only_its_own_scratch_tables(spark, store, drop_folder):
    calls = drop_folder("dispatch_calls")
    existing_df = materialize(spark.range(3))
    scratch_files = []

    def process_batch(load, batch_df):
        tables = [
            materialize(batch_df),
            *materialize_all(spark.range(1), spark.range(2)),
        ]
        scratch_files.extend(table.inputFiles()[0] for table in tables)
        load.merge(SetRows.table("calls", tables[0]))

    for _ in range(2):
        calls.drop({}, {})
        stream_loads(calls.stream, store, "calls", process_batch).awaitTermination()
    assert len(scratch_files) == 6 and not any(
        Folder(spark, path).exists("") for path in scratch_files
    )
    assert store.read("calls").count() == 4 and existing_df.count() == 3
