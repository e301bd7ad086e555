from datetime import UTC, datetime, timedelta

import pyarrow.parquet as pq

from casegraph.streaming.open_calls import (
    call_spells,
    end_input,
    read_closed_sessions,
    follow_calls,
)
from casegraph.streaming.runner import watch_extracts
from tests.support.tables import arrow_table, collect_sorted, have_same_rows


def unit(call, assignment_id, version, hours, cleared=False):
    snapshot_at = datetime(2017, 1, 1, tzinfo=UTC) + timedelta(hours=hours)
    row = {
        "dis_id": call,
        "dispatch_type_id": assignment_id,
        "upsize_ts": version,
        "snapshot_at": snapshot_at,
    }
    return row | {"timecomp": datetime(2017, 1, 1) if cleared else None}


def test_sessions_are_written_once_across_restarts_and_evicted_from_state(
    spark, store, tmp_path
):
    folder = tmp_path / "units"
    watermark_delay_hours = 90 * 24
    folder.mkdir()
    units_stream = watch_extracts(spark, str(folder), "dispatch_units")

    def run_batch(start_query, *rows):
        pq.write_table(
            arrow_table("dispatch_units", rows),
            folder / f"{len(list(folder.iterdir()))}.parquet",
        )
        query = start_query(units_stream, store)
        query.awaitTermination()
        sessions = collect_sorted(
            read_closed_sessions(store),
            "dis_id",
            "assignments",
            "open_assignments",
            "status",
        )
        return sessions, query.lastProgress.stateOperators[0].numRowsTotal

    first_batch = [
        unit(1, 10, 1, 0),
        unit(1, 11, 2, 4),
        unit(2, 20, 1, watermark_delay_hours + 2),
        unit(None, 30, 1, 0),
    ]
    assert run_batch(follow_calls, *first_batch) == ([], 3)
    # The first row is exactly 90 days late and exactly two hours from both adjacent events, so their sessions merge.
    second_batch = [
        unit(1, 10, 2, 2, cleared=True),
        unit(1, 11, 1, 5, cleared=True),
        first_batch[1],
        unit(3, 40, 1, watermark_delay_hours + 8),
    ]
    assert run_batch(follow_calls, *second_batch) == ([(1, 2, [11], "left_open")], 2)

    sessions, num_state_rows = run_batch(
        end_input, unit(2, 20, 2, watermark_delay_hours + 4.001, cleared=True)
    )
    assert (
        sessions[1:3] == [(2, 1, [], "closed"), (2, 1, [20], "left_open")]
        and num_state_rows == 0
    )
    assert have_same_rows(
        read_closed_sessions(store),
        call_spells(spark.read.parquet(str(folder)).dropna(subset="dis_id")),
    )
