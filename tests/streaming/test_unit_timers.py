import random
from datetime import UTC, datetime, timedelta

import pyarrow.parquet as pq
import pytest

from casegraph.plans.dispatch.timers import (
    TimerConfig,
    to_status_rows,
    compute_timer_events,
)
from casegraph.session import UsageError
from casegraph.sources.schemas import TABLES
from casegraph.streaming.runner import watch_extracts
from casegraph.streaming.timer_board import TimerStateMachine
from casegraph.streaming.unit_timers import (
    run_out_timers,
    run_timers,
    read_timer_events,
)
from tests.support.tables import arrow_table, collect_sorted, have_same_rows

START = datetime(2017, 11, 5, 6, tzinfo=UTC)
TIME_COLUMN_BY_STATUS = {
    "waiting": None,
    "dispatched": "timedisp",
    "en_route": "timeenroute",
    "on_scene": "timearr",
}
LARGE_CALL_ID = 2**62 + 1


def unit(assignment_id, version, minutes, status, call=7):
    timestamps = {
        "snapshot_at": START + timedelta(minutes=minutes),
        TIME_COLUMN_BY_STATUS.get(status, "timecomp"): datetime(2017, 1, 1),
    }
    return {
        "dispatch_type_id": assignment_id,
        "dis_id": call,
        "upsize_ts": version,
        **timestamps,
    }


def table(spark, rows):
    return spark.createDataFrame(
        arrow_table("dispatch_units", rows), TABLES["dispatch_units"]
    )


def collect_events_in_minutes(events_df):
    minutes_expr = f"(unix_seconds(event_at) - {int(START.timestamp())}) / 60"
    return collect_sorted(
        events_df.selectExpr("dispatch_type_id", minutes_expr, "status", "event")
    )


def test_each_status_exceeding_its_timeout_emits_two_events(spark):
    cleared_at_deadline = [unit(1, 1, 0, "dispatched"), unit(1, 2, 30, "cleared")]
    same_status_update = [
        unit(2, 1, 0, "en_route"),
        unit(2, 2, 40, "en_route"),
        unit(2, 3, 60, "on_scene"),
    ]
    stale_resend = [unit(3, 2, 0, "cleared"), unit(3, 1, 1440, "en_route")]
    same_snapshot_versions = [unit(4, 1, 0, "waiting"), unit(4, 2, 0, "cleared")]
    reopened = [
        unit(5, 1, 0, "cleared"),
        unit(5, 2, 1441, "waiting", call=None),
        unit(5, 3, 1500, "cleared"),
    ]
    rows = [
        *cleared_at_deadline,
        *same_status_update,
        *stale_resend,
        *same_snapshot_versions,
        *reopened,
    ]
    assert collect_events_in_minutes(compute_timer_events(table(spark, rows * 2))) == [
        (2, 45, "en_route", "overdue"),
        (2, 60, "en_route", "moved_on"),
        (2, 180, "on_scene", "overdue"),
        (2, 1500, "on_scene", "lost"),
        (5, 1456, "waiting", "overdue"),
        (5, 1500, "waiting", "moved_on"),
    ]


def test_state_machine_matches_batch_events_regardless_of_arrival_order(spark):
    rng = random.Random(1)
    config = TimerConfig(
        {"waiting": 15, "en_route": 30, "on_scene": 60}, silence_minutes=60
    )
    statuses = [*TIME_COLUMN_BY_STATUS, "cleared"]
    samples = ((rng.randrange(40), rng.randrange(60)) for _ in range(1000))
    rows = [
        unit(key, tick + rng.randrange(6), 15 * tick, rng.choice(statuses))
        for key, tick in samples
    ]
    units_df = table(spark, rows)
    lateness = 2 * config.silence
    event_exprs = (
        "dispatch_type_id",
        "string(dis_id)",
        "status",
        "unix_micros(since)",
        "event",
        "unix_micros(event_at)",
    )
    expected = collect_sorted(
        compute_timer_events(units_df, config).selectExpr(*event_exprs)
    )
    status_rows = collect_sorted(
        to_status_rows(units_df), "moment", "assignment", "version", "status", "call"
    )
    assert {event for *_, event, _ in expected} == {"overdue", "moved_on", "lost"}

    for _ in range(5):
        state_machine = TimerStateMachine(config.limits, config.silence)
        events = []
        for arrival_time, row in sorted(
            (row[0] + rng.randrange(lateness), row) for row in status_rows * 2
        ):
            state_machine = TimerStateMachine(
                config.limits, config.silence, *state_machine.saved()
            )
            state_machine.hold([row])
            events += state_machine.play(arrival_time - lateness)
        while (next_timestamp := state_machine.next_moment()) is not None:
            events += state_machine.play(next_timestamp)
        assert sorted(events) == expected and state_machine.saved() == ([], [])


def test_timers_fire_for_inactive_units_across_restarts_and_state_expires(
    spark, store, tmp_path
):
    folder = tmp_path / "units"
    folder.mkdir()
    units_stream = watch_extracts(spark, str(folder), "dispatch_units")

    def run_batch(start_query, *rows):
        pq.write_table(
            arrow_table("dispatch_units", rows),
            folder / f"{len(list(folder.iterdir()))}.parquet",
        )
        query = start_query(units_stream, store, lateness="60 minutes")
        query.awaitTermination()
        return (
            collect_events_in_minutes(read_timer_events(store)),
            query.lastProgress.stateOperators[0].numRowsTotal,
        )

    inactive_unit = unit(1, 1, 0, "dispatched", LARGE_CALL_ID)
    on_time_unit = unit(1000, 1, 10, "dispatched", call=None)
    assert run_batch(
        run_timers, inactive_unit, on_time_unit, unit(2000, 1, 89, "cleared")
    ) == ([], 3)
    # A late row cancels the second timer. The first fires only because another unit advances the watermark.
    late_batch = [unit(1000, 2, 35, "cleared"), unit(2000, 2, 90, "cleared")]
    assert run_batch(run_timers, *late_batch) == ([(1, 30, "dispatched", "overdue")], 3)
    events, num_state_rows = run_batch(
        run_timers, unit(3000, 1, 3000, "waiting", call=None)
    )
    assert events[1:] == [(1, 1440, "dispatched", "lost")] and num_state_rows == 1

    events, num_state_rows = run_batch(
        run_out_timers, unit(3000, 1, 3000, "waiting", call=None)
    )
    assert len(events) == 4 and num_state_rows == 0
    assert collect_sorted(read_timer_events(store).select("dis_id").distinct()) == [
        (None,),
        (LARGE_CALL_ID,),
    ]
    assert have_same_rows(
        read_timer_events(store), compute_timer_events(spark.read.parquet(str(folder)))
    )


@pytest.mark.parametrize(
    "minutes", [{}, {"cleared": 5}, {"waiting": 0}, {"waiting": 2000}]
)
def test_timer_config_rejects_invalid_timeouts(minutes):
    with pytest.raises(UsageError):
        TimerConfig(minutes)
