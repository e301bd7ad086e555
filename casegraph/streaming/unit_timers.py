"""Streaming status timers for :mod:`casegraph.plans.dispatch.timers`, using keyed state and event-time timeouts."""

from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.functions import shiftright
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupStateTimeout

from casegraph.plans.dispatch.timers import (
    TimerConfig,
    to_status_rows,
    to_dispatch_schema,
)
from casegraph.store import Store
from casegraph.streaming import timer_board
from casegraph.streaming.dispatch import DEDUP_WATERMARK_DELAY
from casegraph.streaming.runner import (
    mark_end_of_stream,
    start,
    with_flushable_watermark,
)
from casegraph.streaming.timer_board import (
    EVENT_SCHEMA,
    STATE_SCHEMA,
    update_timer_state,
)

# Assignments whose ids differ only in this many low bits share a state key. This bounds the state per key and avoids
# most Python UDF calls. Ids are sequential, so a key's assignments are active at the same time and expire together.
KEY_BITS = 8

_QUERY_NAME = "unit_timers"
_TABLE = f"tables/{_QUERY_NAME}"
_SCHEMA = "dispatch_type_id bigint, dis_id bigint, status string, since timestamp, event string, event_at timestamp"

# Pickle the state machine module by value, so executors do not need this package installed.
cloudpickle.register_pickle_by_value(timer_board)


def run_timers(
    units: DataFrame,
    store: Store,
    interval: str | None = None,
    timers: TimerConfig = TimerConfig(),
    lateness: str = DEDUP_WATERMARK_DELAY,
) -> StreamingQuery:
    """Append each timer event to a table once, as soon as the watermark shows that no late row can invalidate it.

    A timer fires and its state is evicted even if the assignment receives no further rows. Events lag the latest row
    by ``lateness``, and rows later than that are dropped. The default waits for every resent row, so its events match
    a replay exactly; set it to a few minutes for low-latency alerts.
    """
    limits = timers.limits
    idle_timeout = timers.silence
    status_df = with_flushable_watermark(
        to_status_rows(units), store, _QUERY_NAME, lateness
    )
    grouped = status_df.withColumn("board", shiftright("assignment", KEY_BITS)).groupBy(
        "board"
    )
    events_df = grouped.applyInPandasWithState(
        lambda key, batches, state: update_timer_state(
            limits, idle_timeout, batches, state
        ),
        EVENT_SCHEMA,
        STATE_SCHEMA,
        "append",
        GroupStateTimeout.EventTimeTimeout,
    )
    writer = (
        to_dispatch_schema(events_df)
        .writeStream.format("parquet")
        .option("path", store.folder.path(_TABLE))
    )
    return start(writer, store, _QUERY_NAME, interval)


def run_out_timers(
    units: DataFrame,
    store: Store,
    timers: TimerConfig = TimerConfig(),
    lateness: str = DEDUP_WATERMARK_DELAY,
) -> StreamingQuery:
    """Process the available rows, then mark the end of the stream and fire all pending timers.

    The stream must not be running. Any rows that arrive afterwards are dropped as late data.
    """
    run_timers(units, store, None, timers, lateness).awaitTermination()
    mark_end_of_stream(store, _QUERY_NAME)
    return run_timers(units, store, None, timers, lateness)


def read_timer_events(store: Store) -> DataFrame:
    """Read the events written by :func:`run_timers`."""
    return store.spark.read.schema(_SCHEMA).parquet(store.folder.path(_TABLE))
