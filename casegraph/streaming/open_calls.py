"""Sessionize call activity and flag sessions that end before all of the call's units are cleared."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    expr,
    isnull,
    session_window,
    sort_array,
    struct,
)
from pyspark.sql.streaming import StreamingQuery

from casegraph.operators.versions import ROW_VERSION_COLUMN
from casegraph.store import Store
from casegraph.streaming.dispatch import DEDUP_WATERMARK_DELAY
from casegraph.streaming.runner import (
    mark_end_of_stream,
    start,
    with_flushable_watermark,
)

SESSION_GAP = "2 hours"

_QUERY_NAME = "call_spells"
_TABLE = f"tables/{_QUERY_NAME}"
_SCHEMA = """dis_id bigint, first_seen timestamp, last_seen timestamp, assignments bigint,
             open_assignments array<bigint>, status string"""


def call_spells(units: DataFrame) -> DataFrame:
    """Group batch or streaming unit rows into sessions per call; a gap longer than ``SESSION_GAP`` starts a new one.

    Returns ``dis_id, first_seen, last_seen, assignments, open_assignments, status``. An assignment is open if its
    latest version within the session has no completion time. A session is ``left_open`` if it has any open
    assignment, and ``closed`` otherwise.
    """
    version = struct(
        col("dispatch_type_id").alias("id"),
        ROW_VERSION_COLUMN,
        isnull("timecomp").alias("is_open"),
    )
    sessions_df = units.groupBy(
        "dis_id", session_window("snapshot_at", SESSION_GAP)
    ).agg(
        F.min("snapshot_at").alias("first_seen"),
        F.max("snapshot_at").alias("last_seen"),
        sort_array(collect_set(version)).alias("versions"),
    )
    latest_versions = expr(
        "filter(versions, (version, at) -> NOT version.id <=> get(versions, at + 1).id)"
    )
    return sessions_df.withColumn("newest", latest_versions).selectExpr(
        "dis_id",
        "first_seen",
        "last_seen",
        "bigint(size(newest)) AS assignments",
        "filter(newest, version -> version.is_open).id AS open_assignments",
        "if(array_contains(newest.is_open, true), 'left_open', 'closed') AS status",
    )


def follow_calls(
    units: DataFrame, store: Store, interval: str | None = None
) -> StreamingQuery:
    """Append each session from :func:`call_spells` to a table once, as soon as no late row can change it.

    State holds each call's unfinished sessions, which late rows can extend or merge. The watermark advances with rows
    from all calls, so a session is emitted and evicted even if its own call receives no further rows.
    """
    df = units.dropna(subset="dis_id").select(
        "dis_id", "dispatch_type_id", ROW_VERSION_COLUMN, "snapshot_at", "timecomp"
    )
    watermarked_df = with_flushable_watermark(
        df, store, _QUERY_NAME, DEDUP_WATERMARK_DELAY
    )
    writer = (
        call_spells(watermarked_df)
        .writeStream.format("parquet")
        .option("path", store.folder.path(_TABLE))
    )
    return start(writer, store, _QUERY_NAME, interval)


def end_input(units: DataFrame, store: Store) -> StreamingQuery:
    """Process the available rows, then mark the end of the stream and flush all unfinished sessions.

    The stream must not be running. Any rows that arrive afterwards are dropped as late data.
    """
    follow_calls(units, store).awaitTermination()
    mark_end_of_stream(store, _QUERY_NAME)
    return follow_calls(units, store)


def read_closed_sessions(store: Store) -> DataFrame:
    """Read the finalized sessions written by :func:`follow_calls`."""
    return store.spark.read.schema(_SCHEMA).parquet(store.folder.path(_TABLE))
