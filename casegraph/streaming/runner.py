"""Helpers for streaming incoming extracts and applying each micro-batch to a store exactly once."""

import json
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from casegraph.folders import scratch_scope
from casegraph.operators.joins import union_all
from casegraph.sources.schemas import TABLES
from casegraph.store import Load, Store

_END_OF_STREAM_TIMESTAMP = "TIMESTAMP '9999-01-01 00:00:00Z'"


def watch_extracts(
    spark: SparkSession, path: str, table: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream a table's Parquet extracts from a landing directory, oldest first."""
    reader = spark.readStream.schema(TABLES[table]).option("recursiveFileLookup", True)
    return (
        reader.option("maxFilesPerTrigger", files_per_batch)
        if files_per_batch
        else reader
    ).parquet(path)


def start(
    writer: DataStreamWriter, store: Store, query_name: str, interval: str | None
) -> StreamingQuery:
    """Start a streaming query with its checkpoint inside the store, so that checkpoint and data stay together."""
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    return (
        writer.option("checkpointLocation", store.folder.path(f"streams/{query_name}"))
        .trigger(**trigger)
        .start()
    )


def with_flushable_watermark(
    df: DataFrame, store: Store, query_name: str, lateness: str
) -> DataFrame:
    """Add a watermark on ``snapshot_at`` that :func:`mark_end_of_stream` can advance past all rows."""
    marker_dir = f"streams/{query_name}-end"
    if not store.folder.exists(marker_dir):
        store.folder.publish_text(f"{marker_dir}/_started", "")
    sentinel_df = store.spark.readStream.text(store.folder.path(marker_dir)).selectExpr(
        f"{_END_OF_STREAM_TIMESTAMP} AS snapshot_at"
    )
    return (
        union_all([df, sentinel_df])
        .withWatermark("snapshot_at", lateness)
        .filter(f"snapshot_at < {_END_OF_STREAM_TIMESTAMP}")
    )


def mark_end_of_stream(store: Store, query_name: str) -> None:
    """Write an end-of-stream marker, so that the query's next run flushes all remaining state."""
    marker_path = f"streams/{query_name}-end/ended"
    if not store.folder.exists(marker_path):
        store.folder.publish_text(marker_path, "ended\n")


def stream_loads(
    df: DataFrame,
    store: Store,
    query_name: str,
    process_batch: Callable[[Load, DataFrame], None],
    interval: str | None = None,
) -> StreamingQuery:
    """Run ``process_batch`` on each micro-batch as one atomic load.

    Spark replays the last batch after a restart. The batch id is committed together with its rows, so a replay of
    an already committed batch is detected and skipped, which keeps even counts exact. A batch's scratch tables are
    deleted when it finishes.
    """
    last_batch_key = f"stream.{query_name}"

    def process_batch_once(batch_df: DataFrame, batch_id: int) -> None:
        # The query id distinguishes a replay from a fresh start after the checkpoint was lost.
        query_id = json.loads(store.folder.read_text(f"streams/{query_name}/metadata"))[
            "id"
        ]
        if store.snapshot().notes.get(last_batch_key) != [query_id, batch_id]:
            with scratch_scope(store.spark), store.load(query_name) as load:
                process_batch(load, batch_df)
                load.note(last_batch_key, [query_id, batch_id])

    return start(
        df.writeStream.foreachBatch(process_batch_once), store, query_name, interval
    )
