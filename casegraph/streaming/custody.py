"""Streaming ingestion of the sheriff's custody reports from a landing directory."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from casegraph.operators.records import RecordMapping, every, row_count
from casegraph.plans.sheriff.cleaning import clean_custody
from casegraph.sources.csv_files import read_csv_batch, watch_csv_folder
from casegraph.sources.feeds import FEED_COLUMNS
from casegraph.store import Load, Store
from casegraph.streaming.runner import stream_loads


def load_custody_files(
    landing_dir: str,
    store: Store,
    interval: str | None = None,
    files_per_batch: int | None = None,
) -> StreamingQuery:
    """Clean each new custody CSV file once, and merge its rows into the set ``custody_bookings``."""
    aggregations = {
        "xrefs": every("xref"),
        "charges": every("arrest_charge"),
        "records": row_count(),
        "file_names": every("file_name"),
    }
    mapping = RecordMapping(
        "custody_bookings", {"custody_id": "custody_id"}, aggregations, source="custody"
    )

    def merge_batch(load: Load, batch_df: DataFrame) -> None:
        load.merge(
            mapping.apply(
                clean_custody(read_csv_batch(batch_df, FEED_COLUMNS["custody"]))
            )
        )

    lines_df = watch_csv_folder(store.spark, landing_dir, files_per_batch)
    return stream_loads(lines_df, store, "custody_files", merge_batch, interval)


def custody_bookings(store: Store) -> DataFrame:
    """Return each stored booking with its person references, charges, and source record and file counts."""
    return store.read("custody_bookings").selectExpr(
        "custody_id", "xrefs", "charges", "records", "bigint(size(file_names)) AS files"
    )
