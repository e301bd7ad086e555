"""Discovery of join keys that can link separate sources in one graph."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast

from casegraph.functions.text import clean
from casegraph.operators.inclusions import (
    ReferenceRule,
    unpivot_to_cells,
    column_overlaps,
    infer_foreign_keys,
)
from casegraph.operators.joins import union_all
from casegraph.operators.versions import ROW_VERSION_COLUMN
from casegraph.plans.quality.deliveries import read_feed_cells
from casegraph.sources.feeds import FEED_COLUMNS
from casegraph.sources.literals import literal_table
from casegraph.sources.tables import read_table
from casegraph.store import Store

RECORD_TABLES = (
    *("dispatch_calls", "dispatch_units", "dispatch_persons", "dispatch_staff"),
    *("jail_bookings", "jail_charges", "police_arrests", "health_visits"),
)
SHARED_KEYS_REPORT = "report.shared_keys"

# Sequence numbers that reflect delivery order and do not identify any entity.
_COUNTER_COLUMNS = ("row_id", ROW_VERSION_COLUMN)


def unpivot_sources(spark: SparkSession, source_dir: str) -> DataFrame:
    """Unpivot all feed columns and the tables' string and bigint columns to trimmed ``source, column, value`` rows."""
    headers = literal_table(
        spark, FEED_COLUMNS.items(), "feed string, names array<string>"
    )
    feed_rows = read_feed_cells(spark, source_dir).join(broadcast(headers), "feed")
    sources = [
        feed_rows.selectExpr(
            "feed AS source", "inline(arrays_zip(names, cells)) AS (column, value)"
        )
    ]
    for name in RECORD_TABLES:
        table = read_table(spark, source_dir, name).drop(*_COUNTER_COLUMNS)
        sources.append(
            unpivot_to_cells(
                table,
                name,
                [col for col, dtype in table.dtypes if dtype in ("string", "bigint")],
            )
        )
    return union_all(sources).withColumn("value", clean("value"))


def shared_keys_discover(
    spark: SparkSession,
    source_dir: str,
    store_dir: str | None = None,
    min_share: float = ReferenceRule.min_share,
) -> DataFrame:
    """Infer foreign keys across all feeds and tables, and count the values with no match in the referenced key.

    Mapping both columns to the same entity set joins their sources in the graph. All pairwise column overlaps
    are stored in ``report.column_overlaps``, and the likely foreign keys in ``report.shared_keys``.
    """
    store = Store(spark, store_dir)
    with store.load("shared_keys") as load:
        load.put(
            "report.column_overlaps",
            column_overlaps(unpivot_sources(spark, source_dir)),
        )
        overlaps = load.preview().read("report.column_overlaps")
        load.put(
            SHARED_KEYS_REPORT,
            infer_foreign_keys(overlaps, ReferenceRule(min_share=min_share)),
        )
    return store.read(SHARED_KEYS_REPORT)
