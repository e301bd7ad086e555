"""Point-in-time history of dispatch calls."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from casegraph.operators.history import (
    UNKNOWN,
    as_of_join,
    get_snapshot_at,
    build_validity_intervals,
)
from casegraph.sources.tables import read_table
from casegraph.store import Store

CALL_HISTORY = "call_history"


def call_history_as_of(
    spark: SparkSession, source_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Store call history as validity intervals, and join each unit row to its call as of ``snapshot_at``.

    The status is ``not_yet`` if the call first arrived after the unit row, and ``no_call`` if it never arrived.
    """
    store = Store(spark, store_dir)
    with store.load(CALL_HISTORY) as load:
        load.put(
            CALL_HISTORY,
            build_validity_intervals(read_table(spark, source_dir, "dispatch_calls")),
        )
    unit_columns = ["dispatch_type_id", "upsize_ts", "dis_id", "snapshot_at"]
    call_columns = ["valid_from", "valid_to", "type_id", "priority", "clearedby"]
    units = (
        read_table(spark, source_dir, "dispatch_units").select(unit_columns).distinct()
    )
    joined = as_of_join(
        units,
        store.read(CALL_HISTORY).select("dis_id", "upsize_ts", *call_columns),
        "dis_id",
        "snapshot_at",
    )
    return joined.replace(UNKNOWN, "no_call", "status").selectExpr(
        *unit_columns,
        "status",
        "current.upsize_ts AS call_version",
        *(f"current.{name}" for name in call_columns),
    )


def get_calls_as_of(store: Store, timestamp: datetime) -> DataFrame:
    """Return the version of each stored call that was valid at ``timestamp``."""
    return get_snapshot_at(store.read(CALL_HISTORY), timestamp)
