"""Dispatch status timers: detect units that exceed a status timeout, and report how each timeout ended.

Each extract yields at most one *report* per assignment: its latest version in that extract. Reports are grouped into
*sessions* (the ``watch`` column), which expire after an inactivity gap. Within a session, a report that is no newer
than an earlier one acts only as a heartbeat. The others update the status, and each status change starts a new
*status interval* with its own timer.
"""

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    count_if,
    create_map,
    isnotnull,
    lag,
    lead,
    lit,
    struct,
    try_element_at,
    unix_micros,
    when,
)

from casegraph.operators.versions import ROW_VERSION_COLUMN
from casegraph.session import UsageError
from casegraph.sources.tables import read_table

OVERDUE = "overdue"
MOVED_ON = "moved_on"
LOST = "lost"
MICROSECONDS_PER_MINUTE = 60_000_000
# Timeout in minutes for each status. A cleared unit has no timer.
DEFAULT_TIMEOUT_MINUTES = {
    "waiting": 15,
    "dispatched": 30,
    "en_route": 45,
    "on_scene": 120,
}

# The status implied by each time column, latest stage first. A row with all of them null is waiting.
_STATUS_BY_TIME_COLUMN = {
    "timecomp": "cleared",
    "timearr": "on_scene",
    "timeenroute": "en_route",
    "timedisp": "dispatched",
}


@dataclass(frozen=True)
class TimerConfig:
    """Per-status timeouts (``minutes``) and the inactivity gap that ends a session (``silence_minutes``)."""

    minutes: Mapping[str, int] = field(default_factory=DEFAULT_TIMEOUT_MINUTES.copy)
    silence_minutes: int = 24 * 60

    def __post_init__(self) -> None:
        if (
            not self.minutes
            or not self.minutes.keys() <= DEFAULT_TIMEOUT_MINUTES.keys()
        ):
            raise UsageError(
                f"give a limit for some of the statuses {', '.join(DEFAULT_TIMEOUT_MINUTES)}"
            )
        if not all(
            0 < minutes <= self.silence_minutes for minutes in self.minutes.values()
        ):
            raise UsageError(
                "each limit must be positive, and no longer than the silence that ends a watch"
            )

    @property
    def limits(self) -> dict[str, int]:
        """The timeout for each status, in microseconds."""
        return {
            status: minutes * MICROSECONDS_PER_MINUTE
            for status, minutes in self.minutes.items()
        }

    @property
    def silence(self) -> int:
        """The maximum gap between consecutive reports in a session, in microseconds."""
        return self.silence_minutes * MICROSECONDS_PER_MINUTE


def to_status_rows(units: DataFrame) -> DataFrame:
    """Project batch or streaming unit rows to ``snapshot_at, assignment, moment, version, status, call``.

    ``moment`` is in epoch microseconds and ``call`` is a string (empty if null), so both pass through pandas unchanged.
    """
    status_exprs = (
        when(isnotnull(column), status)
        for column, status in _STATUS_BY_TIME_COLUMN.items()
    )
    return units.dropna(
        subset=["dispatch_type_id", ROW_VERSION_COLUMN, "snapshot_at"]
    ).select(
        "snapshot_at",
        col("dispatch_type_id").alias("assignment"),
        unix_micros("snapshot_at").alias("moment"),
        col(ROW_VERSION_COLUMN).alias("version"),
        coalesce(*status_exprs, lit("waiting")).alias("status"),
        concat_ws("", "dis_id").alias("call"),
    )


def to_dispatch_schema(events: DataFrame) -> DataFrame:
    """Convert events from the column names and types of :func:`to_status_rows` to those of the dispatch tables."""
    return events.selectExpr(
        "assignment AS dispatch_type_id",
        "try_cast(`call` AS bigint) AS dis_id",
        "status",
        "timestamp_micros(since) AS since",
        "event",
        "timestamp_micros(moment) AS event_at",
    )


def compute_timer_events(
    units: DataFrame, config: TimerConfig = TimerConfig()
) -> DataFrame:
    """Emit two events per timed-out status interval: ``dispatch_type_id, dis_id, status, since, event, event_at``.

    ``overdue`` fires at the deadline, unless the status changes at exactly that time. It is followed by ``moved_on``
    when the status changes, or ``lost`` when the session expires. Rows are deduplicated to reports before any window
    function, so a task sees one row per assignment and extract, however often the assignment is resent.
    """
    latest = F.max(struct("version", "status", "call")).alias("newest")
    reports = (
        to_status_rows(units)
        .groupBy("assignment", "moment")
        .agg(latest)
        .select("assignment", "moment", "newest.*")
    )

    assignment_window = Window.partitionBy("assignment").orderBy("moment")
    is_new_session = (
        col("moment") - lag("moment").over(assignment_window) > config.silence
    )
    sessionized = reports.withColumn("starts", is_new_session).withColumn(
        "watch", count_if("starts").over(assignment_window)
    )

    session_window = Window.partitionBy("assignment", "watch")
    ordered_window = session_window.orderBy("moment")
    state_columns = {
        "known": F.max("version").over(ordered_window),
        "heard": F.max("moment").over(session_window),
    }
    with_state = sessionized.withColumns(state_columns).withColumn(
        "before", lag("known").over(ordered_window)
    )
    updates = with_state.where("NOT known <=> before").withColumn(
        "previous", lag("status").over(ordered_window)
    )
    timeouts = create_map(
        *(lit(item) for pair in config.limits.items() for item in pair)
    )
    status_intervals = updates.where("NOT status <=> previous").withColumns(
        {
            "due": col("moment") + try_element_at(timeouts, "status"),
            "changed": lead("moment").over(ordered_window),
        }
    )
    end_event_sql = f"nvl2(changed, '{MOVED_ON}', '{LOST}'), ifnull(changed, heard + {config.silence})"
    events = status_intervals.where(
        "due IS NOT NULL AND (changed IS NULL OR changed > due)"
    ).selectExpr(
        "assignment",
        "`call`",
        "status",
        "moment AS since",
        f"stack(2, '{OVERDUE}', due, {end_event_sql}) AS (event, moment)",
    )
    return to_dispatch_schema(events)


def unit_status_timers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Replay all extracts, and report each status timeout and the status change or session expiry that ended it."""
    return compute_timer_events(read_table(spark, source_dir, "dispatch_units"))
