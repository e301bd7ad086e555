"""A store's run log: per-set counts of what each load read, emitted, dropped and stored."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, count, lit, percentile, try_divide, zeroifnull

from casegraph.operators.graph import FACT_RULE, KEYED_FACT_RULE
from casegraph.operators.set_rows import SetRows
from casegraph.operators.tallies import MappingCounts
from casegraph.session import get_setting
from casegraph.sources.literals import literal_table
from casegraph.store import Load, Snapshot

RUN_LOG = "report.run_log"
# A count is anomalous if it differs from the median of recent runs by this factor and this many standard deviations.
RECENT_RUNS = 9
USUAL_FACTOR = 2.0
USUAL_DEVIATIONS = 4.0

_RUN_LOG_SCHEMA = """run bigint, logged_at timestamp, load_name string, set_name string,
            rows_read bigint, rows_mapped bigint, emitted bigint, dropped bigint"""
# Each monitored metric, its denominator, and whether to flag a decrease and an increase.
_METRICS_EXPR = """stack(4,
    'rows_read', rows_read, 1L, true, true,
    'rows_unmapped', rows_read - rows_mapped, rows_read, false, true,
    'dropped', dropped, emitted + dropped, false, true,
    'stored', stored, 1L, true, false) AS (measure, count, base, may_not_fall, may_not_rise)"""


class AnomalousRunError(ValueError):
    """Raised to abort a load whose counts deviate too far from those of its previous runs."""


def await_write_counts(load: Load, rows: SetRows) -> list[MappingCounts]:
    """Wait for the load to finish writing the rows, then return the counts collected for each source."""
    if rows.meter is None or not load.finished_parts():
        raise ValueError(
            "only rows from apply_counted that were handed to the load have counts"
        )
    return rows.meter.counts()


def log_run(load: Load, rows: SetRows, load_name: str | None = None) -> None:
    """Append one run log entry per set in ``rows``. ``load_name`` defaults to the load's name.

    Each set's counts are summed across its sources. Entries are committed with the load, so a failed load logs
    nothing. ``run`` is the commit number, and ``stored`` is the member count of the set's current version as of that
    commit. If ``run_log.refuse_unusual`` is true, a run flagged by :func:`detect_run_anomalies` fails.
    """
    source_counts = await_write_counts(load, rows)
    preview = load.preview()
    run_id, entries = preview.number + 1, []
    for set_name in rows.sets:
        set_counts = (counts for counts in source_counts if set_name in counts.emitted)
        metrics = zip(
            *(
                (c.rows_read, c.rows_mapped, c.emitted[set_name], c.dropped[set_name])
                for c in set_counts
            )
        )
        entries.append(
            (
                run_id,
                datetime.now(UTC),
                load_name or load.name,
                set_name,
                *map(sum, metrics),
            )
        )
    sizes_df = (
        _members(preview, rows).groupBy("set_name").agg(count("*").alias("stored"))
    )
    run_df = literal_table(load.spark, entries, _RUN_LOG_SCHEMA)
    log_df = run_df.join(sizes_df, "set_name", "left").select(
        *run_df.columns, zeroifnull("stored").alias("stored")
    )
    load.merge(SetRows.table(RUN_LOG, log_df.repartition(1)))

    if (get_setting(load.spark, "run_log.refuse_unusual") or "").lower() == "true":
        if message := format_anomalies(
            detect_run_anomalies(load.preview().read(RUN_LOG)).filter(
                col("run") == run_id
            )
        ):
            raise AnomalousRunError(message)


def detect_run_anomalies(log_df: DataFrame) -> DataFrame:
    """Return ``run, load_name, set_name, measure, count, expected`` for each count far from the load's baseline.

    Flags a source under half or over twice its baseline size (e.g. a truncated or duplicated export), a doubled rate
    of unmapped rows or dropped members (e.g. a renamed or empty column), and a set that lost half its members. The
    baseline is the median of recent runs, so one bad run does not mask the next. First runs are never flagged, nor
    are differences in small counts that random variation could explain.
    """
    window = (
        Window.partitionBy("load_name", "set_name", "measure")
        .orderBy("run")
        .rowsBetween(-RECENT_RUNS, -1)
    )
    median = percentile(try_divide("count", "base"), 0.5).over(window)
    metrics_df = log_df.selectExpr(
        "run", "load_name", "set_name", _METRICS_EXPR
    ).withColumn("expected", median * col("base"))

    def exceeds(high: str, low: str) -> str:
        return f"{high} > {USUAL_FACTOR} * {low} AND {high} - {low} > {USUAL_DEVIATIONS} * sqrt({high})"

    is_low = exceeds("expected", "count")
    is_high = exceeds("count", "expected")
    anomalies_df = metrics_df.filter(
        f"may_not_fall AND {is_low} OR may_not_rise AND {is_high}"
    )
    return anomalies_df.selectExpr(
        "run",
        "load_name",
        "set_name",
        "measure",
        "count",
        "bigint(round(expected)) AS expected",
    )


def format_anomalies(anomalies_df: DataFrame) -> str:
    """Format the output of :func:`detect_run_anomalies` as one line per anomaly."""
    template = "run {} of {}, set {}: {} is {}, but about {} was expected"
    return "\n".join(template.format(*row) for row in sorted(anomalies_df.collect()))


def _members(snapshot: Snapshot, rows: SetRows) -> DataFrame:
    if rows.rule in (FACT_RULE, KEYED_FACT_RULE):
        return snapshot.graph(*rows.sets).filter("property IS NULL")
    (set_name,) = rows.sets
    return snapshot.read(set_name).select(lit(set_name).alias("set_name"))
