"""Collect a mapping's input and output counts during the write, without an extra scan.

Observing the source directly would double-count any task that Spark reruns to recover the shuffle files of a lost
executor. Instead, each source row also emits a *tally*, a short array of outcome flags, which is aggregated in the
mapping's own shuffle; tallies have low cardinality. They are observed and then dropped in the write stage, where
each partition is counted exactly once.
"""

from collections import Counter
from collections.abc import Iterable
from itertools import islice
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql.functions import array, col, explode, expr, isnull, lit, struct, when

from casegraph.operators.rejects import REJECT_COLUMN, with_reject_column

MAPPED_COLUMN = "_mapped"
TALLY_COLUMN = "_tally"
COPIES_COLUMN = "_copies"


class MappingCounts(NamedTuple):
    """Row counts by outcome for one source, including duplicates.

    Each mapped row produces one candidate for every mapping member that targets a set. Per set, candidates with an
    id, or both edge endpoints, count as ``emitted``, and the rest as ``dropped``.
    """

    rows_read: int
    well_formed: int
    rows_mapped: int
    emitted: dict[str, int]
    dropped: dict[str, int]


def with_mapped_flag(df: DataFrame, condition: Column | None) -> DataFrame:
    """Flag the well-formed rows that match the condition. Other rows are retained so they can be counted."""
    matches = lit(True) if condition is None else condition.eqNullSafe(True)
    return with_reject_column(df).withColumn(
        MAPPED_COLUMN, isnull(REJECT_COLUMN) & matches
    )


def with_tallies(
    flagged: DataFrame, emit_flags: Iterable[Column], source_index: int = 0
) -> DataFrame:
    """Add a copy of each row that carries its tally and is marked as neither mapped nor rejected.

    ``emit_flags`` indicates, for each mapping member, whether the row emits it. ``source_index`` distinguishes
    mappings that share a shuffle.
    """
    is_mapped = col(MAPPED_COLUMN)
    is_original = isnull(TALLY_COLUMN)
    flags = array(
        isnull(REJECT_COLUMN),
        is_mapped,
        *(is_mapped & flag.eqNullSafe(True) for flag in emit_flags),
    )
    tally = struct(lit(source_index).alias("source"), flags.alias("flags"))
    exploded = flagged.withColumn(TALLY_COLUMN, explode(array(lit(None), tally)))
    return exploded.withColumns(
        {
            MAPPED_COLUMN: is_mapped & is_original,
            REJECT_COLUMN: when(is_original, col(REJECT_COLUMN)),
        }
    )


class MappingMetrics:
    """Metrics for mappings applied together. Each mapping is specified by its members' target sets, in order."""

    def __init__(self, *member_sets: Iterable[str]):
        self._member_sets = [list(set_names) for set_names in member_sets]
        self._observation = Observation()

    def watch(self, aggregated: DataFrame) -> DataFrame:
        """Observe the tallies, weighted by their copy counts, and remove them from the aggregated rows."""
        sums = (
            expr(
                f"sum(if({TALLY_COLUMN}.source = {source_index} AND {flag}, {COPIES_COLUMN}, 0)) AS sum_{source_index}_{metric_index}"
            )
            for source_index, set_names in enumerate(self._member_sets)
            for metric_index, flag in enumerate(
                [
                    "true",
                    *(
                        f"get({TALLY_COLUMN}.flags, {i})"
                        for i in range(2 + len(set_names))
                    ),
                ]
            )
        )
        return (
            aggregated.observe(self._observation, *sums)
            .filter(isnull(TALLY_COLUMN))
            .drop(TALLY_COLUMN, COPIES_COLUMN)
        )

    def counts(self) -> list[MappingCounts]:
        """Return each mapping's counts from the first action on the observed rows. Blocks until it completes."""
        totals = (total or 0 for total in self._observation.get.values())
        counts = []
        for set_names in self._member_sets:
            (rows_read, well_formed, rows_mapped), emitted, dropped = (
                islice(totals, 3),
                Counter(),
                Counter(),
            )
            for name, total in zip(set_names, totals):
                emitted[name] += total
                dropped[name] += rows_mapped - total
            counts.append(
                MappingCounts(
                    rows_read, well_formed, rows_mapped, dict(emitted), dict(dropped)
                )
            )
        return counts
