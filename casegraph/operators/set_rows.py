"""Mapping output: rows routed to named sets, together with the rejects from the same pass."""

from collections.abc import Callable, Iterable, Mapping
from dataclasses import dataclass, field, replace
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit

from casegraph.catalog.model import Catalog
from casegraph.operators.merge import MergeRule
from casegraph.operators.rejects import (
    REJECT_COLUMN,
    accepted,
    rejected,
    with_reject_column,
)
from casegraph.operators.tallies import MappingMetrics


class PackedRows(NamedTuple):
    """A DataFrame in which each row encodes several rows of one set, and the function that unpacks them."""

    frame: DataFrame
    unpack: Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class SetRows:
    """Lazily evaluated rows for one or more sets. Read ``rows`` and ``rejects`` directly, or pass this to a store.

    ``destination`` gives each row's target set. ``sets`` lists the sets that exist even if they receive no rows.
    ``rule`` defines how rows are merged within their set; without one, they are appended.
    If ``scope`` is given, each of its values gets separate sets named ``<set>@<scope>``. Sets in
    ``narrower`` merge on a shorter key and are read without the unused key columns. ``meter``
    collects source row counts during the write. ``packed`` holds the same rows as ``frame``, in a form
    that is cheaper to shuffle.
    """

    frame: DataFrame
    destination: Column
    sets: tuple[str, ...]
    rule: MergeRule | None = None
    catalog: Catalog = field(default_factory=Catalog)
    scope: Column | None = None
    narrower: Mapping[str, MergeRule] = field(default_factory=dict)
    meter: MappingMetrics | None = None
    packed: PackedRows | None = None

    @classmethod
    def table(cls, name: str, df: DataFrame) -> "SetRows":
        """Wrap rows to be written unchanged to a single set."""
        return cls(df, lit(name), (name,))

    @classmethod
    def routed(
        cls, df: DataFrame, destination: Column, sets: Iterable[str]
    ) -> "SetRows":
        """Wrap rows to be written unchanged, each to the set named by ``destination``."""
        return cls(df, destination, tuple(sets))

    def gathered(self) -> "SetRows":
        """Rebalance rows by destination set to avoid writing many small files.

        Otherwise every task writes one file per set. This adds a shuffle, in which AQE splits large sets by size.
        Skipped when ``meter`` is set, because its metrics are exact only when collected in the write stage.
        """
        if self.meter:
            return self
        df = self.packed.frame if self.packed else self.frame
        hinted_df = df.withColumn("_destination", self.destination).hint(
            "rebalance", "_destination"
        )
        rebalanced_df = hinted_df.drop("_destination")
        return replace(
            self,
            frame=self.packed.unpack(rebalanced_df) if self.packed else rebalanced_df,
        )

    @property
    def finished(self) -> DataFrame:
        """The finalized rows, including rejects, for use as input to a downstream mapping."""
        return (
            self.rule.finish(with_reject_column(self.frame), REJECT_COLUMN)
            if self.rule
            else self.frame
        )

    @property
    def rows(self) -> DataFrame:
        """The accepted rows across all sets."""
        return accepted(self.finished)

    @property
    def rejects(self) -> DataFrame:
        """The rejects, with columns ``source, source_row, set_name, field, reason, text``."""
        return rejected(self.frame).select(f"{REJECT_COLUMN}.*")
