"""Merge the partial records of each key into a single record.

Every policy is associative and commutative. Rows can therefore be pre-aggregated before the shuffle, which
avoids skew from hot keys, and aggregating any split of the rows in stages gives the same records. All
policies except ``SUM`` are also idempotent: merging the same rows again changes nothing.
"""

from dataclasses import dataclass, field
from enum import StrEnum
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from casegraph.functions.text import quoted

ORDER_COLUMN = "_order"


class MergePolicy(StrEnum):
    """How a column's values are merged for each key. See :mod:`casegraph.operators.records` for each policy."""

    ALL = "all"
    LAST = "last"
    FIRST = "first"
    LEAST = "least"
    GREATEST = "greatest"
    SUM = "sum"
    LAST_ROW = "last_row"


class _AggregationSteps(NamedTuple):
    """SQL templates for column ``{0}``: aggregate raw values into a state, merge states, and extract the result."""

    fold: str
    combine: str
    finish: str = "{0}"


_RANKED_VALUE_SQL = (
    f"if({{0}} IS NULL, NULL, named_struct('rank', {ORDER_COLUMN}, 'value', {{0}}))"
)
_AGGREGATION_STEPS = {
    MergePolicy.ALL: _AggregationSteps(
        "sort_array(collect_set({0}))",
        "sort_array(array_distinct(flatten(collect_list({0}))))",
    ),
    MergePolicy.LAST: _AggregationSteps(
        f"max({_RANKED_VALUE_SQL})", "max({0})", "{0}.value AS {0}"
    ),
    MergePolicy.FIRST: _AggregationSteps(
        f"min({_RANKED_VALUE_SQL})", "min({0})", "{0}.value AS {0}"
    ),
    MergePolicy.LEAST: _AggregationSteps("min({0})", "min({0})"),
    MergePolicy.GREATEST: _AggregationSteps("max({0})", "max({0})"),
    MergePolicy.SUM: _AggregationSteps("sum({0})", "sum({0})"),
    MergePolicy.LAST_ROW: _AggregationSteps(
        f"max({_RANKED_VALUE_SQL})", "max({0})", "{0}.value.*"
    ),
}


@dataclass(frozen=True)
class MergeRule:
    """A merge key and a policy for each non-key column. With no policies, merging only deduplicates."""

    key: tuple[str, ...]
    policies: dict[str, MergePolicy] = field(default_factory=dict)

    def fold(self, df: DataFrame, *extra_keys: str) -> DataFrame:
        """Aggregate raw rows, ranked by ``ORDER_COLUMN``, into one partial state per key."""
        return self._aggregate(df, "fold", extra_keys)

    def combine(self, states: DataFrame) -> DataFrame:
        """Merge the partial states from several :meth:`fold` calls into one state per key."""
        return self._aggregate(states, "combine", ())

    def finish(self, states: DataFrame, *extra_exprs: str) -> DataFrame:
        """Convert aggregation states into final records."""
        values = (
            _AGGREGATION_STEPS[policy].finish.format(quoted(name))
            for name, policy in self.policies.items()
        )
        return states.selectExpr(*map(quoted, self.key), *values, *extra_exprs)

    def _aggregate(
        self, df: DataFrame, step: str, extra_keys: tuple[str, ...]
    ) -> DataFrame:
        group_cols = [quoted(name) for name in (*self.key, *extra_keys)]
        agg_exprs = [
            expr(
                f"{getattr(_AGGREGATION_STEPS[policy], step).format(quoted(name))} AS {quoted(name)}"
            )
            for name, policy in self.policies.items()
        ]
        return (
            df.groupBy(*group_cols).agg(*agg_exprs)
            if agg_exprs
            else df.selectExpr(*group_cols).distinct()
        )
