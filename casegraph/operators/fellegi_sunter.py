"""Unsupervised record linkage with the Fellegi-Sunter (1969) model, fitted by expectation maximisation (EM).

Each field of a record pair is equal, close or different. The model holds the probability of each agreement level
among matches (*m*) and non-matches (*u*), and a pair's match odds are the prior odds times its ``m / u`` ratios.
Missing values contribute no evidence. A term frequency adjustment weights agreement on a value by how much rarer
than average that value is (Winkler, 1989).

The fit covers the full cross product of the two tables without materializing it. Only candidate pairs can match,
and they are aggregated to a count per agreement pattern; agreement among the rest is derived from value frequencies.
"""

import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    exp,
    expr,
    get,
    least,
    lit,
    log,
    pmod,
    posexplode,
    rint,
    struct,
    when,
    xxhash64,
)

from casegraph.folders import materialize
from casegraph.operators.joins import skew_safe_join

AGREEMENT_LEVELS = ("equal", "close", "different")
MAX_ITERATIONS = 1_000
TOLERANCE = 1e-9
RANDOM_PAIRS_PER_RECORD = 32
# Starting values for EM. Also added as a pseudocount of one pair, so that no level has zero probability.
INITIAL_M_PROBABILITIES = (0.9, 0.05, 0.05)
# A pair's log rarity is rounded to multiples of 1 / RARITY_STEPS to bound the number of agreement patterns.
RARITY_STEPS = 16

_EQUAL, _CLOSE, _DIFFERENT, _MISSING = range(4)


class ComparisonField(NamedTuple):
    """A column to compare across both tables, with an optional fuzzy match predicate and term frequency adjustment."""

    name: str
    is_close: Callable[[Column, Column], Column] | None = None
    by_frequency: bool = False

    def level(self) -> Column:
        """Return the agreement level of the ``left`` and ``right`` structs for this field."""
        left_value = col("left")[self.name]
        right_value = col("right")[self.name]
        is_close = (
            self.is_close(left_value, right_value) if self.is_close else lit(False)
        )
        level = (
            when(left_value.isNull() | right_value.isNull(), _MISSING)
            .when(left_value == right_value, _EQUAL)
            .when(is_close, _CLOSE)
        )
        return level.otherwise(_DIFFERENT)


@dataclass(frozen=True)
class LinkModel:
    """The fitted ``prior`` match probability, and each field's ``m`` and ``u`` for the ``AGREEMENT_LEVELS``."""

    prior: float
    m: dict[str, list[float]]
    u: dict[str, list[float]]
    iterations: int
    converged: bool

    def weights(self, field_name: str) -> list[float]:
        """Return the match weight (log-odds contribution) of each agreement level of a field."""
        return [math.log(m / u) for m, u in zip(self.m[field_name], self.u[field_name])]

    def probability(self, fields: Sequence[ComparisonField]) -> Column:
        """Return the match probability of the ``left`` and ``right`` structs, built from :func:`with_rarities`."""
        match_weight = sum(
            get(lit([*self.weights(field.name), 0.0]), field.level())
            for field in fields
        )
        return 1 / (
            1 + exp(-match_weight - _shared_rarity(fields)) * (1 / self.prior - 1)
        )


def with_rarities(df: DataFrame, fields: Sequence[ComparisonField]) -> DataFrame:
    """Add term frequency adjustments, as ``<field>_rarity`` columns, to the distinct records of both tables.

    Rarity is ``log(mean frequency / this value's frequency)``, where the mean is taken over records.
    """
    columns = df.columns
    names = [field.name for field in fields if field.by_frequency]
    with_counts_df = df
    for name in names:
        counts_df = df.groupBy(name).agg(count("*").alias(f"{name}_count"))
        with_counts_df = skew_safe_join(with_counts_df, counts_df, name, "left")
    with_counts_df = materialize(with_counts_df)
    mean_counts = with_counts_df.select(
        count("*"), *(avg(f"{name}_count").alias(name) for name in names)
    ).first()
    rarities = (
        log((mean_counts[name] or 1) / col(f"{name}_count")).alias(f"{name}_rarity")
        for name in names
    )
    return with_counts_df.select(*columns, *rarities)


def fit_link_model(
    left_df: DataFrame,
    right_df: DataFrame,
    candidates_df: DataFrame,
    fields: Sequence[ComparisonField],
    partners: int = RANDOM_PAIRS_PER_RECORD,
) -> LinkModel:
    """Fit the model to two tables from :func:`with_rarities` and their distinct ``left, right`` candidate pairs.

    An optional ``pairs`` column gives the number of pairs with the same agreement pattern that a candidate
    represents. The fit is deterministic: no step depends on row order or partitioning.
    """
    pair_count = F.sum("pairs" if "pairs" in candidates_df.columns else lit(1)).alias(
        "pairs"
    )
    patterns_df = candidates_df.groupBy(
        *(field.level() for field in fields), _shared_rarity(fields)
    ).agg(pair_count)
    patterns = np.array(
        sorted(patterns_df.filter("pairs > 0").collect()), float
    ).reshape(-1, len(fields) + 2)
    totals = _compute_agreement_totals(left_df, right_df, fields, partners)
    return expectation_maximisation(
        patterns[:, :-2].astype(int), patterns[:, -2], patterns[:, -1], totals
    )


def expectation_maximisation(
    levels: np.ndarray,
    rarities: np.ndarray,
    counts: np.ndarray,
    totals: Mapping[str, Sequence[float]],
) -> LinkModel:
    """Run EM on the candidates' agreement patterns, given total pair counts per field and level, including missing."""
    level_totals = np.array(list(totals.values()), float)
    total_pairs = level_totals[0].sum()
    has_level = levels[:, :, None] == np.arange(len(AGREEMENT_LEVELS))

    def estimate_parameters(
        expected_matches: np.ndarray,
    ) -> tuple[float, np.ndarray, np.ndarray]:
        level_matches = np.tensordot(expected_matches, has_level, 1)
        m = level_matches + INITIAL_M_PROBABILITIES
        u = np.maximum(level_totals[:, :_MISSING] - level_matches, 0) + 1
        return (
            (expected_matches.sum() + 1) / (total_pairs + 2),
            m / m.sum(1, keepdims=True),
            u / u.sum(1, keepdims=True),
        )

    prior, _, u = estimate_parameters(counts / 2)
    m, posteriors = np.broadcast_to(INITIAL_M_PROBABILITIES, u.shape), np.zeros(
        len(counts)
    )
    for iteration in range(1, MAX_ITERATIONS + 1):
        log_odds = (
            math.log(prior / (1 - prior))
            + np.tensordot(has_level, np.log(m / u))
            + rarities
        )
        previous_posteriors = posteriors
        posteriors = np.exp(-np.logaddexp(0, -log_odds))
        prior, m, u = estimate_parameters(posteriors * counts)
        if converged := bool(
            abs(posteriors - previous_posteriors).max(initial=0) < TOLERANCE
        ):
            break
    return LinkModel(
        float(prior),
        dict(zip(totals, m.tolist())),
        dict(zip(totals, u.tolist())),
        iteration,
        converged,
    )


def _shared_rarity(fields: Sequence[ComparisonField]) -> Column:
    """Sum the rarities of the values a pair agrees on. For close values, assume the more frequent one is correct."""
    total = lit(0.0)
    for field in (field for field in fields if field.by_frequency):
        rarity = least(
            *(col(side)[f"{field.name}_rarity"] for side in ("left", "right"))
        )
        total += when(field.level() <= _CLOSE, rarity).otherwise(0.0)
    return rint(total * RARITY_STEPS) / RARITY_STEPS


def _compute_agreement_totals(
    left_df: DataFrame,
    right_df: DataFrame,
    fields: Sequence[ComparisonField],
    partners: int,
) -> dict[str, list[float]]:
    """Count the equal, close, different and incomplete pairs per field over the full cross product.

    Equal pairs are counted exactly. The fraction of close pairs is estimated by hash-bucketing each left record with
    about ``partners`` right records. One extra close pair is assumed outside the sample, so the estimate is never zero.
    """
    values = posexplode(
        array(*(col(field.name).cast("string") for field in fields))
    ).alias("at", "value")
    values_df = left_df.select(values, lit(True).alias("is_left")).union(
        right_df.select(values, lit(False))
    )
    side_counts = [
        expr("double(count_if(is_left)) AS ours"),
        expr("double(count_if(NOT is_left)) AS theirs"),
    ]
    not_null_filter = "FILTER (WHERE value IS NOT NULL)"
    pair_counts_df = (
        values_df.groupBy("at", "value")
        .agg(*side_counts)
        .groupBy("at")
        .agg(
            expr(f"zeroifnull(sum(ours * theirs) {not_null_filter})"),
            expr(
                f"zeroifnull(sum(ours) {not_null_filter} * sum(theirs) {not_null_filter})"
            ),
            expr("sum(ours) * sum(theirs)"),
        )
    )
    exact_counts = {index: counts for index, *counts in pair_counts_df.collect()}

    num_buckets = max(1, right_df.count() // partners)
    record = struct(*(field.name for field in fields))
    left_bucketed_df, right_bucketed_df = (
        df.select(
            pmod(xxhash64(lit(side), record), num_buckets).alias("lot"),
            record.alias(side),
        )
        for side, df in (("left", left_df), ("right", right_df))
    )
    sample_counts = (
        left_bucketed_df.join(right_bucketed_df, "lot")
        .groupBy(*(field.level() for field in fields))
        .count()
        .collect()
    )

    totals = {}
    for index, field in enumerate(fields):
        equal, complete, total_pairs = exact_counts.get(index, (0, 0, 0))
        close, different = (
            sum(row[-1] for row in sample_counts if row[index] == level)
            for level in (_CLOSE, _DIFFERENT)
        )
        close = (
            (close + 1) * (complete - equal + 1) / (close + different + 1) - 1
            if field.is_close
            else 0
        )
        totals[field.name] = [
            equal,
            close,
            complete - equal - close,
            total_pairs - complete,
        ]
    return totals
