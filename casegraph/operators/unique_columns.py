"""Discover all minimal unique column combinations (minimal keys) of a table.

The lattice of column sets is far too large to search exhaustively, so it is pruned. Any two rows differ in some
columns, their *difference set*, and every key must include one of them. The *frontier* holds the minimal hitting
sets of all difference sets seen so far, starting with the single columns. One aggregation validates a whole frontier
against all rows. Candidates that pass are minimal keys. The others yield violating row pairs, which expand the
frontier to its next level, often by many columns at once (Birnick et al., "Hitting set enumeration with partial
information for unique column combination discovery", 2020). If those pairs cover all of a candidate's violations,
the sets expanded from it are keys without validation. Each pass reads only tables that still have candidates to test.

Only column sets are collected to the driver, where they are held as integer bitmasks. Data rows are never collected.
"""

from collections import defaultdict
from collections.abc import Collection, Iterable
from typing import NamedTuple

from pyspark.sql import DataFrame, Observation, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    count,
    expr,
    lit,
    monotonically_increasing_id,
    posexplode,
    row_number,
    size,
)

from casegraph.folders import materialize, materialize_paged
from casegraph.functions.text import column
from casegraph.operators.joins import skew_safe_join
from casegraph.session import UsageError
from casegraph.sources.literals import literal_table

MAX_CANDIDATES = 200_000
REFUTATIONS_PER_SET = 16

# Number of leading columns that fit in a bitmask stored as a long.
_MASK_BITS = 63
# The aggregation outputs encoded rows clustered by table, so small pages let scans skip finished tables.
_PAGE_ROWS = 1_000


class _KeyViolations(NamedTuple):
    """A table's difference sets from one pass, and the candidates whose violating pairs they fully cover."""

    differences: set[int]
    exhausted: list[int]


def as_cell_rows(df: DataFrame, source: str) -> DataFrame:
    """Convert a table to the ``source, cells`` format expected by :func:`find_minimal_keys`."""
    return df.select(
        lit(source), array(*(column(name).cast("string") for name in df.columns))
    )


def find_minimal_keys(df: DataFrame, max_candidates: int = MAX_CANDIDATES) -> DataFrame:
    """Return ``source, key, incomplete, suggested`` for every minimal key of each table in ``(source, cells)`` rows.

    All tables are searched at once. Rows are deduplicated first, and null and ``''`` are treated as ordinary values.
    ``key`` lists 1-based column positions, and ``incomplete`` counts the rows with a null or empty key column. The
    ``suggested`` key is the shortest, with ties broken by completeness, then column order. A table can have
    exponentially many keys; exceeding ``max_candidates`` in total raises an error rather than truncating the result.
    """
    deduplicated = df.toDF("source", "cells").distinct()
    observation = Observation()
    shapes = expr("sort_array(collect_set(struct(source, size(cells)))) AS shapes")
    numbered = materialize(
        deduplicated.withColumn("row", monotonically_increasing_id()).observe(
            observation, shapes
        )
    )
    column_counts = dict(observation.get["shapes"])
    frontiers = {
        source: [1 << i for i in range(num_columns)]
        for source, num_columns in column_counts.items()
    }
    encoded = materialize_paged(_encode(numbered), _PAGE_ROWS)
    resolved = set()
    while (
        untested := {
            (source, mask) for source, masks in frontiers.items() for mask in masks
        }
        - resolved
    ):
        resolved |= untested
        for source, (differences, exhausted) in _find_key_violations(
            encoded, untested
        ).items():
            budget = max_candidates - sum(
                len(masks) for other, masks in frontiers.items() if other != source
            )
            expanded = frontiers[source] = expand_frontier(
                frontiers[source], differences, budget
            )
            resolved |= {
                (source, mask)
                for mask in expanded
                if any(subset & mask == subset for subset in exhausted)
            }

    key_rows = [
        (source, [i + 1 for i in _set_bit_positions(mask)])
        for source, masks in frontiers.items()
        for mask in masks
    ]
    keys = _with_incomplete_row_counts(
        literal_table(df.sparkSession, key_rows, "source string, key array<int>"),
        numbered,
    )
    rank_window = Window.partitionBy("source").orderBy(size("key"), "incomplete", "key")
    return keys.withColumn("suggested", row_number().over(rank_window) == 1)


def expand_frontier(
    frontier: list[int], differences: Iterable[int], room: int = MAX_CANDIDATES
) -> list[int]:
    """Return the minimal supersets of the frontier's candidates that intersect every difference set."""
    for difference in sorted(differences, key=int.bit_count):
        violated = [mask for mask in frontier if not mask & difference]
        if not violated:
            continue
        frontier = [mask for mask in frontier if mask & difference]
        # An extended set is minimal unless it contains one that intersects the difference in only the added column.
        remainders = defaultdict(list)
        for mask in frontier:
            remainders[mask & difference].append(mask & ~difference)
        for bit in (1 << i for i in _set_bit_positions(difference)):
            frontier += [
                mask | bit
                for mask in violated
                if all(remainder & ~mask for remainder in remainders[bit])
            ]
        if len(frontier) > room:
            raise UsageError(
                "there are more candidate keys than max_candidates; raise it, or leave out columns"
            )
    return frontier


def _set_bit_positions(mask: int) -> list[int]:
    return [i for i in range(mask.bit_length()) if mask >> i & 1]


def _encode(numbered: DataFrame) -> DataFrame:
    """Return ``source, row, codes, unique``: values encoded as their lowest row id, and a bitmask of unique values."""
    cells = numbered.select("source", "row", posexplode("cells").alias("at", "cell"))
    join_keys = ["source", "at", "cell"]
    cells = cells.withColumn("cell", array("cell"))
    duplicates = (
        cells.groupBy(join_keys)
        .agg(F.min("row").alias("first"), count("*").alias("rows"))
        .filter("rows > 1")
    )
    return (
        skew_safe_join(cells, duplicates, join_keys, "left")
        .groupBy("source", "row")
        .agg(
            expr(
                "sort_array(collect_list(struct(at, ifnull(first, row) AS code))).code AS codes"
            ),
            expr(
                f"bit_or(if(first IS NULL AND at < {_MASK_BITS}, shiftleft(1L, at), 0L)) AS unique"
            ),
        )
    )


def _find_key_violations(
    encoded: DataFrame, candidates: Collection[tuple[str, int]]
) -> dict[str, _KeyViolations]:
    """Return, per table, the difference sets of a sample of row pairs that violate each non-unique candidate.

    Rows with a unique value in any of a candidate's columns are skipped, which leaves few rows at higher levels.
    The smallest difference sets are preferred because they prune the most.
    """
    candidates_by_id = dict(enumerate(candidates))
    candidate_rows = [
        (source, candidate_id, _set_bit_positions(mask), mask % (1 << _MASK_BITS))
        for candidate_id, (source, mask) in candidates_by_id.items()
    ]
    candidate_table = literal_table(
        encoded.sparkSession,
        candidate_rows,
        "source string, candidate int, columns array<int>, mask long",
    )
    encoded = encoded.filter(col("source").isin({source for source, _ in candidates}))
    rows_to_check = encoded.join(broadcast(candidate_table), "source").filter(
        "mask & unique = 0"
    )
    grouped = rows_to_check.groupBy(
        "candidate", expr("transform(columns, at -> codes[at])")
    )
    groups = grouped.agg(
        F.min("row").alias("one"), F.max("row").alias("other"), count("*").alias("rows")
    )
    # Both joins select the same columns so that they share one scan and one shuffle.
    pairs = skew_safe_join(
        groups.filter("rows > 1"),
        encoded.selectExpr("row AS one", "codes AS ours"),
        "one",
    )
    pairs = skew_safe_join(
        pairs, encoded.selectExpr("row AS other", "codes AS theirs"), "other"
    )
    difference = expr(
        "filter(sequence(0, size(ours) - 1), at -> ours[at] != theirs[at]) AS difference"
    )
    by_difference = pairs.select("candidate", difference, "rows").groupBy(
        "candidate", "difference"
    )
    rank = row_number().over(
        Window.partitionBy("candidate").orderBy(
            size("difference"), F.hash("difference")
        )
    )
    ranked = by_difference.agg(F.max("rows").alias("rows")).withColumn("rank", rank)

    pairs_by_candidate = defaultdict(list)
    for pair in (
        ranked.filter(col("rank") <= REFUTATIONS_PER_SET)
        .drop("rank")
        .toArrow()
        .to_pylist()
    ):
        pairs_by_candidate[candidates_by_id[pair["candidate"]]].append(pair)
    violations = defaultdict(lambda: _KeyViolations(set(), []))
    for (source, mask), violating_pairs in pairs_by_candidate.items():
        violations[source].differences.update(
            sum(1 << i for i in pair["difference"]) for pair in violating_pairs
        )
        if len(violating_pairs) < REFUTATIONS_PER_SET and all(
            pair["rows"] == 2 for pair in violating_pairs
        ):
            violations[source].exhausted.append(mask)
    return violations


def _with_incomplete_row_counts(keys: DataFrame, numbered: DataFrame) -> DataFrame:
    blanks = expr(
        "array_compact(transform(cells, (cell, at) -> if(cell != '', NULL, at + 1))) AS blanks"
    )
    patterns = (
        numbered.groupBy("source", blanks).count().join(broadcast(keys), "source")
    )
    return patterns.groupBy(keys.columns).agg(
        expr("sum(if(arrays_overlap(key, blanks), count, 0)) AS incomplete")
    )
