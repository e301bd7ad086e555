"""Blocking keys for matching rows across two tables by equality, edit distance or date proximity.

Each function guarantees that every matching pair shares a key. False positives are possible, so the caller must
verify the candidate pairs. Any number of blocking rules can run in a single join; see
``similarity.generate_candidate_pairs``.
"""

from collections.abc import Sequence
from itertools import product
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_contains,
    date_add,
    expr,
    floor,
    ifnull,
    unix_date,
    when,
    xxhash64,
)

from casegraph.functions.text import Cell, column, quoted


class Blocking(NamedTuple):
    """Index keys for a left row and probe keys for a right row, as arrays of hashes; null or empty if none."""

    left: Column
    right: Column


def block_on_equality(*cols: Cell) -> Blocking:
    """Build blocking keys for rows where all ``cols`` are non-null and equal."""
    keys = _keys_if_not_null(cols, array(xxhash64(*map(column, cols))))
    return Blocking(keys, keys)


def block_on_edit_distance(
    block_col: str, text_cols: Sequence[str], max_edits: int
) -> Blocking:
    """Build blocking keys for rows with equal ``block_col`` and at most ``max_edits`` edits across ``text_cols``.

    The left text is split into ``max_edits + 1`` segments, so at least one segment is unchanged. Moreover, some
    unchanged segment has no more edits than segments before it, and likewise after it. This limits it to a few
    possible positions in the right text (Li et al., "Pass-Join", 2011), and the right row probes each of them.
    """
    num_segments = max_edits + 1
    deltas = range(-max_edits, max_edits + 1)
    text_sql = f"concat_ws('|', {', '.join(map(quoted, text_cols))})"

    def build_keys(probes: list[tuple[int, int, int]]) -> Column:
        probes_sql = ", ".join(
            f"named_struct('segment', {segment}, 'longer', {length_diff}, 'shift', {shift})"
            for segment, length_diff, shift in probes
        )
        start, end = (
            f"int((own.size - it.longer) * (it.segment + {step}) DIV {num_segments})"
            for step in (0, 1)
        )
        segment_sql = f"substring(own.text, {start} + it.shift + 1, {end} - {start})"
        hashes_sql = f"transform(array({probes_sql}), it -> xxhash64(own.block, own.size - it.longer, it.segment, {segment_sql}))"
        # Pass the text as a lambda argument so it is concatenated once for all keys.
        struct_sql = f"struct({quoted(block_col)} AS block, {text_sql} AS text, length({text_sql}) AS size)"
        return _keys_if_not_null(
            [block_col, *text_cols],
            expr(f"transform(array({struct_sql}), own -> {hashes_sql})[0]"),
        )

    right_probes = [
        (segment, length_diff, shift)
        for segment, length_diff, shift in product(range(num_segments), deltas, deltas)
        if abs(shift) <= segment and abs(length_diff - shift) <= max_edits - segment
    ]
    return Blocking(
        build_keys([(segment, 0, 0) for segment in range(num_segments)]),
        build_keys(right_probes),
    )


def block_on_date_window(
    on: Sequence[Cell], date_col: Cell, max_days: int, or_on: Sequence[Column] = ()
) -> Blocking:
    """Build blocking keys for rows with equal ``on`` columns whose dates are at most ``max_days`` apart.

    The left date may instead equal any of the ``or_on`` dates, which are computed from the right row. Dates are
    grouped into buckets of ``max_days + 1`` days, so each row probes only three buckets for its key, plus one per
    ``or_on`` date.
    """

    def build_keys(*dates: Column) -> Column:
        buckets = (floor(unix_date(date) / (max_days + 1)) for date in dates)
        return _keys_if_not_null(
            [*on, date_col],
            array(*(xxhash64(*map(column, on), bucket) for bucket in buckets)),
        )

    probe_dates = (
        date_add(column(date_col), days) for days in (-max_days, 0, max_days)
    )
    return Blocking(
        build_keys(column(date_col)),
        build_keys(*probe_dates, *(ifnull(date, column(date_col)) for date in or_on)),
    )


def _keys_if_not_null(cols: Sequence[Cell], keys: Column) -> Column:
    return when(
        ~array_contains(array(*(column(col).isNull() for col in cols)), True), keys
    )
