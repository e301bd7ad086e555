"""Bin packing on a length histogram: dominance reduction followed by best-fit decreasing.

The reduction is from Martello and Toth, "Lower bounds and reduction procedures for the bin packing problem"
(1990). Pieces of equal length are interchangeable, so each decision applies to a whole run of sequences at
once. The plan therefore has O(capacity * log capacity) placements, regardless of the number of pieces.
"""

from bisect import bisect_left, bisect_right, insort
from collections import Counter
from collections.abc import Iterable, Iterator, Mapping
from itertools import islice
from typing import NamedTuple


class Placement(NamedTuple):
    """Assignment of ``pieces`` equal-length pieces, starting at ``first_rank``, to consecutive sequences.

    Each sequence receives ``per_sequence`` contiguous pieces, starting at ``first_offset``.
    """

    length: int
    first_rank: int
    pieces: int
    first_sequence: int
    per_sequence: int
    first_offset: int


class RemainingLengths:
    """Multiset of the piece lengths that have not been placed yet."""

    def __init__(self, counts: Mapping[int, int]):
        self.counts = {length: count for length, count in counts.items() if count}
        self.lengths = sorted(self.counts)

    def take(self, length: int, num_pieces: int) -> None:
        self.counts[length] -= num_pieces
        if not self.counts[length]:
            del self.counts[length]
            self.lengths.remove(length)

    def shortest(
        self, limit: int, exclude: tuple[int, ...], longer_than: int = 0
    ) -> list[int]:
        """Return up to ``limit`` of the shortest piece lengths above ``longer_than``, skipping pieces in ``exclude``."""
        candidates = islice(self.lengths, bisect_right(self.lengths, longer_than), None)
        return list(islice(self._pieces(candidates, exclude), limit))

    def longest(self, max_length: int, exclude: tuple[int, ...]) -> int:
        """Return the longest piece length up to ``max_length``, skipping pieces in ``exclude``, or 0 if none fits."""
        candidates = (
            self.lengths[idx]
            for idx in reversed(range(bisect_right(self.lengths, max_length)))
        )
        return next(self._pieces(candidates, exclude), 0)

    def _pieces(
        self, lengths: Iterable[int], exclude: tuple[int, ...]
    ) -> Iterator[int]:
        return (
            length
            for length in lengths
            for _ in range(self.counts[length] - exclude.count(length))
        )


def find_dominant_set(
    remaining: RemainingLengths, length: int, capacity: int
) -> tuple[int, ...] | None:
    """Find up to three pieces, including one of ``length``, that dominate every other way to fill its sequence.

    Set A dominates set B if B's pieces can be grouped so that each group is no longer than a distinct piece of A.
    Swapping B for A never makes a packing worse, so some optimal packing contains the dominant set. Returns
    ``None`` if no such set is found.
    """
    free_space = capacity - length
    second = remaining.longest(free_space, (length,))
    if not second:
        return (length,)

    def can_fit(num_pieces: int, longer_than: int = 0) -> bool:
        pieces = remaining.shortest(num_pieces, (length,), longer_than)
        return len(pieces) == num_pieces and sum(pieces) <= free_space

    if second == free_space or not can_fit(2):
        return length, second
    if can_fit(3):
        return None
    if third := remaining.longest(free_space - second, (length, second)):
        return None if can_fit(2, longer_than=third) else (length, second, third)
    candidates = (
        size
        for size in remaining.lengths
        if 2 * size <= free_space and remaining.counts[size] > (size == length)
    )
    has_better_pair = any(
        size + remaining.longest(free_space - size, (length, size)) > second
        for size in candidates
    )
    return None if has_better_pair else (length, second)


class PackingPlan:
    """Assignment of pieces to sequences, computed from the number of pieces of each length.

    Of the total ``sequences``, the first ``fixed_sequences`` come from dominance reduction and the rest from
    best-fit decreasing.
    """

    def __init__(self, counts: Mapping[int, int], capacity: int):
        self.placements: list[Placement] = []
        self.sequences = 0
        self._capacity = capacity
        self._stock = RemainingLengths(counts)
        self._placed = Counter()
        while self._fix_dominant_sets():
            pass
        self.fixed_sequences = self.sequences
        self._fit_best()

    def _place(
        self,
        length: int,
        first_sequence: int,
        num_sequences: int,
        per_sequence: int,
        offset: int,
    ) -> None:
        num_pieces = num_sequences * per_sequence
        self.placements.append(
            Placement(
                length,
                self._placed[length],
                num_pieces,
                first_sequence,
                per_sequence,
                offset,
            )
        )
        self._placed[length] += num_pieces
        self._stock.take(length, num_pieces)

    def _fix_dominant_sets(self) -> bool:
        """Run one dominance reduction pass, longest piece first, and return whether it added any sequences.

        A set stays dominant as pieces are removed, so all copies of it are placed at once.
        """
        initial_sequences = self.sequences
        remaining = self._stock
        for length in remaining.lengths[::-1]:
            while length in remaining.counts and (
                members := find_dominant_set(remaining, length, self._capacity)
            ):
                num_copies = min(
                    remaining.counts[member] // members.count(member)
                    for member in members
                )
                for position, member in enumerate(members):
                    self._place(
                        member, self.sequences, num_copies, 1, sum(members[:position])
                    )
                self.sequences += num_copies
        return self.sequences > initial_sequences

    def _fit_best(self) -> None:
        """Apply best-fit decreasing: place each remaining piece, longest first, in the fullest sequence it fits."""
        open_runs: list[tuple[int, int, int]] = (
            []
        )  # Sorted (free space, first sequence, number of sequences)
        for length in self._stock.lengths[::-1]:
            while num_pending := self._stock.counts.get(length):
                if (best_fit_idx := bisect_left(open_runs, (length,))) < len(open_runs):
                    free_space, run_start, run_size = open_runs.pop(best_fit_idx)
                else:
                    free_space = self._capacity
                    run_start = self.sequences
                    run_size = -(-num_pending // (self._capacity // length))
                    self.sequences += run_size
                per_sequence = min(free_space // length, num_pending)
                num_filled = min(run_size, num_pending // per_sequence)
                self._place(
                    length,
                    run_start,
                    num_filled,
                    per_sequence,
                    self._capacity - free_space,
                )
                insort(
                    open_runs,
                    (free_space - per_sequence * length, run_start, num_filled),
                )
                if num_filled < run_size:
                    insort(
                        open_runs,
                        (free_space, run_start + num_filled, run_size - num_filled),
                    )
