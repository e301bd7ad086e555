"""Weighted finite-state transducers that rewrite one symbol at a time.

Weights are multiplied along a path and summed across paths. Each final state lists the *cues* matched on its paths.
"""

from collections import defaultdict
from collections.abc import Callable, Hashable, Iterable, Sequence
from typing import NamedTuple

Arc = tuple[str, float, Hashable]  # (output symbol, weight, next state)
Readings = Sequence[tuple[str, float]]  # Candidate (symbol, weight) pairs for one word
Cues = tuple[str, ...]


class Transducer(NamedTuple):
    """A transducer with numbered states and start state 0. ``arcs[state][symbol]`` lists the arcs for an input."""

    arcs: list[dict[str, list[Arc]]]
    finals: dict[int, Cues]

    @classmethod
    def from_rule(
        cls,
        alphabet: Iterable[str],
        start: Hashable,
        get_arcs: Callable[[Hashable, str], Iterable[Arc]],
        get_final_cues: Callable[[Hashable], Cues | None],
    ) -> "Transducer":
        """Build a transducer by evaluating ``get_arcs(state, symbol)`` for every state reachable from ``start``.

        A state is final if ``get_final_cues(state)`` is not None.
        """
        state_ids, states, arcs = {start: 0}, [start], []
        for state in states:
            arcs.append({symbol: [] for symbol in alphabet})
            for symbol, symbol_arcs in arcs[-1].items():
                for output, weight, next_state in get_arcs(state, symbol):
                    if next_state not in state_ids:
                        state_ids[next_state] = len(states)
                        states.append(next_state)
                    symbol_arcs.append((output, weight, state_ids[next_state]))
        return cls(
            arcs,
            {
                state_id: cues
                for state, state_id in state_ids.items()
                if (cues := get_final_cues(state)) is not None
            },
        )

    def compose(self, other: "Transducer") -> "Transducer":
        """Return the composition that feeds this transducer's output into ``other``."""

        def get_arcs(state_pair: tuple[int, int], symbol: str) -> Iterable[Arc]:
            for intermediate, first_weight, first_state in self.arcs[state_pair[0]][
                symbol
            ]:
                for output, second_weight, second_state in other.arcs[state_pair[1]][
                    intermediate
                ]:
                    yield output, first_weight * second_weight, (
                        first_state,
                        second_state,
                    )

        def get_final_cues(state_pair: tuple[int, int]) -> Cues | None:
            first_cues = self.finals.get(state_pair[0])
            second_cues = other.finals.get(state_pair[1])
            return (
                None
                if first_cues is None or second_cues is None
                else first_cues + second_cues
            )

        return self.from_rule(self.arcs[0], (0, 0), get_arcs, get_final_cues)

    def weights_by_cues(self, words: Iterable[Readings]) -> dict[Cues, float]:
        """Sum the weights of accepting paths over all readings of ``words``, grouped by the final state's cues."""
        state_weights = {0: 1.0}
        totals = defaultdict(float)
        for readings in words:
            prev_weights = state_weights
            state_weights = defaultdict(float)
            for state, path_weight in prev_weights.items():
                for symbol, reading_weight in readings:
                    for _, arc_weight, next_state in self.arcs[state][symbol]:
                        state_weights[next_state] += (
                            path_weight * reading_weight * arc_weight
                        )
        for state, weight in state_weights.items():
            if state in self.finals:
                totals[self.finals[state]] += weight
        return dict(totals)
