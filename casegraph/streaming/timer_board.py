"""Keyed state for the status timers: the states of a small group of assignments and their buffered status reports."""

from collections.abc import Iterable, Iterator, Mapping
from typing import NamedTuple

import pandas as pd
from pyspark.sql.streaming.state import GroupState

from casegraph.plans.dispatch.timers import LOST, MOVED_ON, OVERDUE

STATE_SCHEMA = """
    reports array<struct<moment: long, assignment: long, version: long, status: string, `call`: string>>,
    watches array<struct<assignment: long, `call`: string, status: string, since: long,
                         version: long, heard: long, is_overdue: boolean>>"""
EVENT_SCHEMA = "assignment long, `call` string, status string, since long, event string, moment long"

_REPORT_COLUMNS = ("moment", "assignment", "version", "status", "call")
_EVENT_COLUMNS = ("assignment", "call", "status", "since", "event", "moment")


class AssignmentState(NamedTuple):
    """An assignment's current status and when it began, its latest version, and its last-seen time (``heard``)."""

    assignment: int
    call: str
    status: str
    since: int
    version: int
    heard: int
    is_overdue: bool = False

    def event(self, name: str, event_time: int) -> tuple:
        return self.assignment, self.call, self.status, self.since, name, event_time


class TimerStateMachine:
    """Buffers reports until no earlier one can arrive, then processes reports and timers in event-time order."""

    def __init__(
        self,
        limits: Mapping[str, int],
        idle_timeout: int,
        reports: Iterable = (),
        states: Iterable = (),
    ):
        self._limits, self._silence = limits, idle_timeout
        self._watches = {
            state.assignment: state for state in map(AssignmentState._make, states)
        }
        self._held: dict[tuple[int, int], list] = {}
        self.hold(reports)

    def hold(self, reports: Iterable[tuple]) -> None:
        """Buffer the latest version per event time and assignment, so that duplicates do not grow the state."""
        for event_time, assignment, *payload in reports:
            self._held[event_time, assignment] = max(
                payload, self._held.get((event_time, assignment), payload)
            )

    def play(self, until: int) -> Iterator[tuple]:
        """Advance to ``until`` (inclusive) and yield the events. All reports up to that time must have arrived."""
        for event_time, assignment in sorted(
            key for key in self._held if key[0] <= until
        ):
            yield from self._run_timers(assignment, event_time - 1)
            yield from self._report(
                event_time, assignment, *self._held.pop((event_time, assignment))
            )
        for assignment in list(self._watches):
            yield from self._run_timers(assignment, until)

    def next_moment(self) -> int | None:
        """Return the time of the next buffered report, status deadline or idle expiry, or None if no state remains."""
        states = self._watches.values()
        deadlines = [
            deadline for deadline in map(self._due, states) if deadline is not None
        ]
        expiry_times = [state.heard + self._silence for state in states]
        return min(
            [*(event_time for event_time, _ in self._held), *deadlines, *expiry_times],
            default=None,
        )

    def saved(self) -> tuple[list, list]:
        """Serialize the state as a tuple matching ``STATE_SCHEMA``."""
        return [(*key, *payload) for key, payload in self._held.items()], list(
            map(tuple, self._watches.values())
        )

    def _due(self, state: AssignmentState) -> int | None:
        has_deadline = state.status in self._limits and not state.is_overdue
        return state.since + self._limits[state.status] if has_deadline else None

    def _run_timers(self, assignment: int, until: int) -> Iterator[tuple]:
        if not (state := self._watches.get(assignment)):
            return
        if (deadline := self._due(state)) is not None and deadline <= until:
            self._watches[assignment] = state = state._replace(is_overdue=True)
            yield state.event(OVERDUE, deadline)
        if (expiry_time := state.heard + self._silence) <= until:
            del self._watches[assignment]
            if state.is_overdue:
                yield state.event(LOST, expiry_time)

    def _report(
        self, event_time: int, assignment: int, version: int, status: str, call: str
    ) -> Iterator[tuple]:
        state = self._watches.get(assignment)
        if state and (version <= state.version or status == state.status):
            self._watches[assignment] = state._replace(
                version=max(version, state.version), heard=event_time
            )
            return
        self._watches[assignment] = AssignmentState(
            assignment, call, status, event_time, version, event_time
        )
        if state and state.is_overdue:
            yield state.event(MOVED_ON, event_time)


def update_timer_state(
    limits: Mapping[str, int],
    idle_timeout: int,
    batches: Iterable[pd.DataFrame],
    state: GroupState,
) -> Iterator[pd.DataFrame]:
    """Buffer a key's new rows and emit its events up to the watermark.

    The key's state is saved with its next timeout, or removed if nothing is pending.
    """
    state_machine = TimerStateMachine(
        limits, idle_timeout, *(state.get if state.exists else ())
    )
    for batch in batches:
        state_machine.hold(zip(*(batch[name].tolist() for name in _REPORT_COLUMNS)))
    events = list(state_machine.play(state.getCurrentWatermarkMs() * 1000))
    if (next_event_time := state_machine.next_moment()) is None:
        state.remove()
    else:
        state.update(state_machine.saved())
        # A timeout fires only once the watermark exceeds it, so set it to the millisecond before the next event time.
        state.setTimeoutTimestamp(max(1, (next_event_time - 1) // 1000))
    if events:
        yield pd.DataFrame(events, columns=_EVENT_COLUMNS)
