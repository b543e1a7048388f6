"""A journal that tracks which steps have been applied to a stored table."""

import json
from enum import Enum
from functools import cached_property
from typing import NamedTuple

from shelfledger.sinks.folders import Folder

# A step replayed after this many others is applied again. Streaming queries only replay their latest step.
MAX_RETAINED_STEPS = 1000

_STATE_FILES = ("even.json", "odd.json")


class Event(str, Enum):
    """An event in a table's write lifecycle."""

    REBUILDING = "rebuilding"
    STAGED = "staged"
    UPSERTING = "upserting"
    APPLIED = "applied"


class _State(NamedTuple):
    number: int
    event: str
    step: str
    applied: list[str]


class Journal:
    """A persistent record of the latest event and the applied steps.

    Writes alternate between two files, so an interrupted write can corrupt only the newer one.
    """

    def __init__(self, folder: Folder) -> None:
        self._folder = folder

    def record(self, event: Event, step: str) -> None:
        """Persist an event for ``step``."""
        applied_steps = {
            Event.REBUILDING: [],
            Event.APPLIED: [*self.applied(), step],
        }.get(event, self.applied())
        state = _State(
            self._state.number + 1,
            event.value,
            step,
            applied_steps[-MAX_RETAINED_STEPS:],
        )
        self._folder.write_text(
            _STATE_FILES[state.number % 2], json.dumps(state._asdict())
        )
        self._state = state

    def applied(self) -> list[str]:
        """Return the steps applied since the last rebuild began, oldest first."""
        return list(self._state.applied)

    def stopped_after(self, event: Event) -> str | None:
        """Return the latest event's step if that event matches ``event``, otherwise None."""
        return self._state.step if self._state.event == event else None

    @cached_property
    def _state(self) -> _State:
        """The latest fully written state. Safe to cache because there are no concurrent writers."""
        states = [_State(-1, Event.REBUILDING, "", [])]
        for name in filter(self._folder.has, _STATE_FILES):
            text = self._folder.read_text(name)
            if text.endswith("]}"):
                states.append(_State(**json.loads(text)))
        return max(states)
