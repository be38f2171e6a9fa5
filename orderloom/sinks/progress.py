"""Durable step completion markers that let an interrupted job resume."""

from __future__ import annotations

from orderloom.sinks.catalog import Database


class Progress:
    """Tracks a run's attempts and completed steps as markers in the database's state folder.

    A step is marked complete after it publishes. A failure between the two reruns the step, so
    steps must be idempotent.
    """

    def __init__(self, database: Database, run_id: str):
        folder = database.state_folder / "progress" / run_id
        self._attempts = folder / "attempts"
        self._finished = folder / "finished"

    def begin_attempt(self) -> int:
        """Record a new attempt and return its 1-based number."""
        attempt = len(self._attempts.subfolders()) + 1
        (self._attempts / str(attempt)).create()
        return attempt

    def finish(self, step: str, attempt: int) -> None:
        (self._finished / f"{step}.{attempt}").create()

    def finished(self) -> dict[str, int]:
        """Return a mapping from each completed step to the attempt that completed it."""
        markers = (marker.rpartition(".") for marker in self._finished.subfolders())
        return {step: int(attempt) for step, _, attempt in markers}
