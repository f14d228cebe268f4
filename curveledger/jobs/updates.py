"""Log each update before it starts and when it succeeds or fails, so its state is never confused with another's."""

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import current_timestamp, lit

from curveledger.functions.events import FAILED, RUNNING, build_state_event
from curveledger.sources.event_log import log_events
from curveledger.sources.tables import BatchLog


@dataclass(frozen=True)
class UpdateLog:
    """A deployment's event log, with progress stored in batch metadata and carried forward to each new batch."""

    events: BatchLog
    after_logging: Callable[[], None]

    def progress(self, name: str, default=None):
        """Return the latest progress value recorded by ``log`` under ``name``, or ``default``."""
        return self.events.latest_note().get("progress", {}).get(name, default)

    def next_batch(self) -> int:
        """Return the next unused batch ID."""
        return max(self.events.batches(), default=-1) + 1

    def log(self, updates: DataFrame, events: Sequence[Column], **progress) -> None:
        """Append ``events`` for each ``curve_id`` and ``update_id``, and record ``progress`` in the same commit."""
        merged_progress = (
            self.events.latest_note().get("progress", {})
            | {"awaits_refresh": False}
            | progress
        )
        timestamped_updates = updates.withColumn("event_ts", current_timestamp())
        log_events(
            self.events,
            self.next_batch(),
            timestamped_updates,
            events,
            progress=merged_progress,
        )
        self.after_logging()

    def begin(self, curves: DataFrame, **progress) -> None:
        """Log a new deployment-wide update as running. It remains in that state if the process is killed."""
        number = self.progress("update", -1) + 1
        updates = (
            curves.select("curve_id")
            .distinct()
            .withColumn("update_id", lit(f"update-{number}"))
        )
        self.log(
            updates,
            [build_state_event(lit(RUNNING))],
            update=number,
            begun_in=self.next_batch(),
            **progress,
        )

    def current_id(self) -> str:
        """Return the ID of the most recently started update."""
        return f"update-{self.progress('update')}"

    def current(self) -> DataFrame:
        """Return the ``curve_id`` and ``update_id`` of each curve in the most recently started update."""
        return self.events.read([self.progress("begun_in")]).select(
            "curve_id", "origin.update_id"
        )

    def recent_events(self) -> DataFrame:
        """Return the events logged since the most recent update started, which include every curve's latest event."""
        return self.events.read(range(self.progress("begun_in", 0), self.next_batch()))

    @contextmanager
    def failing(self, updates: DataFrame, task: str) -> Iterator[None]:
        """If the block raises an exception, log ``updates`` as failed in ``task`` and re-raise it."""
        try:
            yield
        except Exception as error:
            self.log(updates, [build_state_event(lit(FAILED), lit(f"{task}: {error}"))])
            raise
