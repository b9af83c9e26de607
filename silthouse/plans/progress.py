"""Progress tracking that lets downstream jobs process each load of a table as it completes."""

from collections.abc import Collection, Iterator
from datetime import datetime, timedelta
from threading import Condition
from typing import Self


class LoadProgress:
    """Tracks a table's last completed load in this run. Exiting the context marks it finished."""

    def __init__(self, table: str):
        self._table = table
        self._reached = datetime.min
        self._failure: BaseException | None = None
        self._changed = Condition()

    def __enter__(self) -> Self:
        return self

    def __exit__(self, kind, exc: BaseException | None, traceback) -> None:
        self._failure = exc
        self.reach(datetime.max)

    def reach(self, loaded_at: datetime) -> None:
        with self._changed:
            self._reached = loaded_at
            self._changed.notify_all()

    def wait_for(self, loaded_at: datetime) -> datetime:
        """Block until all loads up to ``loaded_at`` complete, and return the table's watermark."""
        with self._changed:
            self._changed.wait_for(lambda: self._reached >= loaded_at)
            if self._failure:
                raise RuntimeError(f"{self._table} failed to load") from self._failure
            return self._reached


def iter_low_watermarks(trackers: Collection[LoadProgress]) -> Iterator[datetime]:
    """Yield the low watermark across all tables each time it advances, until all have finished."""
    low_watermark = datetime.min
    while low_watermark < datetime.max:
        low_watermark = min(
            tracker.wait_for(low_watermark + timedelta.resolution)
            for tracker in trackers
        )
        yield low_watermark
