"""Service clocks based on wall-clock time or the event time of replayed polls. All times are Unix seconds."""

import time
from collections.abc import Callable

from pyspark.sql import Column, Window
from pyspark.sql import functions as F

from yieldloom.functions.times import SECONDS_PER_HOUR
from yieldloom.sources.files import Location
from yieldloom.sources.warehouse import Warehouse
from yieldloom.streaming.timetable import Timetable


class LiveClock:
    """A wall clock that ticks on startup and then every ``interval`` seconds, using ``now`` as its time source."""

    def __init__(
        self,
        warehouse: Warehouse,
        interval: int = SECONDS_PER_HOUR,
        now: Callable[[], float] = time.time,
    ):
        self.warehouse = warehouse
        self._interval = interval
        self._now = now
        self._next_tick = self.now()

    def now(self) -> int:
        return int(self._now())

    def landing_time(self) -> Column:
        return F.lit(self.now())

    def due_ticks(self, last_run: int | None) -> range:
        """Return a single tick at the current time if one is due. Missed ticks are coalesced into it."""
        now = self.now()
        if now < self._next_tick or now == last_run:
            return range(0)
        self._next_tick += (
            (now - self._next_tick) // self._interval + 1
        ) * self._interval
        return range(now, now + 1, self._interval)


class ReplayedClock:
    """An event-time clock. A poll's arrival time is the running maximum of poll times in batch order.

    Ticks are ``interval`` seconds apart, starting at the first arrival time truncated to the hour. Each poll's
    arrival and completion times are stored, so ticks can be processed retroactively, many in a single pass.
    """

    def __init__(self, warehouse: Warehouse, interval: int = SECONDS_PER_HOUR):
        self.warehouse = warehouse
        self._interval = interval
        self._timetable = Timetable(warehouse)
        self._marks = Location(warehouse.spark, warehouse.path("replayed_clock"))

    def now(self) -> int | None:
        """Return the watermark set by ``move_to``, or None if unset. Polls can no longer complete before this time."""
        return max(map(int, self._marks.find("[-0-9]*")), default=None)

    def move_to(self, timestamp: int) -> None:
        """Advance the clock to ``timestamp`` without new data. Ticks before that time become due."""
        (self._marks / str(timestamp)).write_text("", replace=True)

    def landing_time(self) -> Column:
        """Return the arrival time expression for a micro-batch. Expects one row per poll with ``created_at``."""
        _, last_arrival = self._timetable.landing_span()
        return F.greatest(
            F.max(F.unix_seconds("created_at")).over(Window.orderBy("batch_id")),
            F.lit(last_arrival),
        )

    def due_ticks(self, last_run: int | None) -> range:
        """Return the ticks after ``last_run`` and strictly before the current time, at which polls may still arrive."""
        first_arrival, last_arrival = self._timetable.landing_span()
        if first_arrival is None:
            return range(0)
        start = (
            first_arrival // SECONDS_PER_HOUR * SECONDS_PER_HOUR
            if last_run is None
            else last_run + self._interval
        )
        return range(
            start, max(last_arrival, self.now() or last_arrival), self._interval
        )


Clock = LiveClock | ReplayedClock
