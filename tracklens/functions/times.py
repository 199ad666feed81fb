"""Time parsing and calendar arithmetic as JVM-side column expressions.

Tracker dumps carry local times with an offset (``2019-10-01T09:30:00.000+0200``)
and scrape times as ``YYYY-MM-DD HH:MM:SS`` in UTC.  Everything downstream works
on ``timestamp_ntz`` values holding UTC wall-clock time, so results never depend
on the session time zone of whoever runs the job.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

_EVENT_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSZ"
_ACCESS_FORMAT = "yyyy-MM-dd HH:mm:ssZ"
_EPOCH_NTZ = "1970-01-01 00:00:00"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def instant_to_utc(ts: Column) -> Column:
    """An instant (``timestamp``) as UTC wall-clock ``timestamp_ntz``, independent of the session zone."""
    return F.timestamp_add("MICROSECOND", F.unix_micros(ts), F.lit(_EPOCH_NTZ).cast("timestamp_ntz"))


def utc_time(c: str | Column) -> Column:
    """Parse an event time with offset and convert it to UTC; unparseable text gives null."""
    return instant_to_utc(F.try_to_timestamp(_col(c), F.lit(_EVENT_FORMAT)))


def local_clock(c: str | Column) -> Column:
    """The local clock reading of an event time, with its offset ignored."""
    text = F.concat(F.substring(_col(c), 1, 23), F.lit("+0000"))
    return instant_to_utc(F.try_to_timestamp(text, F.lit(_EVENT_FORMAT)))


def access_time(c: str | Column) -> Column:
    """Parse a scrape time ``YYYY-MM-DD HH:MM:SS`` given in UTC."""
    return instant_to_utc(F.try_to_timestamp(F.concat(_col(c), F.lit("+0000")), F.lit(_ACCESS_FORMAT)))


def plain_date(c: str | Column) -> Column:
    """Parse ``YYYY-MM-DD``; unparseable text gives null."""
    return F.try_to_date(_col(c), "yyyy-MM-dd")


def ntz(value: dt.datetime | dt.date | str) -> Column:
    """A literal ``timestamp_ntz``."""
    if isinstance(value, dt.datetime):
        text = value.strftime("%Y-%m-%d %H:%M:%S.%f")
    elif isinstance(value, dt.date):
        text = value.strftime("%Y-%m-%d 00:00:00")
    else:
        text = value
    return F.lit(text).cast("timestamp_ntz")


def seconds_between(start: str | Column, end: str | Column) -> Column:
    """Whole seconds from ``start`` to ``end`` (both ``timestamp_ntz``)."""
    gap = _col(end) - _col(start)
    parts = {"DAY": 86400, "HOUR": 3600, "MINUTE": 60, "SECOND": 1}
    return sum((F.extract(F.lit(unit), gap).cast("long") * size for unit, size in parts.items()), F.lit(0).cast("long"))


def day_boundaries(start: str | Column, end: str | Column) -> Column:
    """Calendar date boundaries crossed from ``start`` to ``end``."""
    return F.datediff(F.to_date(_col(end)), F.to_date(_col(start)))


def hour_boundaries(start: str | Column, end: str | Column) -> Column:
    """Clock-hour boundaries crossed from ``start`` to ``end``."""
    return (day_boundaries(start, end) * 24 + F.hour(_col(end)) - F.hour(_col(start))).cast("long")


def report_week(c: str | Column) -> Column:
    """ISO week paired with the calendar year: December's week 1 becomes week 53."""
    c = _col(c)
    iso = F.weekofyear(c)
    return F.when((F.month(c) == 12) & (iso == 1), F.lit(53)).otherwise(iso)


@dataclass(frozen=True)
class Interval:
    """A half-open time interval ``[start, end)`` of UTC wall-clock times."""

    start: dt.datetime
    end: dt.datetime

    def __post_init__(self) -> None:
        if self.start > self.end:
            raise ValueError(f"interval start {self.start} is after its end {self.end}")

    @classmethod
    def of(cls, start: str | dt.date, end: str | dt.date) -> "Interval":
        return cls(_as_datetime(start), _as_datetime(end))

    @property
    def start_col(self) -> Column:
        return ntz(self.start)

    @property
    def end_col(self) -> Column:
        return ntz(self.end)

    def contains(self, c: str | Column) -> Column:
        c = _col(c)
        return (c >= self.start_col) & (c < self.end_col)

    @property
    def first_day(self) -> dt.date:
        return self.start.date()

    @property
    def last_day(self) -> dt.date:
        return self.end.date()


def _as_datetime(value: str | dt.date) -> dt.datetime:
    if isinstance(value, dt.datetime):
        return value
    if isinstance(value, dt.date):
        return dt.datetime(value.year, value.month, value.day)
    return dt.datetime.fromisoformat(value)


def quarters(year: int) -> list[Interval]:
    """The four calendar quarters of a year."""
    starts = [dt.datetime(year, m, 1) for m in (1, 4, 7, 10)] + [dt.datetime(year + 1, 1, 1)]
    return [Interval(a, b) for a, b in zip(starts, starts[1:])]
