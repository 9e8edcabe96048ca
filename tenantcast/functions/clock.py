"""One run instant and the calendar values derived from it.

A run reads the clock once: ``as_of`` is the UTC wall-clock instant of the
run, and today, the current month and its last day all derive from it, so
a run that straddles midnight still reports one consistent day. The values
are Python constants that Catalyst folds into literals; predicates compare
bare columns against them so that they reach the Parquet scan.
"""

from __future__ import annotations

import calendar
import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column, functions as F


def parse_as_of(value) -> dt.datetime:
    """Accept a datetime, a date or ISO text; return a naive UTC datetime."""
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value
    if isinstance(value, dt.date):
        return dt.datetime(value.year, value.month, value.day)
    return dt.datetime.fromisoformat(str(value).replace("T", " ").rstrip("Z"))


def _add_months(day: dt.date, months: int) -> dt.date:
    index = day.year * 12 + day.month - 1 + months
    year, month = divmod(index, 12)
    return dt.date(year, month + 1, 1)


@dataclass(frozen=True)
class RunClock:
    as_of: dt.datetime

    @classmethod
    def of(cls, as_of) -> "RunClock":
        return cls(parse_as_of(as_of))

    @property
    def today(self) -> dt.date:
        return self.as_of.date()

    @property
    def day_start(self) -> dt.datetime:
        return dt.datetime.combine(self.today, dt.time())

    @property
    def next_day_start(self) -> dt.datetime:
        return self.day_start + dt.timedelta(days=1)

    @property
    def month_start(self) -> dt.date:
        return self.today.replace(day=1)

    @property
    def next_month_start(self) -> dt.date:
        return _add_months(self.month_start, 1)

    @property
    def month_end(self) -> dt.date:
        last = calendar.monthrange(self.today.year, self.today.month)[1]
        return self.today.replace(day=last)

    # Literal columns -------------------------------------------------
    def as_of_lit(self) -> Column:
        """The run instant as ``timestamp_ntz``."""
        return F.lit(self.as_of).cast("timestamp_ntz")

    def today_lit(self) -> Column:
        return F.lit(self.today)

    def stamp_text(self) -> Column:
        """The run instant as 'yyyy-MM-dd HH:mm:ss' text."""
        return F.lit(self.as_of.strftime("%Y-%m-%d %H:%M:%S"))

    def period_text(self) -> Column:
        """The current month's last day as 'yyyy-MM-dd' text."""
        return F.lit(self.month_end.isoformat())

    # Range predicates on bare columns (pushed to the scan) -----------
    def on_today(self, ts: Column) -> Column:
        """True when a timestamp falls on today's UTC date."""
        return (ts >= F.lit(self.day_start).cast("timestamp_ntz")) & (
            ts < F.lit(self.next_day_start).cast("timestamp_ntz"))

    def in_month(self, day: Column) -> Column:
        """True when a date falls in the current calendar month."""
        return (day >= F.lit(self.month_start)) & (day < F.lit(self.next_month_start))


def run_stamp(as_of) -> RunClock:
    """The run's clock, read once: instant, today, month bounds and month end."""
    return RunClock.of(as_of)
