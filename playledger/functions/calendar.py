"""UTC date and time helpers, based on epoch seconds to be independent of the session time zone."""

from __future__ import annotations

from calendar import monthrange
from collections.abc import Collection
from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_HOUR = 3600
SECONDS_PER_DAY = 86400
HOURS_PER_WEEK = 7 * 24
EPOCH = date(1970, 1, 1)


def epoch_day(instant: Column | str) -> Column:
    """Return the timestamp's UTC date as days since 1970-01-01."""
    return F.floor(F.unix_seconds(instant) / SECONDS_PER_DAY).cast("int")


def utc_date(instant: Column | str) -> Column:
    return F.date_from_unix_date(epoch_day(instant))


def utc_hour(instant: Column | str) -> Column:
    return F.floor(
        F.pmod(F.unix_seconds(instant), SECONDS_PER_DAY) / SECONDS_PER_HOUR
    ).cast("int")


def hour_of_week(instant: Column | str) -> Column:
    """Return the number of whole hours since the most recent Monday, 00:00 UTC."""
    epoch_hours = F.floor(F.unix_seconds(instant) / SECONDS_PER_HOUR)
    return F.pmod(epoch_hours + EPOCH.weekday() * 24, HOURS_PER_WEEK)


def utc_week(instant: Column | str) -> Column:
    """Return the Monday of the timestamp's UTC week."""
    return F.trunc(utc_date(instant), "week")


def utc_month(instant: Column | str) -> Column:
    """Return the first day of the timestamp's UTC month."""
    return F.trunc(utc_date(instant), "month")


def to_micros(duration: timedelta) -> int:
    return duration // timedelta(microseconds=1)


def utc_day_start(day: date) -> Column:
    """Return the timestamp for 00:00 UTC on ``day``."""
    return F.timestamp_micros(F.lit(to_micros(day - EPOCH)))


def is_on_days(instant: str, days: Collection[int]) -> Column:
    """Check if a timestamp falls on the given epoch days, with bounds for predicate pushdown."""
    if not days:
        return F.lit(False)
    start_day, end_day = min(days), max(days) + 1
    start, end = (
        F.timestamp_seconds(F.lit(day * SECONDS_PER_DAY))
        for day in (start_day, end_day)
    )
    in_range = (F.col(instant) >= start) & (F.col(instant) < end)
    if len(days) == end_day - start_day:
        return in_range
    days_sql = ", ".join(map(str, days))
    return in_range & F.expr(
        f"floor(unix_seconds(`{instant}`) / {SECONDS_PER_DAY}) IN ({days_sql})"
    )


@dataclass(frozen=True)
class DateRange:
    """An inclusive range of UTC dates from ``first`` to ``last``."""

    first: date
    last: date

    @classmethod
    def of_days(cls, days: int, last: date) -> DateRange:
        return cls(last - timedelta(days=days - 1), last)

    @classmethod
    def of_months(cls, months: int, last: date) -> DateRange:
        """Return the range from ``months`` calendar months before ``last`` (exclusive) to ``last``."""
        year, month = divmod(last.year * 12 + last.month - 1 - months, 12)
        day = min(last.day, monthrange(year, month + 1)[1])
        return cls(date(year, month + 1, day) + timedelta(days=1), last)

    def preceding(self, days: int) -> DateRange:
        return DateRange.of_days(days, self.first - timedelta(days=1))

    def following(self, days: int) -> DateRange:
        return DateRange.of_days(days, self.last + timedelta(days=days))

    @property
    def days(self) -> range:
        """The dates in this range as epoch days."""
        return range((self.first - EPOCH).days, (self.last - EPOCH).days + 1)

    @property
    def start(self) -> Column:
        return utc_day_start(self.first)

    def holds(self, instant: str) -> Column:
        """Build a range filter comparing the raw column to constants, for predicate pushdown."""
        end = utc_day_start(self.last + timedelta(days=1))
        return (F.col(instant) >= self.start) & (F.col(instant) < end)
