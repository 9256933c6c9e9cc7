"""UTC time ranges for jobs to process, and validation of date and hour arguments."""

from __future__ import annotations

import re
from collections.abc import Callable
from dataclasses import dataclass
from datetime import UTC, date, datetime, time, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit

# Maximum difference between ingest time and event time, in either direction, that the regular jobs accept.
DEFAULT_LATENESS = timedelta(hours=3)


def parse_date(value: date | str) -> date:
    """Parse a date from a ``date`` object or a ``YYYY-MM-DD`` string."""
    if not re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", str(value)):
        raise ValueError(f"a date must be written YYYY-MM-DD, not {value!r}")
    return date.fromisoformat(str(value))


def parse_hour(value: int | str) -> int:
    """Parse an hour of the day (0-23); ``9``, ``"9"`` and ``"09"`` are equivalent."""
    if not re.fullmatch(r"[01]?[0-9]|2[0-3]", str(value)):
        raise ValueError(f"an hour must be a whole number from 0 to 23, not {value!r}")
    return int(value)


def start_of_day(day: date | str) -> datetime:
    """Return midnight UTC at the start of the given date."""
    return datetime.combine(parse_date(day), time(), UTC)


@dataclass(frozen=True)
class Period:
    """A half-open time interval from ``start`` (inclusive) to ``end`` (exclusive)."""

    start: datetime
    end: datetime

    def __post_init__(self) -> None:
        if self.start.tzinfo is None or self.end.tzinfo is None:
            raise ValueError("the bounds of a period need a time zone")
        if self.start >= self.end:
            raise ValueError(
                f"a period must end after it starts, not run from {self.start} to {self.end}"
            )

    @classmethod
    def hour(cls, day: date | str, hour: int | str) -> Period:
        """Return the one-hour period starting at the given UTC date and hour."""
        start = start_of_day(day) + timedelta(hours=parse_hour(hour))
        return cls(start, start + timedelta(hours=1))

    @classmethod
    def days(cls, start_date: date | str, end_date: date | str | None = None) -> Period:
        """Return the period from ``start_date`` through ``end_date`` inclusive, defaulting to a single day."""
        return cls(
            start_of_day(start_date),
            start_of_day(start_date if end_date is None else end_date)
            + timedelta(days=1),
        )

    @classmethod
    def since(cls, start: datetime) -> Period:
        """Return the period starting at ``start``, with no upper bound."""
        return cls(start, datetime.max.replace(tzinfo=UTC))

    @classmethod
    def before(cls, end: datetime) -> Period:
        """Return the period before ``end``, with no lower bound."""
        return cls(datetime.min.replace(tzinfo=UTC), end)

    @property
    def first(self) -> datetime:
        """The earliest timestamp in the period, in UTC."""
        return self.start.astimezone(UTC)

    @property
    def last(self) -> datetime:
        """The latest timestamp in the period, in UTC."""
        return self.end.astimezone(UTC) - timedelta(microseconds=1)

    def widened(self, margin: timedelta) -> Period:
        """Return the period extended by ``margin`` at both ends."""
        if margin < timedelta(0):
            raise ValueError(f"a margin cannot be negative: {margin}")
        return Period(self.start - margin, self.end + margin)

    def whole_days(self) -> Period:
        """Return the period expanded to UTC day boundaries."""
        return Period.days(self.first.date(), self.last.date())

    def touches(self, day: str) -> bool:
        """Return whether the period overlaps a UTC date, given as a ``YYYY-MM-DD`` partition value."""
        return str(self.first.date()) <= day <= str(self.last.date())

    def is_whole(self, unit: timedelta) -> bool:
        """Return whether both bounds are aligned to ``unit`` (a UTC hour or day)."""
        return not any(
            (bound - start_of_day(self.first.date())) % unit
            for bound in (self.start, self.end)
        )

    def contains(self, column: str) -> Column:
        """Return a predicate that checks whether a timestamp column falls within the period."""
        # Pass the bounds as strings: a datetime would go through Java's legacy calendar, shifting dates before 1582.
        start, end = (
            lit(bound.isoformat()).cast("timestamp") for bound in (self.start, self.end)
        )
        return (col(column) >= start) & (col(column) < end)


@dataclass(frozen=True)
class PartitionDates:
    """A set of UTC dates, stored as partition value strings.

    Unlike a `Period`, the dates can be non-contiguous or outside Python's date range (e.g. from a faulty clock).
    """

    names: frozenset[str]

    def whole_days(self) -> PartitionDates:
        """Return ``self``, since partition dates already cover whole days."""
        return self

    def touches(self, day: str) -> bool:
        """Return whether ``day`` is one of the partition dates."""
        return day in self.names


# The part of a table to read or overwrite; None means the entire table.
Scope = Period | PartitionDates | None

# Reads a job's input: at least all rows in the period, pruning others where possible. None reads all rows.
PeriodReader = Callable[[Period | None], DataFrame]
