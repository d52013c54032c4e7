"""The date range covered by a build or report."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date, datetime, timedelta

from pyspark.sql import Column

from fareweather.functions.values import ColumnOrName, as_column

_EPOCH = date(1970, 1, 1)
_SATURDAY = 5


def midnight_key(day: date) -> int:
    """Return the hour key for the first hour of ``day``."""
    return (day - _EPOCH).days * 24


@dataclass(frozen=True)
class Period:
    """A date range from ``start`` (inclusive) to ``end`` (exclusive)."""

    start: date
    end: date

    def __post_init__(self) -> None:
        if self.end <= self.start:
            raise ValueError(
                f"a period must end after it starts: {self.start} to {self.end}"
            )

    @classmethod
    def month(cls, year: int, month: int) -> Period:
        """Return the period covering one calendar month."""
        start = date(year, month, 1)
        return cls(start, (start + timedelta(days=31)).replace(day=1))

    @classmethod
    def parse(cls, text: str) -> Period:
        """A month such as ``2018-07``, or a range of months such as ``2018-06:2018-08``."""
        start_text, _, end_text = text.partition(":")
        start_month = datetime.strptime(start_text, "%Y-%m")
        end_month = datetime.strptime(end_text or start_text, "%Y-%m")
        return cls(start_month.date(), cls.month(end_month.year, end_month.month).end)

    @property
    def days(self) -> int:
        return (self.end - self.start).days

    @property
    def weekend_days(self) -> int:
        dates = (self.start + timedelta(days=offset) for offset in range(self.days))
        return sum(day.weekday() >= _SATURDAY for day in dates)

    @property
    def hours(self) -> int:
        return self.days * 24

    @property
    def first_hour(self) -> int:
        return midnight_key(self.start)

    @property
    def last_hour(self) -> int:
        return midnight_key(self.end) - 1

    @property
    def within_one_month(self) -> bool:
        return self.end <= Period.month(self.start.year, self.start.month).end

    def holds(self, hour_key: ColumnOrName) -> Column:
        """Return whether ``hour_key`` falls within the period, or null for a null key."""
        return as_column(hour_key).between(self.first_hour, self.last_hour)


# Default period for jobs.
STUDY_MONTH = Period.month(2018, 7)
