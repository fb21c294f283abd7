"""Bounding boxes and time periods, with predicates for filtering events.

The predicates are simple comparisons with literals, so Spark pushes them down to Parquet scans.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from datetime import date, datetime, time, timedelta
from functools import reduce
from itertools import pairwise
from operator import or_

from pyspark.sql import Column
from pyspark.sql.functions import col, lit

from tremorlake.functions.time import time_literal


@dataclass(frozen=True)
class BoundingBox:
    """A latitude and longitude range with inclusive bounds."""

    min_lat: float
    max_lat: float
    min_lon: float
    max_lon: float

    def contains(self, lat: str = "lat", lon: str = "lon") -> Column:
        in_lat_range = col(lat).between(self.min_lat, self.max_lat)
        return in_lat_range & col(lon).between(self.min_lon, self.max_lon)


@dataclass(frozen=True, order=True)
class Period:
    """The half-open time interval ``[start, end)``."""

    start: datetime
    end: datetime

    def __post_init__(self) -> None:
        if self.end <= self.start:
            raise ValueError(
                f"a period must end after it starts: {self.start} to {self.end}"
            )

    @classmethod
    def year(cls, year: int) -> Period:
        return cls(datetime(year, 1, 1), datetime(year + 1, 1, 1))

    @classmethod
    def month(cls, year: int, month: int) -> Period:
        return cls(
            datetime(year, month, 1), datetime(year + month // 12, month % 12 + 1, 1)
        )

    def contains(self, column: str = "date_time") -> Column:
        timestamp = col(column)
        return (timestamp >= time_literal(self.start)) & (
            timestamp < time_literal(self.end)
        )


def periods_between(bounds: Sequence[datetime]) -> list[Period]:
    """Return the contiguous periods between consecutive bounds."""
    return [Period(start, end) for start, end in pairwise(bounds)]


def calendar_periods(
    years: Iterable[int], months: Iterable[tuple[int, int]]
) -> list[Period]:
    """Convert years and ``(year, month)`` pairs to distinct periods in chronological order."""
    return sorted(
        {*map(Period.year, years), *(Period.month(*month) for month in months)}
    )


def in_any_period(periods: Iterable[Period], column: str = "date_time") -> Column:
    """Check whether a timestamp is in any period, merging adjacent or overlapping ones first."""
    merged: list[Period] = []
    for period in sorted(periods):
        if merged and period.start <= merged[-1].end:
            merged[-1] = Period(merged[-1].start, max(merged[-1].end, period.end))
        else:
            merged.append(period)
    return reduce(or_, (period.contains(column) for period in merged), lit(False))


def midnight_after(day: date) -> datetime:
    """Return the start of the next day, which is the exclusive upper bound of ``day``."""
    return datetime.combine(day + timedelta(days=1), time.min)
