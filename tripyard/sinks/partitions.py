"""Partition specs and transforms for catalog tables."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from tripyard.functions.times import (
    Moment,
    day_of,
    month_of,
    timestamp_literal,
    year_of,
)


@dataclass(frozen=True)
class Partition:
    """A partition column `name` whose value is derived from the data column `source`."""

    name: str
    source: str
    derive: Callable[[Column], Column]

    def value(self) -> Column:
        """Return the expression that computes a row's partition value."""
        return self.derive(F.col(self.source))

    def covers(self, start: Moment, end: Moment) -> Column:
        """Return a partition filter for timestamps from `start` to `end`, inclusive."""
        bounds = (
            self.derive(timestamp_literal(timestamp)) for timestamp in (start, end)
        )
        return F.col(self.name).between(*bounds)


def by_column(name: str) -> Partition:
    """Partition by the value of a date or integer column."""
    return Partition(name, name, lambda col: col)


def by_day(source: str, name: str) -> Partition:
    """Partition by the calendar day of a timestamp column."""
    return Partition(name, source, day_of)


def by_month(source: str, name: str) -> Partition:
    """Partition by the month of a timestamp or date column."""
    return Partition(name, source, month_of)


def by_year(source: str, name: str) -> Partition:
    """Partition by the year of a timestamp or date column."""
    return Partition(name, source, year_of)


def by_text(source: str, name: str) -> Partition:
    """Partition by a string column. The suffix keeps empty strings out of the null partition."""
    return Partition(
        name, source, lambda col: F.concat(F.url_encode(col), F.lit("_rows"))
    )
