"""Date and time functions for timezone-naive timestamps.

Several Spark built-ins (`date_trunc`, `date_format`, `unix_timestamp`) convert through the session
time zone, which shifts naive timestamps around DST transitions. These helpers avoid that.
"""

from datetime import UTC, date, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

from tripyard.schemas import DATE, INTEGER, TEXT, TIME

type Moment = date | datetime | str

EPOCH = "1970-01-01"
TIMESTAMP_PATTERN = r"(?!0000)\d{4}-\d\d-\d\d \d\d:\d\d:\d\d"

# Inclusive bounds of the years 1 to 9999, in epoch milliseconds.
EPOCH_MILLIS_RANGE = (-62_135_596_800_000, 253_402_300_799_999)


def utc_now() -> datetime:
    """Return the current UTC time as a naive datetime."""
    return datetime.now(UTC).replace(tzinfo=None)


def timestamp_literal(value: Moment) -> Column:
    """Create a naive timestamp literal. A date is interpreted as midnight."""
    return F.lit(str(value)).cast(TIME)


def parse_time(text: Column) -> Column:
    """Read exactly `yyyy-MM-dd HH:mm:ss`. Other layouts and impossible times give null."""
    return F.when(text.rlike(rf"\A{TIMESTAMP_PATTERN}\z"), text.try_cast(TIME))


def time_text(time: Column) -> Column:
    """Write a time as `yyyy-MM-dd HH:mm:ss`, cutting off any fraction."""
    return F.substring_index(time.cast(TEXT), ".", 1)


def from_epoch_millis(millis: Column) -> Column:
    """Convert epoch milliseconds to a naive UTC timestamp, or null outside the years 1 to 9999."""
    valid_millis = F.when(millis.between(*EPOCH_MILLIS_RANGE), millis)
    return F.timestamp_add("MILLISECOND", valid_millis, timestamp_literal(EPOCH))


def day_of(time: Column) -> Column:
    """Return the date part of a timestamp."""
    return time.cast(DATE)


def month_of(time: Column) -> Column:
    """Truncate a timestamp to the first day of its month."""
    return F.trunc(day_of(time), "month")


def year_of(time: Column) -> Column:
    """Truncate a timestamp to the first day of its year."""
    return F.trunc(day_of(time), "year")


def _epoch_minutes(time: Column) -> Column:
    return (
        F.unix_date(day_of(time)).cast(INTEGER) * 24 + F.hour(time)
    ) * 60 + F.minute(time)


def epoch_seconds(time: Column) -> Column:
    """Return whole seconds since 1970-01-01, without time zone conversion."""
    return _epoch_minutes(time) * 60 + F.second(time)


def minutes_between(start: Column, end: Column) -> Column:
    """Count minute boundaries crossed from `start` to `end`; 09:30:59 to 09:31:00 counts as one."""
    return _epoch_minutes(end) - _epoch_minutes(start)


def seconds_between(start: Column, end: Column) -> Column:
    """Return the seconds from `start` to `end`, after truncating both to whole seconds."""
    return epoch_seconds(end) - epoch_seconds(start)


def hours_between(start: Column, end: Column) -> Column:
    """Return the fractional hours from `start` to `end`."""
    return (end - start).cast("decimal(18,6)").cast("double") / 3600


def in_interval(time: Column, start: Moment, end: Moment) -> Column:
    """Check `start <= time < end`, in a form that supports predicate pushdown."""
    return (time >= timestamp_literal(start)) & (time < timestamp_literal(end))


def next_day(day: date) -> date:
    """Return the day after `day`."""
    return date.fromordinal(day.toordinal() + 1)


def next_month(day: date) -> date:
    """Return the first day of the month following `day`."""
    return date(day.year + day.month // 12, day.month % 12 + 1, 1)


def on_days(time: Column, start_date: date, end_date: date) -> Column:
    """Check whether a timestamp's date is between `start_date` and `end_date`, inclusive."""
    return in_interval(time, start_date, next_day(end_date))


def in_closed_interval(time: Column, start: Moment, end: Moment) -> Column:
    """Check `start <= time <= end`. A date passed as `end` means the start of that day."""
    return time.between(timestamp_literal(start), timestamp_literal(end))
