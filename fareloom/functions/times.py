"""UTC date and time arithmetic, independent of the session time zone.

Spark's ``to_date``, ``hour`` and ``timestamp_diff`` all use the session time zone. These functions
use epoch microseconds instead, so jobs do not need to change the caller's session configuration.
"""

from datetime import UTC, date, datetime, time, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    add_months,
    call_function,
    date_from_unix_date,
    dayofmonth,
    expr,
    lit,
    month,
    pmod,
    timestamp_micros,
    trunc,
    unix_micros,
    year,
)

from fareloom.functions import ColumnOrName, as_column

# Durations in microseconds.
SECOND = 1_000_000
MINUTE = 60 * SECOND
HOUR = 60 * MINUTE
DAY = 24 * HOUR

EPOCH = datetime(1970, 1, 1, tzinfo=UTC)


def to_micros(duration: timedelta) -> int:
    """Convert a duration to microseconds."""
    return duration // timedelta(microseconds=1)


def as_utc(value: date | datetime) -> datetime:
    """Convert to a UTC datetime. Dates map to midnight, and naive datetimes are treated as UTC."""
    if not isinstance(value, datetime):
        return datetime.combine(value, time(), UTC)
    return value.astimezone(UTC) if value.tzinfo else value.replace(tzinfo=UTC)


def timestamp_literal(value: date | datetime) -> Column:
    """Return a timestamp literal, normalized with :func:`as_utc`."""
    return lit(as_utc(value))


def floor_div(value: ColumnOrName, divisor: int) -> Column:
    """Perform exact integer division, rounding toward negative infinity."""
    value, divisor = as_column(value), lit(divisor)
    return call_function("div", value - pmod(value, divisor), divisor)


def period_number(timestamp: ColumnOrName, period_micros: int) -> Column:
    """Return the number of whole periods of ``period_micros`` from the epoch to the timestamp."""
    return floor_div(unix_micros(timestamp), period_micros)


def utc_date(timestamp: ColumnOrName) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(period_number(timestamp, DAY).cast("int"))


def utc_month(timestamp: ColumnOrName) -> Column:
    """Return the first day of a timestamp's UTC month."""
    return trunc(utc_date(timestamp), "month")


def utc_hour(timestamp: ColumnOrName) -> Column:
    """Return the UTC hour of the day, from 0 to 23."""
    return pmod(period_number(timestamp, HOUR), lit(24)).cast("int")


def month_number(date_col: ColumnOrName) -> Column:
    """Return a date's month index (calendar months since January 1970) for month arithmetic."""
    return (year(date_col) - 1970) * 12 + month(date_col) - 1


def month_start(month_index: ColumnOrName) -> Column:
    """Return the first day of the month for a :func:`month_number` index."""
    return add_months(lit(EPOCH.date()), as_column(month_index))


def date_key(date_col: ColumnOrName) -> Column:
    """Convert a date to an integer key in YYYYMMDD format."""
    return (
        year(date_col).cast("bigint") * 10_000
        + month(date_col) * 100
        + dayofmonth(date_col)
    )


def micros_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the microseconds from ``start`` to ``end``; negative if ``end`` is earlier."""
    return unix_micros(end) - unix_micros(start)


def add_micros(timestamp: ColumnOrName, micros: int) -> Column:
    """Add ``micros`` microseconds to a timestamp."""
    return timestamp_micros(unix_micros(timestamp) + micros)


def elapsed_sql(start: str, end: str, unit: int) -> str:
    """Return SQL for whole units elapsed; null if either timestamp is null or ``end < start``."""
    return f"if({start} <= {end}, (unix_micros({end}) - unix_micros({start})) DIV {unit}, NULL)"


def elapsed(start: str, end: str, unit: int) -> Column:
    """Return :func:`elapsed_sql` for two named columns as a Column."""
    return expr(elapsed_sql(start, end, unit))
