"""Date and time expressions. All timestamps are timezone-naive, so the session time zone has no effect."""

from datetime import date, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

from almoner.model.tables import TIME

# Default reference time for reports, fixed so that reruns are reproducible.
DEFAULT_AS_OF = datetime(2025, 7, 1, 12)

SECONDS_PER_HOUR = 3600
SECONDS_PER_DAY = 24 * SECONDS_PER_HOUR


def timestamp_literal(value: date | datetime) -> Column:
    """Return a timezone-naive timestamp literal. A date is interpreted as midnight."""
    return F.lit(value.isoformat()).cast(TIME)


def day_of(timestamp_col: str) -> Column:
    return F.col(timestamp_col).cast("date")


def month_of(timestamp_col: str) -> Column:
    """Truncate a timestamp to the first day of its month."""
    return F.trunc(day_of(timestamp_col), "month")


def month_number(date_col: Column | str) -> Column:
    """Return a month index that increases by one for each calendar month."""
    return F.year(date_col) * 12 + F.month(date_col)


def elapsed(start: Column, end: Column, unit_seconds: int = 1) -> Column:
    """Return the time from ``start`` to ``end`` in units of ``unit_seconds``, truncated toward zero."""
    return F.call_function("div", (end - start).cast("long"), F.lit(unit_seconds))


def hours_interval(hours: int) -> Column:
    return F.make_dt_interval(hours=F.lit(hours))
