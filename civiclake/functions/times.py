"""Date and time arithmetic on ``timestamp_ntz`` values.

Several Spark functions (``date_trunc``, ``timestampdiff``, ``unix_micros``) first convert these
values to the session time zone, which shifts them around daylight-saving transitions. The helpers
here avoid that conversion, so results are independent of the session time zone.
"""

from __future__ import annotations

from datetime import date, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from civiclake.functions.columns import ColumnOrName, as_column

EPOCH = datetime(1970, 1, 1)


def timestamp_ntz_literal(value: date | datetime) -> Column:
    """Return a ``timestamp_ntz`` literal. A date is interpreted as midnight."""
    return F.lit(value.isoformat()).cast("timestamp_ntz")


def calendar_day(value: date) -> Column:
    """Return a date literal that is correct for all years from 1 to 9999."""
    return F.lit(value.isoformat()).cast("date")


def day_of(timestamp: ColumnOrName) -> Column:
    """Return the calendar date of a timestamp."""
    return as_column(timestamp).cast("date")


def month_of(timestamp: ColumnOrName) -> Column:
    """Return the first day of a timestamp's month."""
    return F.trunc(day_of(timestamp), "month")


def hours_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the wall-clock difference in fractional hours."""
    seconds = (as_column(end) - as_column(start)).cast("decimal(20,6)")
    return seconds.cast("double") / timedelta(hours=1).total_seconds()


def epoch_day(timestamp: ColumnOrName) -> Column:
    """Return the number of whole days since the Unix epoch, negative for earlier dates."""
    return F.unix_date(day_of(timestamp))
