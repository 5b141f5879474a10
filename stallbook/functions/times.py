"""Date and time arithmetic on timestamps without a time zone.

``date_trunc``, ``timestampdiff`` and ``lit(datetime)`` all convert through the session time zone, so their
results shift around daylight saving transitions. These expressions are independent of the time zone.
"""

from datetime import date, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

TIMESTAMP = "timestamp_ntz"


def timestamp_literal(value: datetime | date) -> Column:
    """Return a ``timestamp_ntz`` literal. A date is interpreted as the start of that day."""
    return F.lit(value.isoformat()).cast(TIMESTAMP)


def month_start(timestamp: Column | str) -> Column:
    """Return the first day of the timestamp's month."""
    return F.trunc(F.to_date(timestamp), "month")


def month_label(timestamp: Column | str) -> Column:
    """Format the timestamp as ``yyyy-MM``."""
    return F.date_format(F.to_date(timestamp), "yyyy-MM")


def floor_minutes(timestamp: Column | str, minutes: int) -> Column:
    """Round the timestamp down to a multiple of ``minutes`` since midnight."""
    minute_of_day = F.hour(timestamp) * 60 + F.minute(timestamp)
    return F.to_date(timestamp).cast(TIMESTAMP) + F.make_dt_interval(
        mins=minute_of_day - minute_of_day % minutes
    )


def seconds_between(start: str, end: str) -> Column:
    """Return the seconds between two timestamp columns, with microsecond precision."""
    return (F.col(end) - F.col(start)).cast("decimal(20,6)")


def hours_between(start: str, end: str) -> Column:
    """Return the fractional hours between two timestamp columns."""
    return seconds_between(start, end).cast("double") / 3600
