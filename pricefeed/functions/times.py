"""Column expressions for local wall-clock timestamps.

The feed has no time zone, so all timestamps are TIMESTAMP_NTZ. These expressions avoid built-ins
that convert through the session time zone, which would shift values around daylight-saving transitions.
"""

from collections.abc import Iterable
from datetime import date, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

EPOCH = datetime(1970, 1, 1)

# A date, "T" or one space, a time and up to six fractional digits. Spark's cast alone is far more lenient.
TIME_FORMAT = r"\A(?!0000)\d\d\d\d-\d\d-\d\d[T ]\d\d:\d\d:\d\d(?:\.\d{1,6})?\z"


def parse_time(text: Column) -> Column:
    """Parse `text` as TIMESTAMP_NTZ, or return null if it has another format, a time zone or an invalid date."""
    return F.when(text.rlike(TIME_FORMAT), text.try_cast("timestamp_ntz"))


def timestamp_ntz_literal(timestamp: datetime) -> Column:
    """Return a TIMESTAMP_NTZ literal that preserves the wall-clock time of `timestamp`."""
    return F.lit(timestamp.isoformat()).cast("timestamp_ntz")


def interval_literal(duration: timedelta) -> Column:
    return F.expr(f"INTERVAL {duration // timedelta(microseconds=1)} MICROSECONDS")


def microseconds_between(start: Column, end: Column) -> Column:
    return F.call_function(
        "div", end - start, interval_literal(timedelta(microseconds=1))
    )


def get_time_bucket(timestamp: Column, duration: timedelta) -> Column:
    """Return the fixed-width bucket index of `timestamp`. Buckets align to midnight if `duration` divides a day."""
    return F.call_function(
        "div",
        timestamp - timestamp_ntz_literal(datetime.min),
        interval_literal(duration),
    )


def truncate_to_second(ts: Column) -> Column:
    return F.make_timestamp_ntz(
        F.year(ts),
        F.month(ts),
        F.dayofmonth(ts),
        F.hour(ts),
        F.minute(ts),
        F.second(ts),
    )


def truncate_to_month(ts: Column) -> Column:
    """Return the first day of the month."""
    return F.trunc(ts.cast("date"), "month")


def truncate_to_week(ts: Column) -> Column:
    """Return the Monday of the week."""
    return F.trunc(ts.cast("date"), "week")


def date_sequence(start: Column, end: Column) -> Column:
    """Return the dates from `start` to `end` inclusive, or null if `end` is before `start`."""
    epoch_days = F.sequence(F.unix_date(start), F.unix_date(end))
    return F.when(
        start <= end,
        F.transform(epoch_days, lambda epoch_day: F.date_from_unix_date(epoch_day)),
    )


def is_in_dates(date_col: Column, dates: Iterable[date]) -> Column:
    """Check whether `date_col` is in `dates`, allowing predicate pushdown. Strings avoid time zone conversion."""
    return date_col.isin([str(day) for day in dates])
