"""Event timestamp parsing and calendar arithmetic in UTC.

All calculations use microseconds since the Unix epoch, so results are independent of the session time zone.
"""

from datetime import UTC, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import TimestampType

from ticketloom.functions.columns import as_column, floor_div

SECOND = timedelta(seconds=1)
MINUTE = timedelta(minutes=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)
WEEK = timedelta(weeks=1)

_ISO_INSTANT_PATTERN = (
    r"\A\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(?:\.\d{1,6})?(?:Z|[+-]\d\d:\d\d)\z"
)
_MAX_UTC_OFFSET = 18 * HOUR


def micros(duration: timedelta) -> int:
    """Convert a duration to microseconds."""
    return duration // timedelta(microseconds=1)


def parse_instant(text: Column | str) -> Column:
    """Parse an ISO-8601 timestamp with seconds and a UTC offset, returning null for any other input.

    The regex validates the format, and the cast rejects invalid dates, times and offsets.
    """
    text = as_column(text)
    return F.when(text.rlike(_ISO_INSTANT_PATTERN), text.try_cast(TimestampType()))


def may_be_in_time_range(text: Column | str, start: datetime, end: datetime) -> Column:
    """Return false if an ISO-8601 string's date puts it before `start` or after `end` for every UTC offset.

    Comparing the raw string lets predicate pushdown skip Parquet row groups, leaving few rows to parse.
    """
    min_date = (start.astimezone(UTC) - _MAX_UTC_OFFSET).date()
    max_date = (end.astimezone(UTC) + _MAX_UTC_OFFSET).date()
    return (as_column(text) >= min_date.isoformat()) & (
        as_column(text) < (max_date + DAY).isoformat()
    )


def format_instant(time: Column | str) -> Column:
    """An instant as ISO-8601 text in UTC, such as 2026-03-02T09:15:04.123456+00:00."""
    utc_timestamp_ntz = F.timestamp_add(
        "MICROSECOND", F.unix_micros(time), F.expr("TIMESTAMP_NTZ '1970-01-01'")
    )
    return F.date_format(utc_timestamp_ntz, "yyyy-MM-dd'T'HH:mm:ss.SSSSSS'+00:00'")


def shift_timestamp(
    time: Column | str, step: timedelta, num_steps: Column | int = 1
) -> Column:
    """Shift `time` by `num_steps * step` of elapsed time."""
    return F.timestamp_micros(
        F.unix_micros(time) + F.lit(micros(step)).cast("bigint") * num_steps
    )


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Return the microseconds from `start` to `end`, negative if `end` is earlier."""
    return F.unix_micros(end) - F.unix_micros(start)


def period_number(time: Column | str, duration: timedelta) -> Column:
    """Return the index of the fixed-length period containing `time`, counted from the Unix epoch."""
    return floor_div(F.unix_micros(time), micros(duration))


def period_start(time: Column | str, duration: timedelta) -> Column:
    """Truncate `time` to the start of its fixed-length period, such as the UTC hour."""
    return F.timestamp_micros(period_number(time, duration) * micros(duration))


def utc_date(time: Column | str) -> Column:
    """Return the UTC date of `time`."""
    return F.date_from_unix_date(period_number(time, DAY).cast("int"))


def utc_week(time: Column | str) -> Column:
    """Return the Monday of the UTC week containing `time`."""
    return F.trunc(utc_date(time), "week")


def utc_month(time: Column | str) -> Column:
    """Return the first day of the UTC month containing `time`."""
    return F.trunc(utc_date(time), "month")
