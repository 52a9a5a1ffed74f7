"""Date and time helpers. Timestamps are timezone-naive, regardless of the session time zone."""

from datetime import date, datetime, time, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    concat,
    datediff,
    hour,
    lit,
    month,
    rpad,
    substring,
    timestamp_add,
    to_date,
    trunc,
    unix_micros,
    weekday,
    year,
)

# Timestamp resolution.
ONE_MICROSECOND = timedelta(microseconds=1)

SATURDAY = 5


def start_of_day(day: date) -> datetime:
    """Return midnight at the start of `day`."""
    return datetime.combine(day, time())


def timestamp_ntz_literal(value: date | datetime) -> Column:
    """Return a `timestamp_ntz` literal. Plain `lit` would apply the system time zone."""
    return lit(value.isoformat()).cast("timestamp_ntz")


def to_utc_ntz(timestamp: Column) -> Column:
    """Convert a timestamp to `timestamp_ntz` in UTC."""
    return timestamp_add(
        "MICROSECOND", unix_micros(timestamp), timestamp_ntz_literal(date(1970, 1, 1))
    )


def days_until(end_date: date, start: Column | str) -> Column:
    """Return the calendar days from `start` to `end_date`; negative if `start` is later."""
    return datediff(lit(end_date), to_date(start))


def months_apart(start: Column | str, end: Column | str) -> Column:
    """Return the difference in calendar months: 31 January to 1 February counts as one."""
    return (year(end) - year(start)) * 12 + month(end) - month(start)


def month_start(day: Column | str) -> Column:
    """Return the first day of the month."""
    return trunc(day, "month")


def format_month(day: Column | str) -> Column:
    """Format a date as `yyyy-MM`."""
    return substring(call_function("string", day), 1, 7)


def format_timestamp(at: Column | str) -> Column:
    """Format as `yyyy-MM-dd HH:mm:ss.SSSSSS`. `date_format` would apply the session time zone."""
    text = call_function("string", at)
    return concat(
        substring(text, 1, 19), lit("."), rpad(substring(text, 21, 6), 6, "0")
    )


def hour_start(at: Column | str) -> Column:
    """Truncate to the hour. `date_trunc` would shift timestamps that fall in a DST gap."""
    return timestamp_add("HOUR", hour(at), to_date(at).cast("timestamp_ntz"))


def is_weekend(day: Column | str) -> Column:
    """Return whether the date is a Saturday or Sunday."""
    return weekday(day) >= SATURDAY
