"""Date and time expressions. Timestamps are interpreted in UTC regardless of the session time zone."""

from collections.abc import Collection
from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    add_months,
    date_from_unix_date,
    expr,
    floor,
    lit,
    pmod,
    timestamp_micros,
    trunc,
    unix_date,
    unix_micros,
    unix_seconds,
)

MICROSECOND = timedelta(microseconds=1)
DAY = timedelta(days=1)


def is_on(date_col: str, days: Collection[date]) -> Column:
    """Check whether a date is in ``days``. Built as SQL so a long list needs only one JVM call."""
    date_literals = ", ".join(f"DATE '{day.isoformat()}'" for day in sorted(days))
    return expr(f"{date_col} IN ({date_literals})") if days else lit(False)


def month_start(day: Column | str) -> Column:
    return trunc(day, "month")


def week_start(day: Column | str) -> Column:
    return trunc(day, "week")


def subtract_years(day: Column, years: int) -> Column:
    """Subtract ``years`` from a date. 29 February becomes 28 February in non-leap years."""
    return add_months(day, -12 * years)


def time_bucket_start(instant: Column | str, interval: timedelta) -> Column:
    """Floor a timestamp to the start of its fixed-width UTC time bucket."""
    micros = unix_micros(instant)
    return timestamp_micros(micros - pmod(micros, lit(interval // MICROSECOND)))


def utc_date(instant: Column | str) -> Column:
    return date_from_unix_date(
        floor(unix_seconds(instant) / DAY.total_seconds()).cast("int")
    )


def utc_midnight(day: Column) -> Column:
    """Return the timestamp of 00:00 UTC on the given date."""
    return timestamp_micros(unix_date(day) * lit(DAY // MICROSECOND))


def elapsed_microseconds(start: Column | str, end: Column | str) -> Column:
    """Return the microseconds between two timestamps, unaffected by DST in the session time zone."""
    return unix_micros(end) - unix_micros(start)
