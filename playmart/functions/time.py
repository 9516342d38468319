"""Time expressions. Event times are epoch milliseconds; star times are
zoneless whole-second timestamps, so nothing here depends on the session
time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MS_PER_DAY = 86_400_000


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def epoch_ms_to_timestamp(ms: Column | str) -> Column:
    """Epoch milliseconds to a zoneless timestamp in whole seconds.

    The milliseconds are divided by 1000 as integers (toward zero) and that
    many seconds are added to 1970-01-01 00:00:00.
    """
    seconds = F.call_function("div", _col(ms), F.lit(1000))
    return F.timestamp_add("SECOND", seconds, F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'"))


def utc_date_of_ms(ms: Column | str) -> Column:
    """The UTC calendar date of an epoch-millisecond value."""
    return F.date_from_unix_date(F.floor(_col(ms) / MS_PER_DAY).cast("int"))


def month_start_of_ms(ms: Column | str) -> Column:
    """First day of the UTC month of an epoch-millisecond value."""
    return F.trunc(utc_date_of_ms(ms), "month")


def iso_week(ts: Column | str) -> Column:
    """ISO-8601 week number, 1-53."""
    return F.weekofyear(_col(ts))


def weekday_sunday_zero(ts: Column | str) -> Column:
    """Day of the week, Sunday 0 to Saturday 6."""
    return F.dayofweek(_col(ts)) - 1


def calendar_parts(ts: Column | str) -> list[Column]:
    """hour, day, week, month, year and weekday of a timestamp, as smallint."""
    t = _col(ts)
    parts = {
        "hour": F.hour(t),
        "day": F.dayofmonth(t),
        "week": iso_week(t),
        "month": F.month(t),
        "year": F.year(t),
        "weekday": weekday_sunday_zero(t),
    }
    return [expr.cast("smallint").alias(name) for name, expr in parts.items()]
