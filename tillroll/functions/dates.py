"""Date and time expressions for timezone-naive timestamps.

Point-of-sale timestamps have no time zone. ``date_trunc``, ``trunc`` and ``unix_micros`` would
first convert them to the session time zone, shifting any that fall in a daylight-saving gap. These
helpers avoid that conversion.
"""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _to_column(time: Column | str) -> Column:
    return F.col(time) if isinstance(time, str) else time


def calendar_day(time: Column | str) -> Column:
    """Cast a timestamp to a date, returning null for unparseable strings."""
    return _to_column(time).try_cast("date")


def day_of_week(time: Column | str) -> Column:
    """Return the day of the week (1 = Sunday, 7 = Saturday), or null without a valid date."""
    return F.dayofweek(calendar_day(time))


def week_start(time: Column | str) -> Column:
    """Return the Monday of the timestamp's week."""
    return F.trunc(calendar_day(time), "week")


def month_start(time: Column | str) -> Column:
    """Return the first day of the timestamp's month."""
    return F.trunc(calendar_day(time), "month")


def hour_start(time: Column | str) -> Column:
    """Truncate a timestamp to the hour."""
    midnight = calendar_day(time).cast("timestamp_ntz")
    return midnight + F.make_dt_interval(hours=F.hour(time))


def interval_since_epoch(time: Column | str) -> Column:
    """Return the interval since 1970-01-01 00:00. Unlike a timestamp, it can be negated."""
    return _to_column(time) - F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")


def time_bucket(time: Column | str, minutes: int) -> Column:
    """Return the index of the timestamp's fixed-width bucket. Indices increase with time."""
    epoch_minutes = (
        F.unix_date(calendar_day(time)).cast("long") * 1440 + F.hour(time) * 60
    )
    return F.floor((epoch_minutes + F.minute(time)) / minutes)


def date_constant(day: date) -> Column:
    """Build a date literal, avoiding the JVM time zone conversion that ``lit`` would apply."""
    return F.expr(f"DATE '{day}'")


def earliest_time(df: DataFrame, time: str) -> Column:
    """Return a column's minimum timestamp as a literal to allow predicate pushdown."""
    return F.lit(df.agg(F.min(time).cast("string")).first()[0]).cast("timestamp_ntz")
