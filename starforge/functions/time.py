"""Event-time conversions. Every function maps epoch milliseconds with built-in expressions,
so it stays inside whole-stage code generation, and none depends on the session time zone:
calendar parts are taken from the UTC wall clock as a zone-free timestamp."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SECOND_FORMAT = "yyyy-MM-dd HH:mm:ss"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def millis_to_timestamp(ms) -> Column:
    """Epoch milliseconds to an instant, keeping the milliseconds."""
    return F.timestamp_millis(_col(ms))


def millis_to_second_truncated(ms) -> Column:
    """Epoch milliseconds to an instant with the fraction of a second dropped."""
    return F.timestamp_seconds(F.floor(_col(ms) / F.lit(1000)))


def millis_to_second_rounded(ms) -> Column:
    """Epoch milliseconds to the nearest whole second, ties to even (46.500 s gives 46 s)."""
    return F.timestamp_seconds(F.bround(_col(ms) / F.lit(1000.0)).cast("long"))


def utc_wall_clock(ms) -> Column:
    """The UTC wall-clock time of an epoch-millisecond instant, as a zone-free timestamp."""
    return F.timestamp_add("MILLISECOND", _col(ms), F.expr("TIMESTAMP_NTZ'1970-01-01 00:00:00'"))


def utc_wall_clock_of(ts) -> Column:
    """The UTC wall-clock time of an instant, as a zone-free timestamp."""
    return utc_wall_clock(F.unix_millis(_col(ts)))


def format_second(ms) -> Column:
    """The UTC time of epoch milliseconds as 'yyyy-MM-dd HH:mm:ss', the fraction dropped."""
    return F.date_format(utc_wall_clock(ms), SECOND_FORMAT)


WEEKDAY_CONVENTIONS = ("monday0", "sunday0", "sunday1")


def weekday(wall: Column, convention: str) -> Column:
    """Day of week of a wall-clock time: Monday=0..Sunday=6, Sunday=0..Saturday=6 or Sunday=1..Saturday=7."""
    if convention == "monday0":
        return F.weekday(wall)
    if convention == "sunday0":
        return F.dayofweek(wall) - 1
    if convention == "sunday1":
        return F.dayofweek(wall)
    raise ValueError(f"unknown weekday convention {convention!r}; use one of {WEEKDAY_CONVENTIONS}")


def calendar_parts(wall: Column, weekday_convention: str | None) -> list[Column]:
    """hour, day of month, ISO week, month, calendar year and optionally weekday of a wall-clock time.

    The ISO week stands beside the calendar year, so 2025-12-31 is week 1 of year 2025.
    """
    parts = [
        F.hour(wall).alias("hour"),
        F.dayofmonth(wall).alias("day"),
        F.weekofyear(wall).alias("week"),
        F.month(wall).alias("month"),
        F.year(wall).alias("year"),
    ]
    if weekday_convention is not None:
        parts.append(weekday(wall, weekday_convention).cast("int").alias("weekday"))
    return parts


def with_event_timestamp(df, ts_col: str = "ts", name: str = "timestamp"):
    """Add the event time as a millisecond instant."""
    return df.withColumn(name, millis_to_timestamp(ts_col))


def with_event_datetime(df, ts_col: str = "ts", name: str = "datetime"):
    """Add the event time as UTC text to the second."""
    return df.withColumn(name, format_second(ts_col))
