"""UTC dates and time buckets, based on epoch time to be independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import expr

from postyard.functions.columns import quoted

# Durations in microseconds, the unit of Spark's timestamps.
MILLISECOND = 1_000
SECOND = 1_000 * MILLISECOND
MINUTE = 60 * SECOND
HOUR = 60 * MINUTE
DAY = 24 * HOUR


def time_bucket_index(time_column: str, bucket_micros: int) -> Column:
    """Return the index of the timestamp's bucket, counted from the Unix epoch."""
    return expr(f"{_floor_micros_sql(time_column, bucket_micros)} div {bucket_micros}")


def time_bucket_start(time_column: str, bucket_micros: int) -> Column:
    """Floor the timestamp to the start of its bucket of ``bucket_micros`` microseconds."""
    return expr(f"timestamp_micros({_floor_micros_sql(time_column, bucket_micros)})")


def utc_day(time_column: str) -> Column:
    """Return the UTC date of the timestamp."""
    return expr(
        f"date_from_unix_date(int({_floor_micros_sql(time_column, DAY)} div {DAY}))"
    )


def _floor_micros_sql(time_column: str, bucket_micros: int) -> str:
    micros = f"unix_micros({quoted(time_column)})"
    return f"({micros} - pmod({micros}, {bucket_micros}))"
