"""Time helpers. Timestamps are epoch microseconds and dates are UTC, regardless of the session time zone."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MILLISECOND = 1_000
SECOND = 1_000 * MILLISECOND
MINUTE = 60 * SECOND
HOUR = 60 * MINUTE
DAY = 24 * HOUR

RECEIVED_US = "unix_micros(received_at)"


def floor_to(micros: str, width: int) -> str:
    """Round a timestamp down to the start of its epoch-aligned window of `width` microseconds."""
    return f"({micros} - pmod({micros}, {width}L))"


def utc_day(micros: str) -> str:
    """Convert a timestamp to its UTC date."""
    return f"date_from_unix_date(CAST({floor_to(micros, DAY)} div {DAY} AS int))"


def interval(micros: int) -> str:
    """Format a duration as an interval string for Spark's window and watermark functions."""
    return f"{micros} microseconds"


def sum_durations(micros: str) -> str:
    """Sum durations, returning 0 if there are none.

    Uses a decimal to avoid overflow, since one bad clock can make a span last decades.
    """
    return f"coalesce(sum(CAST({micros} AS decimal(38, 0))), 0)"


def cast_total_to_bigint(df: DataFrame) -> DataFrame:
    """Cast the `sum_durations` result in `total_us` to bigint. Overflow fails the job with a descriptive error."""
    error_message = "'a total of ' || total_us || ' microseconds exceeds a bigint; look for spans with wrong clocks'"
    return df.withColumn(
        "total_us",
        F.expr(f"coalesce(try_cast(total_us AS bigint), raise_error({error_message}))"),
    )
