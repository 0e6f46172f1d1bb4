"""Time expressions over the receiver's clock and the UTC arrival stamp."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def date_plus_time(date_col: str | Column, time_col: str | Column) -> Column:
    """TIMESTAMP_NTZ from a DATE and an ``HH:mm:ss[.ffffff]`` string; NULL if either is."""
    d = F.col(date_col) if isinstance(date_col, str) else date_col
    t = F.col(time_col) if isinstance(time_col, str) else time_col
    seconds = F.substring(t, 7, 9).cast("decimal(8,6)")
    return F.try_make_timestamp_ntz(
        F.year(d),
        F.month(d),
        F.dayofmonth(d),
        F.substring(t, 1, 2).cast("int"),
        F.substring(t, 4, 2).cast("int"),
        seconds,
    )


def generated_ts() -> Column:
    """The receiver's own timestamp of a message (its local clock)."""
    return date_plus_time("generated_date", "generated_time")


def micros(ts: Column) -> Column:
    """Microseconds since the epoch of a TIMESTAMP_NTZ read as UTC wall clock.

    Pure NTZ arithmetic, so the result does not depend on the session time zone.
    """
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    return F.timestamp_diff("MICROSECOND", epoch, ts)


def seconds_between(later: Column, earlier: Column) -> Column:
    """``later - earlier`` in seconds, exact to the microsecond."""
    return F.timestamp_diff("MICROSECOND", earlier, later) / F.lit(1_000_000.0)


def epoch_bucket(ts: Column, seconds: int) -> Column:
    """Integer bucket number of a timestamp for buckets of a fixed width."""
    return F.floor(micros(ts) / F.lit(seconds * 1_000_000)).cast("long")
