"""Calendar keys and bar buckets for zone-less timestamps.

All timestamps are TIMESTAMP_NTZ: wall-clock exchange time, never shifted by
a session time zone. Buckets are computed on the date and the seconds since
midnight so that no zone conversion can creep in.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from barsmith.functions.intervals import INTRADAY_MINUTES


def calendar_date(ts: Column) -> Column:
    """Calendar date of a timestamp, read as written."""
    return ts.cast("date")


def month_start(ts: Column) -> Column:
    """First day of the timestamp's month."""
    return F.trunc(ts.cast("date"), "MM")


def midnight(d: Column) -> Column:
    """Midnight of a date as TIMESTAMP_NTZ."""
    return d.cast("timestamp_ntz")


def bucket_start(ts: Column, code: Column) -> Column:
    """Start of the bar that ``ts`` falls in for a feed interval code.

    Minute and hour codes use buckets of that length counted from midnight;
    'Day' is the calendar date, 'Week' the week from Monday, 'Month' the month
    from the 1st. ``code`` must already be a feed code (see ``feed_interval``).
    """
    d = ts.cast("date")
    secs = F.hour(ts) * 3600 + F.minute(ts) * 60 + F.second(ts)
    expr = None
    for c, minutes in INTRADAY_MINUTES.items():
        length = minutes * 60
        start = F.timestamp_add("SECOND", (F.floor(secs / length) * length).cast("int"), midnight(d))
        expr = F.when(code == F.lit(c), start) if expr is None else expr.when(code == F.lit(c), start)
    return (expr.when(code == F.lit("Week"), midnight(F.trunc(d, "week")))
            .when(code == F.lit("Month"), midnight(F.trunc(d, "MM")))
            .otherwise(midnight(d)))
