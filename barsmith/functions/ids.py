"""Deterministic ids and audit columns.

New bar and log rows get ids derived from their natural key, so that
replaying a load, or re-running it after an executor is lost, produces the
same ids instead of new ones.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

def run_time(run_ts: dt.datetime) -> Column:
    """A run's time as a TIMESTAMP_NTZ, the same whatever the time zones of driver and session."""
    return F.lit(run_ts.isoformat(sep=" ")).cast("timestamp_ntz")


def ts_text(ts: Column) -> Column:
    """Timestamp as text with six digits of a second, for hashing.

    The cast of a time without zone uses no zone, so each bar time keeps a text of its own even where
    clocks change.
    """
    text = ts.cast("timestamp_ntz").cast("string")
    return F.rpad(F.when(F.contains(text, F.lit(".")), text).otherwise(F.concat(text, F.lit("."))), 26, "0")


def key_id(*parts: Column) -> Column:
    """GUID-shaped text (8-4-4-4-12 hex digits) from the MD5 of the ':'-joined parts."""
    h = F.md5(F.concat_ws(":", *[p.cast("string") for p in parts]))
    return F.concat_ws("-", F.substring(h, 1, 8), F.substring(h, 9, 4), F.substring(h, 13, 4),
                       F.substring(h, 17, 4), F.substring(h, 21, 12))


def bar_record_id(series_id: Column, ts: Column) -> Column:
    """record_id of a new bar, fixed by (series_id, ts)."""
    return key_id(series_id, ts_text(ts))
