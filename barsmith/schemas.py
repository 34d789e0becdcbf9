"""Declared schemas of the stored tables and the landed inputs.

Every reader in the library passes one of these to ``spark.read.schema``, so a
scan never infers types and a file that drifts from its declared types fails loudly
instead of silently changing a column type.
"""

from __future__ import annotations

from pyspark.sql.types import (
    BooleanType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)


def _struct(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


SERIES = _struct(
    ("series_id", LongType()),
    ("name", StringType()),
    ("symbol", StringType()),
    ("exchange", StringType()),
    ("interval", StringType()),
    ("is_active", BooleanType()),
    ("last_success", TimestampNTZType()),
    ("retry_max", IntegerType()),
    ("created_at", TimestampNTZType()),
    ("currency", StringType()),
    ("unit", StringType()),
    ("note", StringType()),
    ("source", StringType()),
)

BARS = _struct(
    ("record_id", StringType()),
    ("series_id", LongType()),
    ("ts", TimestampNTZType()),
    ("open", DoubleType()),
    ("high", DoubleType()),
    ("low", DoubleType()),
    ("close", DoubleType()),
    ("volume", DoubleType()),
    ("close_change", DoubleType()),
    ("close_change_pct", DoubleType()),
    ("created_at", TimestampNTZType()),
)

RUN_LOG = _struct(
    ("log_id", StringType()),
    ("series_id", StringType()),
    ("status", StringType()),
    ("message", StringType()),
    ("created_at", TimestampNTZType()),
)

BAR_BATCH_LANDED = _struct(
    ("series_id", LongType()),
    ("seq", LongType()),
    ("ts", TimestampNTZType()),
    ("open", DoubleType()),
    ("high", DoubleType()),
    ("low", DoubleType()),
    ("close", DoubleType()),
    ("volume", DoubleType()),
    ("close_change", DoubleType()),
    ("close_change_pct", DoubleType()),
    ("n_fields", IntegerType()),
)

FEED_BARS = _struct(
    ("symbol", StringType()),
    ("exchange", StringType()),
    ("interval", StringType()),
    ("datetime", TimestampNTZType()),
    ("open", DoubleType()),
    ("high", DoubleType()),
    ("low", DoubleType()),
    ("close", DoubleType()),
    ("volume", DoubleType()),
    ("fetched_at", TimestampNTZType()),
    ("seq", LongType()),
)

CHART_POINTS = _struct(
    ("url", StringType()),
    ("interval", StringType()),
    ("point_idx", IntegerType()),
    ("visible", BooleanType()),
    ("date_label", StringType()),
    ("tooltip", StringType()),
)

TICKS = _struct(
    ("series_id", LongType()),
    ("tick_id", LongType()),
    ("ts", TimestampNTZType()),
    ("price", DoubleType()),
    ("size", DoubleType()),
)

ATTEMPTS = _struct(
    ("series_id", LongType()),
    ("attempt", IntegerType()),
    ("n_rows", LongType()),
    ("error", StringType()),
)

# Column order of a normalized bar batch (the upsert's input).
BATCH_COLUMNS = [
    "series_id",
    "seq",
    "ts",
    "open",
    "high",
    "low",
    "close",
    "volume",
    "close_change",
    "close_change_pct",
]

BAR_COLUMNS = [f.name for f in BARS.fields]
SERIES_COLUMNS = [f.name for f in SERIES.fields]
PRICE_COLUMNS = ["open", "high", "low", "close", "volume"]
CHANGE_COLUMNS = ["close_change", "close_change_pct"]

TABLES = {
    "series": SERIES,
    "bars": BARS,
    "run_log": RUN_LOG,
    "bar_batch": BAR_BATCH_LANDED,
    "feed_bars": FEED_BARS,
    "chart_points": CHART_POINTS,
    "ticks": TICKS,
    "attempts": ATTEMPTS,
}

DATE = DateType()
