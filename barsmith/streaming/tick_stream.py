"""Continuous tick bars: OHLCV bars kept current from a stream of trades.

Tick files are read as a file stream with the declared schema; priced ticks of catalogued series get
their bar start at the series' interval and are staged by its month. A micro-batch rebuilds only the
(series, bar start) buckets that received ticks, each from all of its staged ticks with repeated
deliveries of a trade counted once, so a late tick updates its own past bar however late it comes. The
rebuild combines inside each map task, so a hot bucket is never gathered on one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, DoubleType, LongType, StructField, StructType, TimestampNTZType

from barsmith.functions.calendar import bucket_start
from barsmith.operators.ticks import BAR_OUT, aggregate_bars, series_intervals
from barsmith.schemas import TICKS
from barsmith.sources.tables import new_table_path, write_and_reload
from barsmith.streaming.staging import StagedLoad, landed_files

# Trades arrive in time order (late ones by minutes or hours), so a micro-batch touches one or two months.
STAGED_TICKS = StructType([*TICKS.fields, StructField("bucket", TimestampNTZType()), StructField("month", DateType())])
TICK_BARS = StructType(
    [StructField("series_id", LongType()), StructField("ts", TimestampNTZType())]
    + [StructField(c, DoubleType()) for c in BAR_OUT[2:]])


def tick_stream(spark: SparkSession, landing_dir: str, series: DataFrame,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """Streaming DataFrame of priced, catalogued ticks with their bar start."""
    return (landed_files(spark, landing_dir, TICKS, max_files_per_trigger).where(F.col("price").isNotNull())
            .join(series_intervals(series), "series_id")
            .withColumn("bucket", bucket_start(F.col("ts"), F.col("_code")))
            .withColumn("month", F.trunc(F.col("bucket").cast("date"), "MM"))
            .select(*STAGED_TICKS.names))


def run_tick_bars(spark: SparkSession, landing_dir: str, state_root: str, series: DataFrame,
                  max_files_per_trigger: int | None = None) -> DataFrame:
    """Build bars from every landed tick file not read yet; returns the whole bar table."""
    load = StagedLoad(spark, state_root, STAGED_TICKS)

    def rebuild(rows: DataFrame, version: int) -> None:
        # Written once, so that Spark knows its size when it joins the staged ticks with it.
        keys = write_and_reload(rows.select("series_id", "bucket", "month").distinct(), new_table_path(spark, "touched_bars"))
        months = [r["month"] for r in keys.select("month").distinct().collect()]  # a few calendar months
        ticks = (load.staged().where(F.col("month").isin(months))
                 .join(keys, ["series_id", "bucket", "month"], "left_semi").dropDuplicates(["tick_id"]))
        load.append(aggregate_bars(ticks), "tick_bars", version)

    load.follow(tick_stream(spark, landing_dir, series, max_files_per_trigger), rebuild, ("month",))
    return load.newest("tick_bars", TICK_BARS, ["series_id", "ts"])
