"""OHLCV bars from trades, at each series' own interval.

Trades are the largest table and heavily skewed (one series may carry a large
share of them). The build therefore never groups whole series:

1. the catalog (interval per series) is joined first, inside the scan while it is small,
   which also drops trades of uncatalogued series map-side;
2. repeated deliveries of a trade are removed by a shuffle on tick_id, whose
   values are spread evenly whatever the series;
3. bars are an aggregate over (series_id, bucket) built only from functions
   that combine partially in each map task (``min_by``, ``max_by``, ``min``,
   ``max``, ``sum``), so a hot bucket moves one partial row per task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barsmith.functions.calendar import bucket_start
from barsmith.functions.intervals import INTRADAY_MINUTES, feed_interval

BAR_OUT = ["series_id", "ts", "open", "high", "low", "close", "volume"]


def series_intervals(series: DataFrame, fixed_code: str | None = None) -> DataFrame:
    """series_id with the feed interval code its bars use (or one fixed code for all)."""
    code = F.lit(fixed_code) if fixed_code else feed_interval(F.col("interval"))
    return series.select("series_id", code.alias("_code")).distinct()


def priced_ticks(ticks: DataFrame, series: DataFrame, fixed_code: str | None = None) -> DataFrame:
    """Catalogued, priced, de-duplicated ticks with their bar start ``bucket``."""
    codes = series_intervals(series, fixed_code)
    # The bucket is computed before de-duplication so that only fixed-width columns are shuffled.
    return (ticks.where(F.col("price").isNotNull())
            .select("series_id", "tick_id", "ts", "price", "size")
            .join(codes, "series_id")
            .select("series_id", "tick_id", "ts", "price", "size",
                    bucket_start(F.col("ts"), F.col("_code")).alias("bucket"))
            .dropDuplicates(["tick_id"]))


def aggregate_bars(ticks: DataFrame) -> DataFrame:
    """One bar per (series_id, bucket) from ticks carrying a ``bucket`` column."""
    order = F.struct("ts", "tick_id")
    return (ticks.groupBy("series_id", "bucket")
            .agg(F.min_by("price", order).alias("open"),
                 F.max("price").alias("high"),
                 F.min("price").alias("low"),
                 F.max_by("price", order).alias("close"),
                 F.sum("size").alias("volume"))
            .withColumnRenamed("bucket", "ts")
            .select(*BAR_OUT))


def bars_from_ticks(ticks: DataFrame, series: DataFrame, fixed_code: str | None = None) -> DataFrame:
    """OHLCV bars per series at its feed interval (or at ``fixed_code`` for every series).

    Ticks with NULL price and ticks of uncatalogued series are ignored; a
    tick delivered twice counts once. Ordering a bucket's ticks by
    (ts, tick_id), open is the first price and close the last; volume sums
    the non-NULL sizes and is NULL when there are none.
    """
    return aggregate_bars(priced_ticks(ticks, series, fixed_code))


# Intervals whose bars lie within one day; weeks and months are added up from days.
WITHIN_DAY = [*INTRADAY_MINUTES, "Day"]
# A trade adds about five bars over all intervals, so its tasks get a quarter of a shuffle partition's usual rows.
TASKS_PER_PARTITION = 4


def interval_bars(ticks: DataFrame, series: DataFrame) -> DataFrame:
    """OHLCV bars of every catalog series at all feed intervals.

    Each trade is shuffled once, to the task that holds its series' day. Copies of a trade meet there, and so
    do the parts of every bar up to a day, so longer bars are added up from minute bars without moving
    anything again. Only day bars travel further, to their weeks and months.
    """
    tasks = TASKS_PER_PARTITION * int(ticks.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    trades = (ticks.where(F.col("price").isNotNull())
              .select("series_id", "tick_id", "ts", "price", "size", F.col("ts").cast("date").alias("day"))
              .join(series.select("series_id"), "series_id", "left_semi")
              .repartition(tasks, "series_id", "day")
              .dropDuplicates(["series_id", "day", "tick_id"]))
    minutes = _first_to_last(trades.withColumn("order", F.struct("ts", "tick_id")),
                             ["series_id", "day", bucket_start(F.col("ts"), F.lit("1")).alias("minute")],
                             "order", "price", "price", "price", "price", "size")
    short = _rolled_up(minutes, "minute", WITHIN_DAY, ["series_id", "day"])
    days = _rolled_up(minutes, "minute", ["Day"], ["series_id", "day"])
    return short.unionByName(_rolled_up(days, "ts", ["Week", "Month"], ["series_id"]))


def _first_to_last(rows: DataFrame, keys: list, order: str, first: str, high: str, low: str, last: str,
                   size: str) -> DataFrame:
    """One bar for each key; opens and closes are those of the first and last row by ``order``."""
    return rows.groupBy(*keys).agg(
        F.min_by(first, order).alias("open"), F.max(high).alias("high"), F.min(low).alias("low"),
        F.max_by(last, order).alias("close"), F.sum(size).alias("volume"))


def _rolled_up(bars: DataFrame, start: str, codes: list[str], keys: list[str]) -> DataFrame:
    """Bars at the intervals ``codes``, added up from shorter bars that begin at ``start``."""
    slots = F.array(*[F.struct(F.lit(c).alias("interval"), bucket_start(F.col(start), F.lit(c)).alias("bucket"))
                      for c in codes])
    rows = bars.select(*keys, F.col(start).alias("start"), "open", "high", "low", "close", "volume",
                       F.inline(slots))
    return (_first_to_last(rows, [*keys, "interval", "bucket"], "start", "open", "high", "low", "close", "volume")
            .select("series_id", "interval", F.col("bucket").alias("ts"), "open", "high", "low", "close", "volume"))
