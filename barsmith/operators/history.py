"""Every version of each feed bar, with the time it was valid.

Providers revise bars after they first deliver them. The stored bars keep the latest version only; the
history keeps all, so that a report can be repeated as of any past moment. The versions of one bar are
ordered on their own, so a long series is spread over many tasks.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barsmith.functions.ids import run_time
from barsmith.schemas import PRICE_COLUMNS
from barsmith.sources.feed import feed_deliveries


def bar_history(series: DataFrame, feed_bars: DataFrame) -> DataFrame:
    """One row for each bar and run of equal deliveries, from the run's first fetch up to the next version.

    A fetch that delivers a bar twice gives the row with the highest ``seq``. A fetch without the bar
    doesn't end a version, and values that return after a revision start a new one.
    """
    values = F.struct(*PRICE_COLUMNS)
    fetched = (feed_deliveries(series, feed_bars).groupBy("series_id", "ts", "fetched_at")
               .agg(F.max_by(values, "seq").alias("_values")))
    by_fetch = Window.partitionBy("series_id", "ts").orderBy("fetched_at")
    # Before a bar's first fetch there is no struct at all, which equals none, not even one of NULLs.
    return (fetched.withColumn("_before", F.lag("_values").over(by_fetch))
            .where(~F.col("_values").eqNullSafe(F.col("_before")))
            .select("series_id", "ts", F.col("fetched_at").alias("valid_from"),
                    F.lead("fetched_at").over(by_fetch).alias("valid_to"), "_values.*"))


def bars_as_of(history: DataFrame, moment: dt.datetime) -> DataFrame:
    """The bars as they were known at ``moment``, one row for each series and bar time."""
    at = run_time(moment)
    return (history.where((F.col("valid_from") <= at) & (F.col("valid_to").isNull() | (F.col("valid_to") > at)))
            .select("series_id", "ts", *PRICE_COLUMNS))
