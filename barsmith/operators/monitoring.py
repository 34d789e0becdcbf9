"""Monitoring queries over the catalog, the bars and one run's outcomes.

``bar_gaps`` lists stored bars whose predecessor lies more than one interval
step back, the holes an incremental load leaves when more bars appeared than
it reads. ``series_freshness`` shows, per catalog series, how much history is stored
and how old its newest bar is at the run time, so stale or empty series can
be spotted (a series that stopped delivering, or whose incremental loads skip
bars). ``run_summary`` condenses a run's log lines into how many series ended
in each status per source route.

Both are one partially combining aggregate over the big table followed by a
join with the catalog-sized result.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barsmith.functions.ids import run_time
from barsmith.functions.intervals import INTRADAY_MINUTES, feed_interval, route
from barsmith.operators.catalog import DEFAULT_RUN_TS
from barsmith.operators.ordering import with_series_order
from barsmith.operators.runlog import run_outcomes


def series_freshness(series: DataFrame, bars: DataFrame, run_ts: dt.datetime = DEFAULT_RUN_TS) -> DataFrame:
    """Per catalog series: stored bar count, first and last bar time, last_success and the
    whole days from the last bar to ``run_ts`` (NULL without bars)."""
    stats = (bars.where(F.col("series_id").isNotNull())
             .groupBy("series_id")
             .agg(F.count(F.lit(1)).alias("n_bars"), F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts")))
    cat = series.select("series_id", "is_active", "last_success")
    run_day = run_time(run_ts).cast("date")
    return (cat.join(stats, "series_id", "left")
            .select("series_id", "is_active",
                    F.coalesce(F.col("n_bars"), F.lit(0)).cast("long").alias("n_bars"),
                    "first_ts", "last_ts", "last_success",
                    F.datediff(run_day, F.col("last_ts").cast("date")).alias("age_days")))


def run_summary(series: DataFrame, attempts: DataFrame) -> DataFrame:
    """Per source route (NULL for unknown sources) and final status: series and log lines."""
    outcomes = run_outcomes(series, attempts)
    last = Window.partitionBy("series_id").orderBy(F.col("line").desc())
    per_series = (outcomes
                  .withColumn("n_lines", F.count(F.lit(1)).over(Window.partitionBy("series_id")))
                  .withColumn("_r", F.row_number().over(last))
                  .where(F.col("_r") == 1)
                  .select("series_id", F.col("status").alias("final_status"), "n_lines"))
    routes = series.select("series_id", route(F.col("source")).alias("route"))
    return (per_series.join(routes, "series_id")
            .groupBy("route", "final_status")
            .agg(F.count(F.lit(1)).alias("n_series"), F.sum("n_lines").cast("long").alias("n_lines")))


def interval_steps(prev_ts, ts, code):
    """Whole interval steps from ``prev_ts`` to ``ts`` for a feed interval code."""
    minutes = F.timestamp_diff("MINUTE", prev_ts, ts)
    expr = None
    for c, m in INTRADAY_MINUTES.items():
        step = F.floor(minutes / F.lit(m))
        expr = F.when(code == F.lit(c), step) if expr is None else expr.when(code == F.lit(c), step)
    days = F.datediff(ts.cast("date"), prev_ts.cast("date"))
    months = (F.year(ts) * 12 + F.month(ts)) - (F.year(prev_ts) * 12 + F.month(prev_ts))
    return (expr.when(code == F.lit("Week"), F.floor(days / F.lit(7)))
            .when(code == F.lit("Month"), months)
            .otherwise(days)).cast("long")


def bar_gaps(series: DataFrame, bars: DataFrame) -> DataFrame:
    """Bars with a time whose previous bar (in the series, by time) is more than one step back.

    The step is the series' feed interval (its catalog interval when that is
    a feed code, else a day): minutes or hours, calendar days, weeks or
    calendar months. Bars without time and uncatalogued series are left out.
    """
    codes = series.select("series_id", feed_interval(F.col("interval")).alias("code")).dropDuplicates(["series_id"])
    timed = bars.where(F.col("ts").isNotNull()).join(codes, "series_id")
    ordered = with_series_order(timed, lag_cols=("ts",))
    steps = interval_steps(F.col("prev_ts"), F.col("ts"), F.col("code"))
    return (ordered.where(F.col("prev_ts").isNotNull())
            .select("series_id", "record_id", "ts", "prev_ts", F.col("code").alias("interval"),
                    steps.alias("steps"))
            .where(F.col("steps") > 1))
