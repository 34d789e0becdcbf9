"""Stored bars against everything the sources delivered, and how deep a load must read to close the holes."""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barsmith.functions.intervals import FEED
from barsmith.functions.locators import DEFAULT_CHART_BASE
from barsmith.operators.catalog import DEFAULT_RUN_TS, load_plan
from barsmith.operators.changes import refreshed
from barsmith.operators.compare import unequal_groups
from barsmith.operators.joins import sized
from barsmith.operators.ordering import month_key
from barsmith.operators.upsert import bars_upsert
from barsmith.schemas import CHANGE_COLUMNS, PRICE_COLUMNS
from barsmith.sources.adapters import multi_source_ingest
from barsmith.sources.chart import chart_deliveries, chart_plan
from barsmith.sources.feed import feed_deliveries
from barsmith.sources.tables import write_bars


def delivered_bars(series: DataFrame, feed_bars: DataFrame, chart_points: DataFrame,
                   base: str = DEFAULT_CHART_BASE) -> DataFrame:
    """The valid version of every bar that the sources ever delivered to an active series.

    ``seq`` is its place in its fetch or, for charts, its drawing position.
    """
    rows = feed_deliveries(series, feed_bars).unionByName(chart_deliveries(series, chart_points, base))
    return (rows.groupBy("series_id", "ts")
            .agg(F.max_by(F.struct(*PRICE_COLUMNS, "seq"), F.struct("fetched_at", "seq")).alias("_p"))
            .select("series_id", "ts", "_p.*"))


def store_reconcile(series: DataFrame, bars: DataFrame, feed_bars: DataFrame, chart_points: DataFrame) -> DataFrame:
    """Delivered bars that the store lacks ('missing') or holds with other values ('revised').

    ``next_load`` tells whether an ordinary load reads deep enough to mend the bar. Months in which a
    series' stored bars equal the delivered ones are recognised by their sums and moved no further.
    """
    group = ["series_id", "month"]
    delivered, stored = (t.select("series_id", month_key(F.col("ts")).alias("month"), "ts", *PRICE_COLUMNS, *more)
                         for t, more in ((delivered_bars(series, feed_bars, chart_points), []), (bars, ["record_id"])))
    months = unequal_groups(delivered, stored, group, ["ts", *PRICE_COLUMNS])
    # A key stored twice counts with its highest record_id.
    held = (stored.join(months, group, "left_semi").groupBy("series_id", "ts")
            .agg(F.max_by(F.struct(*PRICE_COLUMNS), "record_id").alias("_held")))
    next_load = (multi_source_ingest(series, {"feed_bars": feed_bars, "chart_points": chart_points})
                 .select("series_id", "ts").distinct().withColumn("_next", F.lit(True)))
    missing = F.col("_held").isNull()
    return (delivered.join(months, group, "left_semi").join(held, ["series_id", "ts"], "left")
            .where(missing | ~F.struct(*PRICE_COLUMNS).eqNullSafe(F.col("_held")))
            .join(next_load, ["series_id", "ts"], "left")
            .select("series_id", "ts", F.when(missing, "missing").otherwise("revised").alias("finding"), "close",
                    F.col("_held.close").alias("stored_close"), F.coalesce("_next", F.lit(False)).alias("next_load")))


def backfill_plan(series: DataFrame, bars: DataFrame, delivered: DataFrame, chart_points: DataFrame,
                  base: str = DEFAULT_CHART_BASE) -> DataFrame:
    """How deep each active series must be read so that no delivered bar is missing from the store.

    Feed series count ``depth`` in bars from the newest back, chart series in drawing positions, unusable
    ones included. ``deeper`` tells that an ordinary load reads less than that.
    """
    plan = load_plan(series).where(F.col("route").isNotNull())
    missing = (delivered.join(bars.select("series_id", "ts"), ["series_id", "ts"], "left_anti").groupBy("series_id")
               .agg(F.count(F.lit(1)).alias("n_missing"), F.min("ts").alias("first_missing"),
                    F.max("ts").alias("last_missing"), F.min("seq").alias("lowest_position")))
    missing = sized(missing.join(plan.select("series_id", "route"), "series_id"))
    of_feed = delivered.join(missing.where(F.col("route") == FEED), "series_id").where(F.col("ts") >= F.col("first_missing"))
    captures = chart_plan(series, base).join(missing, "series_id")
    of_chart = (chart_points.select("url", "interval", "point_idx").distinct().join(captures, ["url", "interval"])
                .where(F.col("point_idx") >= F.col("lowest_position")))
    depths = reduce(DataFrame.unionByName, [rows.groupBy("series_id").agg(F.count(F.lit(1)).cast("int").alias("depth"))
                                            for rows in (of_feed, of_chart)])
    depth = F.coalesce("depth", F.lit(0))
    return (plan.join(missing.drop("route"), "series_id", "left").join(depths, "series_id", "left")
            .select("series_id", F.coalesce("n_missing", F.lit(0).cast("long")).alias("n_missing"), "first_missing",
                    "last_missing", depth.alias("depth"), F.coalesce(F.col("n_bars") < depth, F.lit(False)).alias("deeper"),
                    "route", "lowest_position"))


def bars_backfill(series: DataFrame, bars: DataFrame, feed_bars: DataFrame, chart_points: DataFrame, bars_path: str,
                  run_ts: dt.datetime = DEFAULT_RUN_TS) -> tuple[DataFrame, DataFrame]:
    """Load every series as deep as its holes reach; returns the plan and the bars written to ``bars_path``."""
    delivered = sized(delivered_bars(series, feed_bars, chart_points))
    plan = sized(backfill_plan(series, bars, delivered, chart_points))
    holes = plan.where(F.col("depth") > 0)
    in_depth = F.when(F.col("route") == FEED, F.col("ts") >= F.col("first_missing")).otherwise(F.col("seq") >= F.col("lowest_position"))
    batch = sized(delivered.join(holes, "series_id").where(in_depth)
                  .select("series_id", "ts", *PRICE_COLUMNS, *[F.lit(None).cast("double").alias(c) for c in CHANGE_COLUMNS]))
    upserted = sized(bars_upsert(bars, batch, run_ts))
    filled = write_bars(refreshed(upserted, holes.select("series_id")), bars_path)
    return plan.drop("route", "lowest_position"), filled
