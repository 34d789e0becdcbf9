"""The feed adapter: landed provider bars into bar batches.

The provider's bars land as files, many fetches over time. A later fetch
re-delivers the newest bars, often revised, and a bar missed once may arrive
in a later fetch. The adapter keeps, per (series, bar time), the version with
the latest (fetched_at, seq), and then the newest ``n_bars`` per series as
the load plan allows.

A feed row belongs to every active feed-routed series whose symbol, exchange
and resolved interval equal its own exactly. The plan side is catalog-sized
and small enough for Spark to broadcast it, so the landed rows are matched
map-side. Picking the latest version is a ``row_number() = 1`` window that
Spark trims inside each map task before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barsmith.functions.intervals import FEED
from barsmith.functions.numeric import finite_or_null
from barsmith.operators.catalog import INCREMENTAL_DEPTH, INITIAL_FEED_DEPTH, plan_with_keys
from barsmith.operators.ordering import top_n_per_series
from barsmith.schemas import BATCH_COLUMNS, PRICE_COLUMNS


def ohlcv_cast(feed_bars: DataFrame) -> DataFrame:
    """Typed feed rows: ts plus five doubles with NaN and infinities as NULL; keyless rows dropped."""
    return feed_bars.where(F.col("datetime").isNotNull()).select(
        "symbol", "exchange", "interval", F.col("datetime").alias("ts"),
        *[finite_or_null(F.col(c).cast("double")).alias(c) for c in PRICE_COLUMNS],
        "fetched_at", "seq")


def feed_plan(series: DataFrame, initial_depth: int = INITIAL_FEED_DEPTH,
              incremental_depth: int = INCREMENTAL_DEPTH) -> DataFrame:
    """Active feed-routed series with the exact key their feed rows carry, and their depth."""
    return (plan_with_keys(series, initial_depth, incremental_depth)
            .where(F.col("route") == F.lit(FEED))
            .select("series_id", "symbol", "exchange",
                    F.col("resolved_interval").alias("interval"), "mode", "n_bars"))


def feed_deliveries(series: DataFrame, feed_bars: DataFrame) -> DataFrame:
    """Every typed feed row with the series it belongs to, for tables and streams; there is no depth cut."""
    plan = feed_plan(series).select("series_id", "symbol", "exchange", "interval")
    return ohlcv_cast(feed_bars).join(plan, ["symbol", "exchange", "interval"]).select(
        "series_id", "ts", *PRICE_COLUMNS, "fetched_at", "seq")


def match_feed(plan: DataFrame, feed_rows: DataFrame) -> DataFrame:
    """Feed rows (with a non-NULL datetime) attached to every plan series of the same key."""
    keyed = feed_rows.where(F.col("datetime").isNotNull())
    return keyed.join(plan, ["symbol", "exchange", "interval"])


def latest_versions(rows: DataFrame) -> DataFrame:
    """One row per (series_id, datetime): the version with the latest fetched_at, then seq."""
    w = Window.partitionBy("series_id", "datetime").orderBy(F.col("fetched_at").desc(), F.col("seq").desc())
    return rows.withColumn("_v", F.row_number().over(w)).where(F.col("_v") == 1).drop("_v")


def feed_latest_n(series: DataFrame, feed_bars: DataFrame, initial_depth: int = INITIAL_FEED_DEPTH,
                  incremental_depth: int = INCREMENTAL_DEPTH) -> DataFrame:
    """Each feed-routed series' newest bars from the landed feed; rn 1 is the newest."""
    plan = feed_plan(series, initial_depth, incremental_depth)
    cols = ["series_id", "datetime", "rn", *PRICE_COLUMNS]
    parts = []
    # One branch per load mode, each with a literal depth so the newest-n cut can run map-side;
    # the mode filter is applied to the plan, so each feed row is shuffled by one branch.
    for mode, depth in (("initial", initial_depth), ("incremental", incremental_depth)):
        versions = latest_versions(match_feed(plan.where(F.col("mode") == F.lit(mode)), feed_bars))
        parts.append(top_n_per_series(versions, depth, [F.col("datetime").desc()]).select(*cols))
    return parts[0].unionByName(parts[1]).withColumn("rn", F.col("rn").cast("int"))


def feed_ingest(series: DataFrame, feed_bars: DataFrame, initial_depth: int = INITIAL_FEED_DEPTH,
                incremental_depth: int = INCREMENTAL_DEPTH) -> DataFrame:
    """The bar batch of all feed-routed active series: newest bars, seq from 0 oldest first.

    A series keeps at most its load depth of rows here, so numbering them in
    one window per series is bounded by that depth.
    """
    chosen = feed_latest_n(series, feed_bars, initial_depth, incremental_depth)
    seq = F.row_number().over(Window.partitionBy("series_id").orderBy("datetime")) - 1
    return chosen.select(
        "series_id", seq.cast("long").alias("seq"), F.col("datetime").alias("ts"),
        *[finite_or_null(F.col(c)).alias(c) for c in PRICE_COLUMNS],
        F.lit(None).cast("double").alias("close_change"),
        F.lit(None).cast("double").alias("close_change_pct"),
    ).select(*BATCH_COLUMNS)
