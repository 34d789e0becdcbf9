"""The chart adapter: captured chart text into bar batches.

A capture is the text of one chart page at one interval: per drawn position a
visibility flag, a date label and a tooltip. Parsing runs as column
expressions over the whole capture table (see ``barsmith.functions.text``);
a chart series' rows are its capture's points that are drawn and parse, with
volume and change values left empty.

A first load reads every position; later loads read the last ten positions,
chosen before any point is checked, so bad points use up places.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barsmith.functions.calendar import midnight
from barsmith.functions.intervals import CHART
from barsmith.functions.locators import DEFAULT_CHART_BASE, chart_url
from barsmith.functions.text import parse_date_label, parse_tooltip
from barsmith.operators.catalog import INCREMENTAL_DEPTH, plan_with_keys
from barsmith.schemas import BATCH_COLUMNS

POINT_KEY = ["url", "interval", "point_idx"]
OHLC = ["open", "high", "low", "close"]


def parse_date_labels(chart_points: DataFrame) -> DataFrame:
    """Each point's date label read into a calendar date (NULL when it does not parse)."""
    return chart_points.select(*POINT_KEY, parse_date_label(F.col("date_label")).alias("label_date"))


def parse_tooltips(chart_points: DataFrame) -> DataFrame:
    """Each point's open, high, low and close from its tooltip, all four or none."""
    parsed = parse_tooltip(F.col("tooltip"))
    return chart_points.select(*POINT_KEY, *[parsed[c].alias(c) for c in OHLC])


def parsed_points(chart_points: DataFrame) -> DataFrame:
    """Points with label_date, the four prices and the first reason they are unusable (or NULL)."""
    parsed = parse_tooltip(F.col("tooltip"))
    with_values = chart_points.select(
        *POINT_KEY, "visible",
        parse_date_label(F.col("date_label")).alias("label_date"),
        *[parsed[c].alias(c) for c in OHLC])
    reason = (F.when(~F.coalesce(F.col("visible"), F.lit(False)), F.lit("not_visible"))
              .when(F.col("label_date").isNull(), F.lit("bad_date"))
              .when(F.col("open").isNull(), F.lit("bad_tooltip")))
    return with_values.withColumn("reason", reason)


def points_filter(chart_points: DataFrame) -> DataFrame:
    """Drawn points whose date and tooltip both parse, as dated price points."""
    return (parsed_points(chart_points).where(F.col("reason").isNull())
            .select(*POINT_KEY, midnight(F.col("label_date")).alias("ts"), *OHLC))


def chart_point_rejects(chart_points: DataFrame) -> DataFrame:
    """Points points_filter drops, each with its first failing reason."""
    return parsed_points(chart_points).where(F.col("reason").isNotNull()).select(*POINT_KEY, "reason")


def chart_plan(series: DataFrame, base: str = DEFAULT_CHART_BASE,
               incremental_depth: int = INCREMENTAL_DEPTH) -> DataFrame:
    """Active chart-routed series with their capture key (url, interval) and load mode."""
    return (plan_with_keys(series, incremental_depth=incremental_depth)
            .where(F.col("route") == F.lit(CHART))
            .select("series_id", chart_url(F.col("symbol"), base).alias("url"),
                    F.col("resolved_interval").alias("interval"), "mode"))


def chart_deliveries(series: DataFrame, chart_points: DataFrame, base: str = DEFAULT_CHART_BASE) -> DataFrame:
    """Every usable point as a bar of each series that reads it, for tables and streams; there is no depth cut.

    Captures carry no time. All count as one fetch, in which positions (``seq``) decide.
    """
    plan = chart_plan(series, base).select("series_id", "url", "interval")
    return points_filter(chart_points).join(plan, ["url", "interval"]).select(
        "series_id", "ts", *OHLC, F.lit(None).cast("double").alias("volume"),
        F.lit("1970-01-01 00:00:00").cast("timestamp_ntz").alias("fetched_at"),
        F.col("point_idx").cast("long").alias("seq"))


def _chosen_points(series: DataFrame, points: DataFrame, base: str,
                   incremental_depth: int) -> DataFrame:
    """Points of each chart series' capture that its load mode reads.

    Incremental series keep the ``incremental_depth`` highest distinct
    positions. ``dense_rank`` with a literal limit is trimmed inside each map
    task before the shuffle, and keeps re-landed copies of a position together.
    """
    plan = chart_plan(series, base, incremental_depth)
    matched = points.join(plan, ["url", "interval"])
    initial = matched.where(F.col("mode") == F.lit("initial"))
    w = Window.partitionBy("series_id").orderBy(F.col("point_idx").desc())
    recent = (matched.where(F.col("mode") == F.lit("incremental"))
              .withColumn("_r", F.dense_rank().over(w))
              .where(F.col("_r") <= incremental_depth).drop("_r"))
    return initial.unionByName(recent)


def chart_latest_n(series: DataFrame, chart_points: DataFrame, base: str = DEFAULT_CHART_BASE,
                   incremental_depth: int = INCREMENTAL_DEPTH) -> DataFrame:
    """(series_id, point_idx) of every chart position each chart series reads."""
    chosen = _chosen_points(series, chart_points.select(*POINT_KEY), base, incremental_depth)
    return chosen.select("series_id", "point_idx").distinct()


def chart_ingest(series: DataFrame, chart_points: DataFrame, base: str = DEFAULT_CHART_BASE,
                 incremental_depth: int = INCREMENTAL_DEPTH) -> DataFrame:
    """The bar batch of all chart-routed active series: chosen points that pass the checks."""
    chosen = _chosen_points(series, parsed_points(chart_points), base, incremental_depth)
    return (chosen.where(F.col("reason").isNull())
            .dropDuplicates(["series_id", "point_idx"])
            .select("series_id", F.col("point_idx").cast("long").alias("seq"),
                    midnight(F.col("label_date")).alias("ts"), *OHLC,
                    F.lit(None).cast("double").alias("volume"),
                    F.lit(None).cast("double").alias("close_change"),
                    F.lit(None).cast("double").alias("close_change_pct"))
            .select(*BATCH_COLUMNS))
