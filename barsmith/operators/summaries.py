"""Summaries of stored bars for readers: one row per series, or per series and month.

Bars are only aggregated here. Every figure combines partially inside the map tasks, so a series
with a long history isn't gathered in one place. Amounts in baht use one rate for each date.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barsmith.functions.calendar import month_start
from barsmith.functions.numeric import change_pair
from barsmith.operators.joins import sized
from barsmith.operators.report import FX_EXCLUDED_IDS, FX_SERIES_ID, attach_fx, daily_fx_rates
from barsmith.schemas import PRICE_COLUMNS


def _dated(bars: DataFrame) -> DataFrame:
    return (bars.where(F.col("series_id").isNotNull() & F.col("ts").isNotNull())
            .select("record_id", "series_id", "ts", *PRICE_COLUMNS))


def _order_where(condition: Column) -> Column:
    """Time order of a series' bars, NULL (and so ignored by min_by and max_by) where ``condition`` fails."""
    return F.when(condition, F.struct("ts", "record_id"))


def monthly_report(series: DataFrame, bars: DataFrame, fx_series_id: int = FX_SERIES_ID,
                   excluded_ids: tuple[int, ...] = FX_EXCLUDED_IDS) -> DataFrame:
    """Prices of each catalog series by month, the change on its previous month, and average prices."""
    rows = attach_fx(_dated(bars), bars, fx_series_id, excluded_ids, daily_fx_rates)
    months = (rows.groupBy("series_id", month_start(F.col("ts")).alias("YM1"))
              .agg(F.min_by("open", _order_where(F.col("open").isNotNull())).alias("Open"),
                   F.max("high").alias("High"),
                   F.min("low").alias("Low"),
                   F.max_by("close", _order_where(F.col("close").isNotNull())).alias("Close"),
                   F.sum("volume").alias("Volume"),
                   F.avg("close").alias("AvgClose"),
                   F.avg(F.col("close") * F.col("fx_rate")).alias("AvgClose_THB")))
    # One row per month: a series' window is bounded by the calendar.
    change, pct = change_pair(F.col("Close"), F.lag("Close").over(Window.partitionBy("series_id").orderBy("YM1")))
    months = months.withColumn("CloseChange", change).withColumn("CloseChangePct", pct)
    return series.select("series_id", "name", "currency", "unit").join(months, "series_id").select(
        F.col("series_id").alias("ID"), F.col("name").alias("Name"), "YM1", "Open", "High", "Low", "Close",
        "CloseChange", "CloseChangePct", "Volume", F.col("currency").alias("Currency"), F.col("unit").alias("Unit"),
        "AvgClose", "AvgClose_THB")


def market_snapshot(series: DataFrame, bars: DataFrame, fx_series_id: int = FX_SERIES_ID,
                    excluded_ids: tuple[int, ...] = FX_EXCLUDED_IDS) -> DataFrame:
    """Each catalog series' latest price, its change over a week, a month and a year, and its one-year range."""
    dated, priced = _dated(bars), F.col("close").isNotNull()
    latest = sized(dated.where(priced).groupBy("series_id")
                   .agg(F.max_by(F.struct("ts", "close"), F.struct("ts", "record_id")).alias("last"))
                   .select("series_id", F.col("last.ts").alias("last_ts"), F.col("last.close").alias("last_close")))

    def close_before(span: str) -> Column:
        return F.max_by("close", _order_where(priced & (F.col("ts") <= F.col("last_ts") - F.expr(f"INTERVAL {span}"))))

    in_year = (F.col("ts") > F.col("last_ts") - F.expr("INTERVAL '1' YEAR")) & (F.col("ts") <= F.col("last_ts"))
    figures = (dated.join(latest, "series_id")
               .groupBy("series_id", "last_ts", "last_close")
               .agg(close_before("'7' DAY").alias("week"),
                    close_before("'1' MONTH").alias("month"),
                    close_before("'1' YEAR").alias("year"),
                    F.max(F.when(in_year, F.col("high"))).alias("high_year"),
                    F.min(F.when(in_year, F.col("low"))).alias("low_year"))
               .withColumnsRenamed({"last_ts": "ts", "last_close": "close"}))
    figures = attach_fx(figures, bars, fx_series_id, excluded_ids, daily_fx_rates)
    changes = [change_pair(F.col("close"), F.col(span))[1].alias(f"pct_{span}") for span in ("week", "month", "year")]
    figures = figures.select("series_id", "ts", "close", *changes, "high_year", "low_year",
                             (F.col("close") * F.col("fx_rate")).alias("close_thb"))
    return series.select("series_id").join(figures, "series_id", "left")
