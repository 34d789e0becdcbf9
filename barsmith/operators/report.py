"""The reporting view: catalog, bars and prices in baht at the same day's rate.

The view starts from the whole catalog (inactive series included; a series
without bars gives one row of NULL measures; bars of uncatalogued series
vanish) and converts every price with the close of the rate series on the
bar's calendar date. The rate join is an exact-date equi-join, never as-of,
and the rate series themselves are left unconverted.

Plan shape: a small catalog is joined inside the bar scan (bars are never
shuffled for it); catalog rows without bars are added back by an anti
join against the distinct bar series ids, which aggregate partially to one
row per series before moving. The rate side is one series' bars, written
first so that Spark knows its size.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barsmith.functions.calendar import calendar_date, month_start
from barsmith.functions.numeric import change_pair
from barsmith.operators.joins import sized
from barsmith.operators.ticks import bars_from_ticks

# The USD/THB rate series: series 1 is the daily rate used for conversion, series 2 the weekly one.
FX_SERIES_ID = 1
FX_EXCLUDED_IDS = (1, 2)

REPORT_VIEW = "report"
REPORT_CATALOG = ["name", "symbol", "exchange", "interval", "currency", "unit"]
REPORT_BARS = ["ts", "open", "high", "low", "close", "close_change", "close_change_pct", "volume"]


def catalog_bars(series: DataFrame, bars: DataFrame, series_cols: list[str],
                 bar_cols: list[str]) -> DataFrame:
    """Every catalog row with each of its bars; a catalog row without bars appears once."""
    cat = series.select("series_id", *[c for c in series_cols if c != "series_id"])
    b = bars.where(F.col("series_id").isNotNull()).select("series_id", *bar_cols)
    matched = b.join(cat, "series_id")
    present = b.select("series_id").distinct()
    lonely = cat.join(present, "series_id", "left_anti")
    for c in bar_cols:
        lonely = lonely.withColumn(c, F.lit(None).cast(bars.schema[c].dataType))
    return matched.unionByName(lonely.select(*matched.columns))


def series_bars_join(series: DataFrame, bars: DataFrame) -> DataFrame:
    """(series_id, record_id, ts, close) for every catalog row and each of its bars."""
    return catalog_bars(series, bars, ["series_id"], ["record_id", "ts", "close"]).select(
        "series_id", "record_id", "ts", "close")


def fx_rates(bars: DataFrame, fx_series_id: int = FX_SERIES_ID) -> DataFrame:
    """The rate series' bars as (fx date, fx_record_id, fx_rate)."""
    return (bars.where((F.col("series_id") == F.lit(fx_series_id)) & F.col("ts").isNotNull())
            .select(calendar_date(F.col("ts")).alias("_fx_date"),
                    F.col("record_id").alias("fx_record_id"),
                    F.col("close").alias("fx_rate")))


def daily_fx_rates(bars: DataFrame, fx_series_id: int = FX_SERIES_ID) -> DataFrame:
    """``fx_rates`` with one rate for each date: that of the date's last bar, even when it has no close."""
    last = F.max_by(F.struct("record_id", "close"), F.struct("ts", "record_id"))
    return (bars.where((F.col("series_id") == F.lit(fx_series_id)) & F.col("ts").isNotNull())
            .groupBy(calendar_date(F.col("ts")).alias("_fx_date")).agg(last.alias("_last"))
            .select("_fx_date", F.col("_last.record_id").alias("fx_record_id"), F.col("_last.close").alias("fx_rate")))


def attach_fx(rows: DataFrame, bars: DataFrame, fx_series_id: int = FX_SERIES_ID,
              excluded_ids: tuple[int, ...] = FX_EXCLUDED_IDS,
              rates: Callable[[DataFrame, int], DataFrame] = fx_rates) -> DataFrame:
    """Left-join each row to the rates of the same calendar date as its ts.

    Rows of the excluded (rate) series keep NULL rate columns. With ``fx_rates``, a date with two
    rate bars doubles the row; with ``daily_fx_rates`` each date has one rate.
    """
    fx = sized(rates(bars, fx_series_id))
    cond = ((calendar_date(F.col("ts")) == F.col("_fx_date"))
            & ~F.col("series_id").isin(*excluded_ids))
    return rows.join(fx, cond, "left").drop("_fx_date")


def fx_rate_join(series: DataFrame, bars: DataFrame, fx_series_id: int = FX_SERIES_ID,
                 excluded_ids: tuple[int, ...] = FX_EXCLUDED_IDS) -> DataFrame:
    """series_bars_join rows with the same-date rate (fx_record_id, fx_rate)."""
    return attach_fx(series_bars_join(series, bars), bars, fx_series_id, excluded_ids).select(
        "series_id", "record_id", "ts", "close", "fx_record_id", "fx_rate")


def calendar_keys(bars: DataFrame) -> DataFrame:
    """Calendar date and first day of the month of every bar."""
    return bars.select("record_id", calendar_date(F.col("ts")).alias("date"),
                       month_start(F.col("ts")).alias("ym1"))


def price_report(series: DataFrame, bars: DataFrame, fx_series_id: int = FX_SERIES_ID,
                 excluded_ids: tuple[int, ...] = FX_EXCLUDED_IDS,
                 rates: Callable[[DataFrame, int], DataFrame] = fx_rates) -> DataFrame:
    """The 23-column report: catalog, bar values, calendar keys and baht conversions."""
    rows = catalog_bars(series, bars, REPORT_CATALOG, REPORT_BARS)
    return attach_fx(rows, bars, fx_series_id, excluded_ids, rates).select(*report_columns())


def report_columns() -> list[Column]:
    """The report's public columns, from catalog columns, bar columns and ``fx_rate``."""
    rate = F.col("fx_rate")
    return [
        F.col("series_id").alias("ID"),
        F.col("name").alias("Name"),
        F.col("symbol").alias("Symbol"),
        F.col("exchange").alias("Exchange"),
        F.col("interval").alias("Interval"),
        F.col("ts").alias("DateTime"),
        calendar_date(F.col("ts")).alias("Date"),
        month_start(F.col("ts")).alias("YM1"),
        F.col("open").alias("Open"),
        F.col("high").alias("High"),
        F.col("low").alias("Low"),
        F.col("close").alias("Close"),
        F.col("close_change").alias("CloseChange"),
        F.col("close_change_pct").alias("CloseChangePct"),
        F.col("volume").alias("Volume"),
        F.col("currency").alias("Currency"),
        F.col("unit").alias("Unit"),
        rate.alias("1USD_THB"),
        (F.col("open") * rate).alias("Open_THB"),
        (F.col("high") * rate).alias("High_THB"),
        (F.col("low") * rate).alias("Low_THB"),
        (F.col("close") * rate).alias("Close_THB"),
        (F.col("close_change") * rate).alias("CloseChange_THB"),
    ]


def report_daily_fx(series: DataFrame, bars: DataFrame, fx_series_id: int = FX_SERIES_ID,
                    excluded_ids: tuple[int, ...] = FX_EXCLUDED_IDS) -> DataFrame:
    """The report with one rate for each date, so that every bar gives exactly one row."""
    return price_report(series, bars, fx_series_id, excluded_ids, daily_fx_rates)


def register_report(series: DataFrame, bars: DataFrame, view: str = REPORT_VIEW) -> DataFrame:
    """Build the report and register it as a temporary view so SQL clients can query it."""
    report = price_report(series, bars)
    report.createOrReplaceTempView(view)
    return report


def daily_close_report(series: DataFrame, ticks: DataFrame, fx_series_id: int = FX_SERIES_ID,
                       excluded_ids: tuple[int, ...] = FX_EXCLUDED_IDS) -> DataFrame:
    """Each catalog series' daily close from ticks, its day-on-day change and its baht value.

    Daily bars are calendar-date buckets for every series, whatever its
    catalog interval. A series has at most one bar per calendar day, so the
    previous-day window per series is bounded by the length of the calendar,
    not by the number of trades.
    """
    # One row per series and day, written once, as it is read twice.
    daily = sized(bars_from_ticks(ticks, series, fixed_code="Day")
                  .select("series_id", F.col("ts").cast("date").alias("day"), "close"))
    prev = F.lag("close").over(Window.partitionBy("series_id").orderBy("day"))
    change, pct = change_pair(F.col("close"), prev)
    daily = daily.select("series_id", "day", "close", change.alias("close_change"),
                         pct.alias("close_change_pct"))
    fx = sized(
        daily.where(F.col("series_id") == F.lit(fx_series_id))
        .select(F.col("day").alias("_fx_day"), F.col("close").alias("usd_thb")))
    cond = (F.col("day") == F.col("_fx_day")) & ~F.col("series_id").isin(*excluded_ids)
    converted = (daily.join(fx, cond, "left").drop("_fx_day")
                 .withColumn("close_thb", F.col("close") * F.col("usd_thb")))
    # bars_from_ticks keeps catalogued series only; add the catalog rows that have no bar.
    cat = series.select("series_id")
    lonely = cat.join(converted.select("series_id").distinct(), "series_id", "left_anti")
    for c, t in [("day", "date"), ("close", "double"), ("close_change", "double"),
                 ("close_change_pct", "double"), ("usd_thb", "double"), ("close_thb", "double")]:
        lonely = lonely.withColumn(c, F.lit(None).cast(t))
    cols = ["series_id", "day", "close", "close_change", "close_change_pct", "usd_thb", "close_thb"]
    return converted.select(*cols).unionByName(lonely.select(*cols))
