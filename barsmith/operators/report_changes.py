"""What a load changes in the report, so that copies of it can follow without a full rebuild.

A report row changes when its bar does, or when the USD/THB rate of its date does. Changed bars are found
by comparing the two bar tables month by month; a changed rate touches all converted bars of its date.
Only these bars pass through the report's joins, once with the values before and once with those after.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barsmith.functions.calendar import calendar_date
from barsmith.operators.compare import unequal_groups
from barsmith.operators.joins import sized
from barsmith.operators.ordering import month_key
from barsmith.operators.report import (FX_EXCLUDED_IDS, FX_SERIES_ID, REPORT_BARS, REPORT_CATALOG, daily_fx_rates,
                                       report_columns)


def report_changes(series: DataFrame, before: DataFrame, after: DataFrame, fx_series_id: int = FX_SERIES_ID,
                   excluded_ids: tuple[int, ...] = FX_EXCLUDED_IDS) -> DataFrame:
    """Rows of the report with daily rates that differ between the bar tables ``before`` and ``after``.

    ``change`` is 'added', 'changed' (both with the values after) or 'removed' (with the values before).
    Loads delete no bars, so a row is removed only when it stood for a series without bars that now has some.
    """
    old, new = (bars.where(F.col("series_id").isNotNull())
                .select("series_id", "record_id", month_key(F.col("ts")).alias("month"), *REPORT_BARS)
                for bars in (before, after))
    months = unequal_groups(new, old, ["series_id", "month"], ["record_id", *REPORT_BARS])

    rates = {"old_rate": sized(daily_fx_rates(before, fx_series_id)), "new_rate": sized(daily_fx_rates(after, fx_series_id))}
    by_date = [r.select(F.col("_fx_date").alias("date"), F.col("fx_rate").alias(name)) for name, r in rates.items()]
    by_date = by_date[0].join(by_date[1], "date", "full")
    moved = sized(by_date.where(~F.col("old_rate").eqNullSafe(F.col("new_rate"))))

    def of_bars(df: DataFrame) -> DataFrame:
        """Bars that may have changed: those of unequal months, and converted ones of dates with a new rate."""
        own = df.join(months, ["series_id", "month"], "left_semi")
        converted = (df.where(~F.col("series_id").isin(*excluded_ids)).withColumn("date", calendar_date(F.col("ts")))
                     .join(moved, "date", "left_semi").drop("date").join(months, ["series_id", "month"], "left_anti"))
        return own.unionByName(converted).select("series_id", "record_id", F.struct(*REPORT_BARS).alias("bar"))

    catalog = series.select("series_id", *REPORT_CATALOG)
    pairs = (of_bars(new).join(of_bars(old).withColumnRenamed("bar", "old_bar"), ["series_id", "record_id"], "left")
             .withColumn("date", F.when(~F.col("series_id").isin(*excluded_ids), calendar_date(F.col("bar.ts"))))
             .join(by_date, "date", "left").join(catalog, "series_id"))

    after_row = pairs.select("series_id", "old_bar", "old_rate", *REPORT_CATALOG, "bar.*", F.col("new_rate").alias("fx_rate")).select(
        "series_id", "old_bar", "old_rate", *REPORT_CATALOG, F.struct(*report_columns()).alias("after"))
    both = after_row.select("after", F.col("old_bar").isNull().alias("is_new"), "series_id", *REPORT_CATALOG, "old_bar.*",
                            F.col("old_rate").alias("fx_rate")).select(
        "after", "is_new", F.struct(*report_columns()).alias("before"))
    rows = sized(both.where(F.col("is_new") | ~F.col("after").eqNullSafe(F.col("before")))  # NULL equals NULL
                 .select(F.when(F.col("is_new"), "added").otherwise("changed").alias("change"), "after.*"))

    gained = rows.where(F.col("change") == "added").select(F.col("ID").alias("series_id")).distinct()
    empty = [F.lit(None).cast(before.schema[c].dataType).alias(c) for c in REPORT_BARS]
    removed = (catalog.join(gained, "series_id", "left_semi").join(old.select("series_id"), "series_id", "left_anti")
               .select("*", *empty, F.lit(None).cast("double").alias("fx_rate")))
    return rows.unionByName(removed.select(F.lit("removed").alias("change"), *report_columns()))
