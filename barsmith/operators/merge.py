"""Merging catalog series that were registered twice under one key, together with their stored bars.

The catalog is small and decides everything: which series are merged, and into which one. Stored bars
are matched with it once; only bars that share a series and time with another are compared further.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barsmith.functions.intervals import resolved_interval, route
from barsmith.operators.catalog import NATURAL_KEY, key_text
from barsmith.operators.changes import refreshed
from barsmith.operators.joins import sized
from barsmith.schemas import BAR_COLUMNS, SERIES_COLUMNS
from barsmith.sources.tables import write_and_reload, write_bars


class MergedTables(NamedTuple):
    series: DataFrame
    bars: DataFrame
    left_out: DataFrame


def _with_kept(series: DataFrame) -> DataFrame:
    """The catalog with the row that stays for each key: its id, its interval, and whether any row was active."""
    same_key = Window.partitionBy(*[key_text(F.col(c)) for c in NATURAL_KEY])
    interval = resolved_interval(route(F.col("source")), F.col("interval"))
    return (series.withColumn("_interval", interval)
            .withColumns({"_kept": F.min(F.struct("series_id", "_interval")).over(same_key),
                          "_active": F.max("is_active").over(same_key)}))


def merged_catalog(series: DataFrame) -> DataFrame:
    """One catalog row for each key, the one with the lowest id; it is active if any of them was."""
    return (_with_kept(series).where(F.col("series_id") == F.col("_kept.series_id"))
            .withColumn("is_active", F.when(F.col("_active"), True).otherwise(F.col("is_active")))
            .select(*SERIES_COLUMNS))


def series_merge(series: DataFrame, bars: DataFrame, state_root: str) -> MergedTables:
    """Write the merged catalog, the merged bars and the bars left out, under ``state_root``.

    ``left_out`` holds bars as they were stored, with the reason: 'other_interval' when the series were
    loaded at different intervals, 'repeated_time' when another bar of the merged series has the same
    time. Of such bars the one of the lowest original series stays, then the one with the highest
    record id. Series that gained a bar get their changes recomputed. Merging merged tables again
    changes nothing.
    """
    moves = sized(
        _with_kept(series).where(F.col("series_id") != F.col("_kept.series_id"))
        .select("series_id", F.col("_kept.series_id").alias("_into"),
                F.col("_interval").eqNullSafe(F.col("_kept._interval")).alias("_fits")))
    moved = (bars.join(moves, "series_id", "left")
             .withColumns({"_own": F.col("series_id"), "series_id": F.coalesce("_into", "series_id")}))
    fits = F.coalesce("_fits", F.lit(True))
    key = ["series_id", "ts"]
    repeated = sized(moved.where(fits & F.col("series_id").isNotNull() & F.col("ts").isNotNull()).groupBy(*key)
                     .agg(F.count(F.lit(1)).alias("_n"),
                          F.max_by("record_id", F.struct(-F.col("_own"), "record_id")).alias("_first"))
                     .where(F.col("_n") > 1).drop("_n"))
    reason = (F.when(~fits, "other_interval")
              .when(F.col("_first").isNotNull() & (F.col("record_id") != F.col("_first")), "repeated_time"))
    judged = sized(moved.join(repeated, key, "left").withColumn("reason", reason))
    left_out = write_and_reload(judged.where(F.col("reason").isNotNull()).withColumn("series_id", F.col("_own"))
                                .select(*BAR_COLUMNS, "reason"), f"{state_root}/left_out")
    kept = judged.where(F.col("reason").isNull())
    gained = sized(kept.where(F.col("_into").isNotNull()).select("series_id").distinct())
    return MergedTables(write_and_reload(merged_catalog(series), f"{state_root}/series", "series"),
                        write_bars(refreshed(kept.select(*BAR_COLUMNS), gained), f"{state_root}/bars"), left_out)
