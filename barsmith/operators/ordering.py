"""Per-series order over stored bars, split so that no series lands on one task.

Numbering bars and reading the previous close are windows over a series
ordered by time. A plain ``Window.partitionBy('series_id')`` sends a whole
series to one task, and one series may hold a large share of all bars. Here
the window is partitioned by (series, calendar month) instead; each month is
ordered on its own, and a small per-month summary (row count and last close,
one row per series and month) is ordered per series to stitch the months
together: the first bar of a month takes the last close of the previous
non-empty month, and row numbers are shifted by the rows of earlier months.

Order within a series is by ts with NULL ts oldest, then by record_id.
"""

from __future__ import annotations

import datetime as dt
import itertools

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barsmith.sources.tables import new_table_path, write_and_reload

# Month key of bars without ts.
NO_TS_MONTH = dt.date(1, 1, 1)


def month_key(ts: Column) -> Column:
    """Month of a bar time; bars without one share a key older than every month."""
    return F.coalesce(F.trunc(ts.cast("date"), "MM"), F.lit(NO_TS_MONTH.isoformat()).cast("date"))


def asc_order() -> list[Column]:
    """Oldest first: ts ascending with NULL ts first, then record_id."""
    return [F.col("ts").asc_nulls_first(), F.col("record_id").asc_nulls_first()]


def desc_order() -> list[Column]:
    """Newest first: the reverse of ``asc_order``."""
    return [F.col("ts").desc_nulls_last(), F.col("record_id").desc_nulls_last()]


def with_series_order(bars: DataFrame, lag_cols: tuple[str, ...] = ("close",)) -> DataFrame:
    """Bars with non-NULL series_id plus rn_asc, rn_desc and ``prev_<c>`` for each of ``lag_cols``.

    ``prev_<c>`` is the value of the bar just before in the series, NULL for
    the first bar and when that value is NULL (NULLs are not skipped).
    """
    keyed = bars.where(F.col("series_id").isNotNull()).withColumn("_month", month_key(F.col("ts")))
    in_month = Window.partitionBy("series_id", "_month").orderBy(*asc_order())
    ranked = keyed.withColumn("_rn", F.row_number().over(in_month))
    for c in lag_cols:
        ranked = ranked.withColumn(f"_prev_{c}", F.lag(c).over(in_month))
    months = (ranked.groupBy("series_id", "_month")
              .agg(F.count(F.lit(1)).alias("_n"),
                   *[F.max_by(c, "_rn").alias(f"_last_{c}") for c in lag_cols]))
    by_month = Window.partitionBy("series_id").orderBy("_month")
    stitched = months.select(
        "series_id", "_month",
        *[F.lag(f"_last_{c}").over(by_month).alias(f"_month_prev_{c}") for c in lag_cols],
        F.coalesce(F.sum("_n").over(by_month.rowsBetween(Window.unboundedPreceding, -1)),
                   F.lit(0)).alias("_offset"),
        F.sum("_n").over(Window.partitionBy("series_id")).alias("_total"))
    rn_asc = (F.col("_offset") + F.col("_rn")).cast("int")
    out = ranked.join(stitched, ["series_id", "_month"])
    for c in lag_cols:
        out = out.withColumn(f"prev_{c}", F.when(F.col("_rn") == 1, F.col(f"_month_prev_{c}"))
                             .otherwise(F.col(f"_prev_{c}")))
    helpers = ["_month", "_rn", "_offset", "_total"] + [f"_prev_{c}" for c in lag_cols] \
        + [f"_month_prev_{c}" for c in lag_cols]
    return (out.withColumn("rn_asc", rn_asc)
            .withColumn("rn_desc", (F.col("_total") - rn_asc + 1).cast("int"))
            .drop(*helpers))


def top_n_per_series(df: DataFrame, n: int, order: list[Column], rank_name: str = "rn",
                     keys: tuple[str, ...] = ("series_id",), salt_buckets: int = 64) -> DataFrame:
    """The first ``n`` rows of each group under ``order``, numbered from 1.

    For limits Spark can push below the shuffle (``WindowGroupLimit``), one
    window suffices: each map task keeps only its own first ``n`` rows per
    group before anything moves. Above that threshold the rows are first cut
    to ``n`` within (group, salt) and then within the group, so a large group
    is reduced by many tasks before one task sees at most
    ``salt_buckets * n`` of its rows.
    """
    spark = df.sparkSession
    threshold = int(spark.conf.get("spark.sql.optimizer.windowGroupLimitThreshold", "1000"))
    w = Window.partitionBy(*keys).orderBy(*order)
    if n <= threshold:
        return df.withColumn(rank_name, F.row_number().over(w)).where(F.col(rank_name) <= n)
    salted = df.withColumn("_salt", F.pmod(F.xxhash64(*[F.col(c) for c in df.columns]), F.lit(salt_buckets)))
    w_salt = Window.partitionBy(*keys, "_salt").orderBy(*order)
    cut = (salted.withColumn("_r", F.row_number().over(w_salt)).where(F.col("_r") <= n)
           .drop("_r", "_salt"))
    return cut.withColumn(rank_name, F.row_number().over(w)).where(F.col(rank_name) <= n)


def sum_before(df: DataFrame, order: list[str], amount: Column, name: str) -> DataFrame:
    """``df`` with the sum of ``amount`` over all rows that come earlier in ``order``, whose keys must be unique.

    Rows are dealt into ranges of the order. Each range is summed on its own and shifted by the totals
    of the ranges before it; only these totals, one for each range, pass through the driver.
    """
    spark = df.sparkSession
    # Written once, as a second evaluation could cut the ranges elsewhere.
    ranges = write_and_reload(df.withColumn("_amount", amount).repartitionByRange(*order)
                              .withColumn("_range", F.spark_partition_id()), new_table_path(spark, "ranges"))
    totals = ranges.groupBy("_range").agg(F.sum("_amount").alias("total")).orderBy("_range").collect()
    starts = itertools.accumulate((r["total"] for r in totals), initial=0)
    shifts = spark.createDataFrame([(r["_range"], start) for r, start in zip(totals, starts)], "_range int, _start bigint")
    earlier = Window.partitionBy("_range").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    return (ranges.join(F.broadcast(shifts), "_range")
            .withColumn(name, F.col("_start") + F.coalesce(F.sum("_amount").over(earlier), F.lit(0)))
            .drop("_range", "_start", "_amount"))
