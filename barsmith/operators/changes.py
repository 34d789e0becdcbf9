"""Close-to-close changes over stored bars and their write-back.

A run refreshes changes in one of two modes per active series: ``full``
recomputes the whole history of series that were never loaded before, and
``recent`` recomputes only the ten newest bars, reading an eleventh as the
predecessor of the first. Undefined changes (first bar, NULL close, bar after
a NULL or zero close) are never written, so the stored pair stays as it was.

At scale the recent mode is the common one and touches eleven rows per
series: those are found with a top-n that Spark cuts down inside each map
task, and written back with a join to all bars outside the full mode. Only never-loaded series are shuffled in full.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barsmith.functions.numeric import change_pair
from barsmith.operators.catalog import is_active
from barsmith.operators.ordering import asc_order, desc_order, month_key, sum_before, top_n_per_series, with_series_order
from barsmith.schemas import BAR_COLUMNS
from barsmith.sources.tables import new_table_path, write_and_reload

# Newest rows that an incremental refresh reads of each series; fixed, not a load depth. All but the oldest are written.
REFRESH_READ = 11

CHANGE_OUT = ["record_id", "series_id", "ts", "close_change", "close_change_pct"]


def _keyed(bars: DataFrame) -> DataFrame:
    return bars.where(F.col("series_id").isNotNull())


def bar_row_number(bars: DataFrame) -> DataFrame:
    """Each series' bars numbered oldest-first (rn_asc) and newest-first (rn_desc)."""
    return with_series_order(bars).select("record_id", "series_id", "ts", "rn_asc", "rn_desc")


def prev_close(bars: DataFrame) -> DataFrame:
    """Every bar with the close of the bar just before it in its series."""
    return with_series_order(bars).select("record_id", "series_id", "ts", "close", "prev_close")


def _with_changes(df: DataFrame, prev_col: str = "prev_close") -> DataFrame:
    change, pct = change_pair(F.col("close"), F.col(prev_col))
    return df.withColumn("close_change", change).withColumn("close_change_pct", pct)


def close_change_values(bars: DataFrame) -> DataFrame:
    """Change and percentage change of every bar against its predecessor, 6 decimals."""
    return _with_changes(with_series_order(bars)).select(*CHANGE_OUT)


def _defined(df: DataFrame) -> DataFrame:
    return df.where(F.col("close_change").isNotNull() & F.col("close_change_pct").isNotNull())


def close_change_full(bars: DataFrame) -> DataFrame:
    """Changes over the whole history, only bars where both values are defined."""
    return _defined(close_change_values(bars))


def refresh_tail(bars: DataFrame) -> DataFrame:
    """The eleven newest bars of each series; rn 1 is the newest."""
    return (top_n_per_series(_keyed(bars).select("record_id", "series_id", "ts", "close"),
                             REFRESH_READ, desc_order())
            .select("record_id", "series_id", "ts", "close", F.col("rn").cast("int").alias("rn")))


def close_change_recent(bars: DataFrame) -> DataFrame:
    """Changes of each series' ten newest bars, computed among its eleven newest only."""
    tail = refresh_tail(bars)
    w = Window.partitionBy("series_id").orderBy(*asc_order())
    return _defined(_with_changes(tail.withColumn("prev_close", F.lag("close").over(w)))).select(*CHANGE_OUT)


def series_semi_join(series: DataFrame, bars: DataFrame) -> DataFrame:
    """Bars of active catalog series, each once, all columns unchanged."""
    ids = series.where(is_active(series)).select("series_id").distinct()
    return bars.join(ids, "series_id", "left_semi").select(*BAR_COLUMNS)


def bars_ordered(bars: DataFrame) -> DataFrame:
    """Bars in (series_id, ts with NULL first, record_id) order with pos = 1, 2, ...

    pos is the series' offset (rows of all smaller series ids) plus the row
    number within the series, so no single task has to order the whole table.
    The offsets come from one count per series.
    """
    counts = _keyed(bars).groupBy("series_id").agg(F.count(F.lit(1)).alias("_n"))
    offsets = sum_before(counts, ["series_id"], F.col("_n"), "_off")
    ordered = with_series_order(bars)
    return (ordered.join(offsets, "series_id")
            .select("record_id", "series_id", "ts", "close",
                    (F.col("_off") + F.col("rn_asc")).cast("long").alias("pos")))


def _with_pairs(ordered: DataFrame) -> DataFrame:
    """Bars with the change against ``prev_close``, or with their stored pair where it is undefined."""
    change, pct = change_pair(F.col("close"), F.col("prev_close"))
    defined = change.isNotNull() & pct.isNotNull()
    return ordered.withColumns({
        "close_change": F.when(defined, change).otherwise(F.col("close_change")),
        "close_change_pct": F.when(defined, pct).otherwise(F.col("close_change_pct"))})


def changes_around(bars: DataFrame, touched: DataFrame) -> DataFrame:
    """The bars whose change may be outdated after a write into the months ``touched`` (series_id, month).

    These are the bars of the touched months and the first bar after each; they come back with their
    changes recomputed. No other bar is shuffled: the close before a month's first bar comes from a
    summary with one row per series and month, which combines inside each map task.
    """
    keyed = _keyed(bars).withColumn("month", month_key(F.col("ts")))
    order = F.struct("ts", "record_id")
    months = keyed.groupBy("series_id", "month").agg(F.max_by("close", order).alias("_last"),
                                                     F.min_by("record_id", order).alias("_first"))
    by_month = Window.partitionBy("series_id").orderBy("month")
    marks = (months.join(touched.withColumn("_touched", F.lit(True)), ["series_id", "month"], "left")
             .select("series_id", "month", "_first", F.coalesce("_touched", F.lit(False)).alias("_touched"),
                     F.lag("_last").over(by_month).alias("_before"),
                     F.lag("_touched", 1, False).over(by_month).alias("_follows"))
             .where(F.col("_touched") | F.col("_follows")))
    in_month = Window.partitionBy("series_id", "month").orderBy(*asc_order())
    return _with_pairs(
        keyed.join(marks, ["series_id", "month"])
        .where(F.col("_touched") | (F.col("record_id") == F.col("_first")))
        .withColumn("prev_close", F.when(F.row_number().over(in_month) == 1, F.col("_before"))
                    .otherwise(F.lag("close").over(in_month)))).select(*bars.columns)


def refresh_modes(series: DataFrame) -> DataFrame:
    """Active series and their refresh mode: 'full' when never loaded, else 'recent'."""
    return (series.where(is_active(series))
            .select("series_id", F.when(F.col("last_success").isNull(), F.lit("full"))
                    .otherwise(F.lit("recent")).alias("mode"))
            .distinct())


def _full_rows(bars: DataFrame, modes: DataFrame) -> DataFrame:
    ids = modes.where(F.col("mode") == "full").select("series_id")
    return _with_changes(with_series_order(bars.join(ids, "series_id", "left_semi")))


def _recent_changes(bars: DataFrame, modes: DataFrame) -> DataFrame:
    ids = modes.where(F.col("mode") == "recent").select("series_id")
    return close_change_recent(bars.join(ids, "series_id", "left_semi"))


def changes_refresh(series: DataFrame, bars: DataFrame) -> DataFrame:
    """The close-change updates of one run, with the mode that produced each."""
    modes = refresh_modes(series)
    full = _defined(_full_rows(bars, modes)).select(*CHANGE_OUT).withColumn("mode", F.lit("full"))
    recent = _recent_changes(bars, modes).withColumn("mode", F.lit("recent"))
    return full.unionByName(recent)


def changes_apply(series: DataFrame, bars: DataFrame) -> DataFrame:
    """The whole bars table with this run's refreshed changes written in.

    Rows of never-loaded active series are recomputed in one pass over their
    history. All other rows are read once: those of active series take their (at
    most ten) recomputed pairs through a join, the rest pass through untouched. Where a bar's change is
    undefined, its stored pair stays.
    """
    modes = refresh_modes(series)
    full_ids = modes.where(F.col("mode") == "full").select("series_id")

    # At most ten rows per series, written once: Spark then knows their size when it joins them.
    updates = write_and_reload(
        _recent_changes(bars, modes).select("series_id", "record_id", F.col("close_change").alias("_new_cc"),
                                            F.col("close_change_pct").alias("_new_ccp"), F.lit(True).alias("_hit")),
        new_table_path(bars.sparkSession, "recent_changes"))
    others = (bars.join(full_ids, "series_id", "left_anti")
              .join(updates, ["series_id", "record_id"], "left")
              .withColumn("close_change", F.when(F.col("_hit"), F.col("_new_cc")).otherwise(F.col("close_change")))
              .withColumn("close_change_pct",
                          F.when(F.col("_hit"), F.col("_new_ccp")).otherwise(F.col("close_change_pct")))
              .select(*BAR_COLUMNS))
    return _recomputed(bars, full_ids).unionByName(others)


def refreshed(bars: DataFrame, series_ids: DataFrame) -> DataFrame:
    """The whole bars table with the changes of some series recomputed over their whole history."""
    return _recomputed(bars, series_ids).unionByName(bars.join(series_ids, "series_id", "left_anti").select(*BAR_COLUMNS))


def _recomputed(bars: DataFrame, series_ids: DataFrame) -> DataFrame:
    return _with_pairs(with_series_order(bars.join(series_ids, "series_id", "left_semi"))).select(*BAR_COLUMNS)
