"""Fetched batches into stored bars: width check, duplicate resolution, merge.

A fetched batch is a list of records per series, six fields wide (time and
OHLCV) or eight (plus the two change values). One malformed record rejects
its series' whole batch. Records are merged one by one in list order, so for
a repeated bar time the last record's prices win while the change values of
the first insert stay; ``batch_collapse`` reproduces that set-wise with
``max_by``/``min_by`` over the list position ``seq``.

Stored rows take the batch's prices through a join on (series_id, ts); new
keys are those left after a semi join of the stored keys with the batch. Pass
a collapsed batch that was written and read back: Spark then knows its size in
bytes, joins a small one map-side without shuffling the stored bars, and
shuffles on the evenly spread keys for a large one.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barsmith.functions.ids import bar_record_id, run_time
from barsmith.operators.catalog import DEFAULT_RUN_TS
from barsmith.operators.joins import sized
from barsmith.schemas import BAR_COLUMNS, BATCH_COLUMNS, CHANGE_COLUMNS, PRICE_COLUMNS

VALID_WIDTHS = (6, 8)


def _bad_series(bar_batch: DataFrame) -> DataFrame:
    return (bar_batch.where(~F.col("n_fields").isin(*VALID_WIDTHS))
            .select("series_id").distinct())


def batch_normalize(bar_batch: DataFrame) -> DataFrame:
    """Accepted batch rows: series with a malformed record and rows without ts are dropped.

    Six-field records carry NULL change values whatever was delivered.
    """
    bad = sized(_bad_series(bar_batch))
    six = F.col("n_fields") == F.lit(6)
    return (bar_batch.join(bad, "series_id", "left_anti")
            .where(F.col("ts").isNotNull())
            .withColumn("close_change", F.when(~six, F.col("close_change")))
            .withColumn("close_change_pct", F.when(~six, F.col("close_change_pct")))
            .select(*BATCH_COLUMNS))


def batch_rejects(bar_batch: DataFrame) -> DataFrame:
    """Rows batch_normalize drops, with reason 'bad_width' or 'null_ts'."""
    bad = sized(_bad_series(bar_batch).withColumn("_bad", F.lit(True)))
    marked = bar_batch.join(bad, "series_id", "left")
    return (marked.where(F.col("_bad").isNotNull() | F.col("ts").isNull())
            .select("series_id", "seq",
                    F.when(F.col("_bad"), F.lit("bad_width")).otherwise(F.lit("null_ts")).alias("reason")))


def batch_collapse(batch: DataFrame) -> DataFrame:
    """One row per (series_id, ts): prices of the last record, change values of the first.

    Both ``max_by`` and ``min_by`` combine partially inside each map task, so
    a series with a long batch is not gathered on one task.
    """
    return (batch.groupBy("series_id", "ts")
            .agg(F.max_by(F.struct(*PRICE_COLUMNS), "seq").alias("_p"),
                 F.min_by(F.struct(*CHANGE_COLUMNS), "seq").alias("_c"),
                 F.count(F.lit(1)).alias("n_rows"))
            .select("series_id", "ts", *[F.col(f"_p.{c}").alias(c) for c in PRICE_COLUMNS],
                    *[F.col(f"_c.{c}").alias(c) for c in CHANGE_COLUMNS], "n_rows"))


def load_counts(batch: DataFrame) -> DataFrame:
    """Rows each series submits to the upsert (the N of 'Inserted N rows')."""
    return batch.groupBy("series_id").agg(F.count(F.lit(1)).alias("n_submitted"))


def bars_upsert(bars: DataFrame, collapsed: DataFrame,
                run_ts: dt.datetime = DEFAULT_RUN_TS) -> DataFrame:
    """The whole bars table after merging a collapsed batch.

    Matched rows take the batch's five prices, NULLs included, and keep id,
    creation time and change values. New keys become rows with an id fixed by
    (series_id, ts), created_at = run_ts and the batch's change values.
    Nothing is deleted; rows with NULL series_id or ts never match.
    """
    batch = collapsed.select("series_id", "ts", *PRICE_COLUMNS, *CHANGE_COLUMNS)
    new_cols = [F.col(f"_new_{c}") for c in PRICE_COLUMNS]
    renamed = batch.select("series_id", "ts", *[F.col(c).alias(f"_new_{c}") for c in PRICE_COLUMNS],
                           F.lit(True).alias("_hit"))
    stored = (bars.join(renamed, ["series_id", "ts"], "left")
              .select("record_id", "series_id", "ts",
                      *[F.when(F.col("_hit"), n).otherwise(F.col(c)).alias(c)
                        for c, n in zip(PRICE_COLUMNS, new_cols)],
                      *CHANGE_COLUMNS, "created_at"))
    stored_keys = (bars.select("series_id", "ts")
                   .join(batch.select("series_id", "ts"), ["series_id", "ts"], "left_semi"))
    inserted = (batch.join(stored_keys, ["series_id", "ts"], "left_anti")
                .select(bar_record_id(F.col("series_id"), F.col("ts")).alias("record_id"),
                        "series_id", "ts", *PRICE_COLUMNS, *CHANGE_COLUMNS,
                        run_time(run_ts).alias("created_at")))
    return stored.select(*BAR_COLUMNS).unionByName(inserted.select(*BAR_COLUMNS))


def upsert_for_refresh(bars: DataFrame, collapsed: DataFrame, spill_path: str,
                       run_ts: dt.datetime = DEFAULT_RUN_TS) -> DataFrame:
    """``bars_upsert`` written to ``spill_path`` once, as a change refresh reads it several times."""
    merged = bars_upsert(bars, collapsed, run_ts)
    merged.write.mode("errorifexists").parquet(spill_path)
    return merged.sparkSession.read.schema(merged.schema).parquet(spill_path)
