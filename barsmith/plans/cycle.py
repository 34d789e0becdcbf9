"""Whole load runs: plan, ingest, upsert, refresh changes, stamp, log.

One run covers every active series at once as a handful of DataFrame jobs.
Table states are never updated in place: each run writes new folders for the
bars, the catalog and its log rows, in this order, so a crash at any point
leaves the previous state readable and a rerun reproduces the same result
(ids are derived from keys, times from ``run_ts``).

1. bars: upsert of the combined batch, written once, then the change refresh
   for all active series with the modes of the catalog as it was before the run;
   Only rows of series with a successful attempt are loaded;
2. catalog: ``last_success`` stamped for these series;
3. run log: the run's lines appended, keyed so a rerun adds nothing.

A series that delivers nothing, or whose source is unknown, only affects its
own log lines; the other series load as usual.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barsmith.operators.catalog import DEFAULT_RUN_TS, mark_success
from barsmith.operators.changes import changes_apply
from barsmith.operators.runlog import append_run_log, run_log_rows, run_outcomes
from barsmith.operators.ticks import bars_from_ticks
from barsmith.operators.upsert import batch_collapse, bars_upsert, load_counts, upsert_for_refresh
from barsmith.schemas import CHANGE_COLUMNS
from barsmith.sources.adapters import multi_source_ingest
from barsmith.sources.tables import write_and_reload, write_bars


@dataclass
class RunResult:
    """New table states written by a run."""

    bars: DataFrame
    series: DataFrame
    run_log: DataFrame
    bars_path: str
    series_path: str
    run_log_path: str


def attempts_from_counts(counts: DataFrame) -> DataFrame:
    """Delivery attempts when no attempt table exists: attempt 1 delivered the submitted rows."""
    return counts.select("series_id", F.lit(1).cast("int").alias("attempt"),
                         F.col("n_submitted").alias("n_rows"),
                         F.lit(None).cast("string").alias("error"))


def refreshed_bars(series: DataFrame, bars: DataFrame, batch: DataFrame, work: str,
                   run_ts: dt.datetime = DEFAULT_RUN_TS) -> DataFrame:
    """Bars after upserting ``batch`` and refreshing changes; the upsert is written under ``work``."""
    collapsed = write_and_reload(batch_collapse(batch), f"{work}/collapsed")
    return changes_apply(series, upsert_for_refresh(bars, collapsed, f"{work}/upserted", run_ts))


def ingest_run(spark: SparkSession, series: DataFrame, bars: DataFrame, landed: dict[str, DataFrame],
               out_root: str, attempts: DataFrame | None = None,
               run_ts: dt.datetime = DEFAULT_RUN_TS, existing_log: DataFrame | None = None,
               run_log_path: str | None = None) -> RunResult:
    """One whole load run; new table states are written under ``out_root``.

    ``attempts`` lists the run's delivery attempts per series. Without it,
    attempt 1 of each series delivered the rows it submitted, and a series
    without rows failed every attempt.
    """
    batch, outcomes = _delivered(series, landed, attempts, out_root)
    new_bars = write_bars(refreshed_bars(series, bars, batch, out_root, run_ts), f"{out_root}/bars")
    new_series, log, log_path = _stamp_and_log(series, outcomes, out_root, run_ts, existing_log, run_log_path)
    return RunResult(new_bars, new_series, log, f"{out_root}/bars", f"{out_root}/series", log_path)


def _delivered(series: DataFrame, landed: dict[str, DataFrame], attempts: DataFrame | None,
               out_root: str) -> tuple[DataFrame, DataFrame]:
    """The batch rows of series with a successful attempt, and every series' outcome lines.

    A success line names the number of rows that the series submits to the upsert. Without recorded
    attempts, all landed rows count as delivered.
    """
    batch = write_and_reload(multi_source_ingest(series, landed), f"{out_root}/batch")
    submitted = load_counts(batch)
    outcomes = run_outcomes(series, attempts_from_counts(submitted) if attempts is None else attempts)
    success = F.col("status") == F.lit("SUCCESS")
    inserted = F.format_string("Inserted %d rows", F.coalesce("n_submitted", F.lit(0)))
    outcomes = write_and_reload(
        outcomes.join(submitted, "series_id", "left").withColumn("message", F.when(success, inserted).otherwise(F.col("message")))
        .drop("n_submitted"), f"{out_root}/outcomes")
    if attempts is None:
        return batch, outcomes
    return batch.join(outcomes.where(success).select("series_id").distinct(), "series_id", "left_semi"), outcomes


def _stamp_and_log(series: DataFrame, outcomes: DataFrame, out_root: str, run_ts: dt.datetime,
                   existing_log: DataFrame | None, run_log_path: str | None) -> tuple[DataFrame, DataFrame, str]:
    """Catalog stamp and run log of a run whose bars are already written."""
    succeeded = outcomes.where(F.col("status") == F.lit("SUCCESS")).select("series_id")
    new_series = write_and_reload(mark_success(series, succeeded, run_ts), f"{out_root}/series", "series")
    log_path = run_log_path or f"{out_root}/run_log"
    log = append_run_log(run_log_rows(outcomes, run_ts), existing_log, log_path, run_ts)
    return new_series, log, log_path


def ingest_cycle_bars(spark: SparkSession, series: DataFrame, bars: DataFrame, feed_bars: DataFrame,
                      chart_points: DataFrame, out_root: str,
                      run_ts: dt.datetime = DEFAULT_RUN_TS) -> DataFrame:
    """The bars table after one batch load run (feed and chart sources)."""
    landed = {"feed_bars": feed_bars, "chart_points": chart_points}
    return ingest_run(spark, series, bars, landed, out_root, run_ts=run_ts).bars


def tick_bars_load(spark: SparkSession, ticks: DataFrame, series: DataFrame, bars: DataFrame,
                   out_path: str, run_ts: dt.datetime = DEFAULT_RUN_TS) -> DataFrame:
    """The bars table after upserting bars built from ticks at each series' interval."""
    built = bars_from_ticks(ticks, series)
    for c in CHANGE_COLUMNS:
        built = built.withColumn(c, F.lit(None).cast("double"))
    # Written first: the upsert's size check and merge then read the built bars, not the ticks.
    built = write_and_reload(built, f"{out_path}-batch")
    return write_bars(bars_upsert(bars, built, run_ts), out_path)
