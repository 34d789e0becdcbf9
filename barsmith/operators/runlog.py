"""Run outcomes and the append-only run log.

Each active series gets its log lines for one run from a table of delivery
attempts: an ERROR line per failed attempt, a SUCCESS line that ends the
series, or a final FAILED line when every allowed attempt failed. A series
whose source has no adapter gets a single FAILED line.

Lines are derived as a join of each series' allowed attempt numbers
(``sequence(1, R)``) with the attempts table, never with a loop per series.
Log rows carry an id fixed by (run_ts, series, line), so writing a run twice
adds nothing.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barsmith.functions.ids import key_id, run_time, ts_text
from barsmith.operators.catalog import DEFAULT_RETRY_MAX, DEFAULT_RUN_TS, plan_with_keys
from barsmith.schemas import RUN_LOG

# Log texts, as operators and dashboards search for them.
EMPTY_BATCH_REASON = "fetch_data returned empty — no data to insert"
MAX_RETRIES_MESSAGE = "Max retries reached"
MESSAGE_LIMIT = 2000

OUTCOME_COLUMNS = ["series_id", "line", "status", "message"]


def unknown_source_message(source) -> F.Column:
    """The FAILED line of a series whose source has no adapter."""
    return F.format_string("Unknown DHC_Source '%s' — no fetcher registered", source)


def run_outcomes(series: DataFrame, attempts: DataFrame) -> DataFrame:
    """Each active series' numbered log lines for one run."""
    plan = plan_with_keys(series).select(
        "series_id", "route", "source",
        F.coalesce(F.col("retry_max"), F.lit(DEFAULT_RETRY_MAX)).alias("R"))

    unknown = plan.where(F.col("route").isNull()).select(
        "series_id", F.lit(1).alias("line"), F.lit("FAILED").alias("status"),
        unknown_source_message(F.col("source")).alias("message"))

    known = plan.where(F.col("route").isNotNull()).select("series_id", "R")
    tried = (attempts.dropDuplicates(["series_id", "attempt"])
             .join(known, "series_id")
             .where((F.col("attempt") >= 1) & (F.col("attempt") <= F.col("R"))))
    ok = (F.coalesce(F.col("n_rows"), F.lit(0)) > 0) & F.col("error").isNull()
    first_ok = (tried.where(ok).groupBy("series_id")
                .agg(F.min_by(F.struct("attempt", "n_rows"), "attempt").alias("_s"))
                .select("series_id", F.col("_s.attempt").alias("ok_attempt"),
                        F.col("_s.n_rows").alias("ok_rows")))
    per_series = known.join(first_ok, "series_id", "left")
    # Attempts tried in turn: up to the first success, else all R of them.
    last_tried = F.coalesce(F.col("ok_attempt"), F.col("R"))
    steps = (per_series.where(last_tried >= 1)
             .select("series_id", "R", "ok_attempt", "ok_rows",
                     F.explode(F.sequence(F.lit(1), last_tried)).alias("attempt"))
             .join(tried.select("series_id", "attempt", "error"), ["series_id", "attempt"], "left"))
    lines = steps.select(
        "series_id", F.col("attempt").alias("line"),
        F.when(F.col("attempt") == F.col("ok_attempt"), F.lit("SUCCESS")).otherwise(F.lit("ERROR")).alias("status"),
        F.when(F.col("attempt") == F.col("ok_attempt"),
               F.format_string("Inserted %d rows", F.col("ok_rows")))
        .otherwise(F.format_string("Attempt %d/%d: %s", F.col("attempt"), F.col("R"),
                                   F.coalesce(F.col("error"), F.lit(EMPTY_BATCH_REASON))))
        .alias("message"))
    exhausted = per_series.where(F.col("ok_attempt").isNull()).select(
        "series_id", (F.greatest(F.col("R"), F.lit(0)) + 1).alias("line"),
        F.lit("FAILED").alias("status"), F.lit(MAX_RETRIES_MESSAGE).alias("message"))
    return (unknown.unionByName(lines).unionByName(exhausted)
            .select("series_id", F.col("line").cast("int").alias("line"), "status", "message"))


def run_log_rows(outcomes: DataFrame, run_ts: dt.datetime = DEFAULT_RUN_TS) -> DataFrame:
    """Run log rows: series id as text, message cut to 2000 characters, id fixed by run and line."""
    ts = run_time(run_ts)
    return outcomes.select(
        key_id(F.lit("log"), ts_text(ts), F.col("series_id"), F.col("line")).alias("log_id"),
        F.col("series_id").cast("string").alias("series_id"),
        "status",
        F.substring(F.col("message"), 1, MESSAGE_LIMIT).alias("message"),
        ts.alias("created_at"))


def append_run_log(rows: DataFrame, existing: DataFrame | None, path: str,
                   run_ts: dt.datetime | None = None) -> DataFrame:
    """Append the rows whose log_id is not yet in ``existing`` to the run log at ``path``.

    Returns the run's rows. Appending the same run again writes nothing. With ``run_ts``, the time of
    the run that all ``rows`` belong to, only that run's part of the log is read.
    """
    cols = [f.name for f in RUN_LOG.fields]
    if existing is not None and run_ts is not None:
        existing = existing.where(F.col("created_at") == run_time(run_ts))
    new = rows if existing is None else rows.join(existing.select("log_id"), "log_id", "left_anti")
    new.select(*cols).write.mode("append").parquet(path)
    return rows.select(*cols)
