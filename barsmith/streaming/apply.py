"""What the continuous bar loads do with a micro-batch.

Delivered bars are upserted, and close changes are brought up to date: over the whole history of a
series that the load meets for the first time, and around the written bars of all others. Both give the
same bars as one upsert of everything delivered, followed by a full refresh of the series that received
rows, however the deliveries were split.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StringType, StructField, StructType, TimestampNTZType

from barsmith.functions.ids import key_id, run_time, ts_text
from barsmith.operators.catalog import mark_success
from barsmith.operators.changes import changes_around
from barsmith.operators.ordering import month_key
from barsmith.operators.upsert import bars_upsert
from barsmith.schemas import BAR_COLUMNS, BARS, CHANGE_COLUMNS, PRICE_COLUMNS, SERIES
from barsmith.sources.tables import new_table_path, write_and_reload
from barsmith.streaming.staging import StagedLoad

# A delivered bar. Of the versions of one bar the last by (fetched_at, seq) is valid.
DELIVERY = StructType(
    [StructField("series_id", LongType()), StructField("ts", TimestampNTZType())]
    + [StructField(c, DoubleType()) for c in PRICE_COLUMNS]
    + [StructField("fetched_at", TimestampNTZType()), StructField("seq", LongType())])

# Bars as a load wrote them, with the changes stored before the load: where a change is undefined, these stay.
LOADED_BARS = StructType([*BARS.fields, *[StructField(f"stored_{c}", DoubleType()) for c in CHANGE_COLUMNS]])

FETCH_LOG = StructType(
    [StructField("log_id", StringType()), StructField("series_id", StringType()),
     StructField("fetched_at", TimestampNTZType()), StructField("status", StringType()),
     StructField("message", StringType()), StructField("created_at", TimestampNTZType())])


@dataclass
class LoadedTables:
    """The tables after a call of a continuous load."""

    bars: DataFrame
    series: DataFrame
    run_log: DataFrame


def bar_step(load: StagedLoad, bars: DataFrame, run_ts: dt.datetime):
    """The apply step that folds delivered bars into ``bars``, the table stored before the load."""
    order = F.struct("fetched_at", "seq")

    def apply(rows: DataFrame, version: int) -> None:
        latest = (rows.groupBy("series_id", "ts").agg(F.max_by(F.struct(*PRICE_COLUMNS, "fetched_at", "seq"), order).alias("_row"))
                  .select("series_id", "ts", "_row.*"))
        earlier = (load.versions("deliveries", DELIVERY).join(latest.select("series_id", "ts"), ["series_id", "ts"], "left_semi")
                   .groupBy("series_id", "ts").agg(F.max(order).alias("_earlier")))
        batch = load.append(latest.join(earlier, ["series_id", "ts"], "left")
                            .where(F.col("_earlier").isNull() | (order > F.col("_earlier"))).drop("_earlier"),
                            "deliveries", version)
        if batch.isEmpty():
            return

        known = (load.versions("bars", LOADED_BARS).join(batch.select("series_id"), "series_id", "left_semi")
                 .select("series_id").distinct())
        kept = [F.col(f"stored_{c}").alias(c) for c in CHANGE_COLUMNS]
        history = loaded_over(bars, load.newest("bars", LOADED_BARS, ["record_id"]), kept).join(
            batch.select("series_id"), "series_id", "left_semi")
        upserted = bars_upsert(history, batch.withColumns({c: F.lit(None).cast("double") for c in CHANGE_COLUMNS}), run_ts)
        months = batch.select("series_id", month_key(F.col("ts")).alias("month")).unionByName(
            upserted.join(known, "series_id", "left_anti").select("series_id", month_key(F.col("ts")).alias("month")))
        upserted = upserted.withColumns({f"stored_{c}": F.col(c) for c in CHANGE_COLUMNS})
        load.append(changes_around(upserted, months.distinct()), "bars", version)

    return apply


def loaded_over(bars: DataFrame, loaded: DataFrame, changes: list) -> DataFrame:
    """``bars`` with the rows that a load wrote in place of the stored ones, or added to them."""
    others = [c for c in BAR_COLUMNS if c not in CHANGE_COLUMNS]
    return (bars.select(*BAR_COLUMNS).join(loaded.select("record_id"), "record_id", "left_anti")
            .unionByName(loaded.select(*others, *changes)).select(*BAR_COLUMNS))


def log_fetches(load: StagedLoad, run_ts: dt.datetime) -> DataFrame:
    """Append one line for each fetch and series that isn't logged yet; returns the whole log.

    Called when all that has landed is applied, so a fetch counts in full, however its rows were split
    into files and micro-batches. Repeated copies of a row count once. Rows of a fetch that land after
    it was logged are loaded, but don't change its line.
    """
    ts = run_time(run_ts)
    fetches = (load.staged().groupBy("series_id", "fetched_at").agg(F.count_distinct("seq").alias("n"))
               .select(key_id(F.lit("fetch"), F.col("series_id"), ts_text(F.col("fetched_at"))).alias("log_id"),
                       F.col("series_id").cast("string").alias("series_id"), "fetched_at", F.lit("SUCCESS").alias("status"),
                       F.format_string("Inserted %d rows", F.col("n")).alias("message"), ts.alias("created_at")))
    logged = load.read("run_log", FETCH_LOG)
    fetches.join(logged.select("log_id"), "log_id", "left_anti").write.mode("append").parquet(f"{load.root}/run_log")
    return load.read("run_log", FETCH_LOG)


def run_bar_load(spark: SparkSession, stream: DataFrame, state_root: str, series: DataFrame, bars: DataFrame,
                 run_ts: dt.datetime) -> LoadedTables:
    """Load everything that has landed and return the tables as they are then.

    ``stream`` holds delivered bars. ``series`` and ``bars`` are the tables stored before the load began.
    """
    load = StagedLoad(spark, state_root, DELIVERY)
    load.follow(stream, bar_step(load, bars, run_ts))
    log = log_fetches(load, run_ts)
    succeeded = log.where(F.col("created_at") == run_time(run_ts)).select(F.col("series_id").cast("long")).distinct()
    stamped = write_and_reload(mark_success(series.select(*SERIES.names), succeeded, run_ts),
                               new_table_path(spark, "series"), "series")
    loaded = load.newest("bars", LOADED_BARS, ["record_id"])
    return LoadedTables(loaded_over(bars, loaded, [F.col(c) for c in CHANGE_COLUMNS]), stamped, log)
