"""Continuous chart load: landed chart captures upserted into bars as they arrive.

Capture files are read as a file stream with the declared schema. Every point that is drawn and parses
becomes a delivered bar of each active chart-routed series that reads the capture, with no depth cut; of
two points with one date the later position is valid. Points that fail a check go to a quarantine table
with their reason, through a stream of their own.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from barsmith.functions.locators import DEFAULT_CHART_BASE
from barsmith.operators.catalog import DEFAULT_RUN_TS
from barsmith.schemas import CHART_POINTS
from barsmith.sources.chart import chart_deliveries, chart_point_rejects
from barsmith.streaming.apply import LoadedTables, run_bar_load
from barsmith.streaming.staging import landed_files

def quarantine_points(spark: SparkSession, landing_dir: str, root: str,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """Append the unusable points of newly landed captures to ``rejects`` under ``root``; returns them all."""
    rejects = chart_point_rejects(landed_files(spark, landing_dir, CHART_POINTS, max_files_per_trigger))
    (rejects.writeStream.format("parquet").option("checkpointLocation", f"{root}/rejects_checkpoint")
     .trigger(availableNow=True).start(f"{root}/rejects").awaitTermination())
    return spark.read.schema(rejects.schema).parquet(f"{root}/rejects")


def run_chart_load(spark: SparkSession, landing_dir: str, state_root: str, series: DataFrame,
                   bars: DataFrame, run_ts: dt.datetime = DEFAULT_RUN_TS, base: str = DEFAULT_CHART_BASE,
                   max_files_per_trigger: int | None = None) -> LoadedTables:
    """Load every landed capture file not loaded yet; call it again whenever more have landed or after a stop."""
    quarantine_points(spark, landing_dir, state_root)
    stream = chart_deliveries(series, landed_files(spark, landing_dir, CHART_POINTS, max_files_per_trigger), base)
    return run_bar_load(spark, stream, state_root, series, bars, run_ts)
