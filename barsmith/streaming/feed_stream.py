"""Continuous feed load: landed feed files upserted into bars as they arrive.

Feed files are read as a file stream with the declared schema, typed (non-finite values become NULL,
rows without a bar time are dropped) and matched to every active feed-routed series with the same exact
key. There is no depth cut: a bar that arrives late is still loaded, and of a bar's versions the one
fetched last is valid, in whatever order they land.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from barsmith.operators.catalog import DEFAULT_RUN_TS
from barsmith.schemas import FEED_BARS
from barsmith.sources.feed import feed_deliveries
from barsmith.streaming.apply import LoadedTables, run_bar_load
from barsmith.streaming.staging import landed_files


def run_feed_load(spark: SparkSession, landing_dir: str, state_root: str, series: DataFrame,
                  bars: DataFrame, run_ts: dt.datetime = DEFAULT_RUN_TS,
                  max_files_per_trigger: int | None = None) -> LoadedTables:
    """Load every landed feed file not loaded yet; call it again whenever more have landed or after a stop."""
    stream = feed_deliveries(series, landed_files(spark, landing_dir, FEED_BARS, max_files_per_trigger))
    return run_bar_load(spark, stream, state_root, series, bars, run_ts)
