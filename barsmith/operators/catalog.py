"""Catalog operators: which series run, how they are routed, and catalog upkeep.

The catalog (``series``) is a dimension table: one row per instrument and
interval, far smaller than the bar and tick tables it describes. Operators
here are narrow projections and filters over it, plus the two catalog writes
(registering new series and stamping successful loads).
"""

from __future__ import annotations

import datetime as dt
import functools
import operator

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barsmith.functions.ids import run_time
from barsmith.functions.intervals import CHART, FEED, resolved_interval, route
from barsmith.functions.locators import DEFAULT_CHART_BASE, chart_url, export_name
from barsmith.operators.ordering import sum_before
from barsmith.schemas import SERIES_COLUMNS

DEFAULT_RUN_TS = dt.datetime(2024, 7, 1)
INITIAL_FEED_DEPTH = 2000
INCREMENTAL_DEPTH = 10
DEFAULT_RETRY_MAX = 3

# Column limits of the stored catalog, in characters.
SERIES_TEXT_LIMITS = {"name": 128, "symbol": 64, "exchange": 64, "interval": 16,
                      "currency": 100, "unit": 100, "note": 256, "source": 32}
SERIES_REQUIRED = ["name", "symbol", "exchange", "interval"]
NATURAL_KEY = ["symbol", "exchange", "interval"]


def is_active(series: DataFrame) -> Column:
    """True only for is_active = true; NULL counts as inactive."""
    return F.coalesce(series["is_active"], F.lit(False))


def active_series(series: DataFrame) -> DataFrame:
    """Active series with the seven columns a load run reads, values untouched."""
    return (series.where(is_active(series))
            .select("series_id", "symbol", "exchange", "interval", "last_success",
                    "retry_max", "source"))


def source_route(series: DataFrame) -> DataFrame:
    """Every catalog row with the source adapter that serves it (NULL = unknown source)."""
    return series.select("series_id", "source", route(F.col("source")).alias("route"))


def interval_resolve(series: DataFrame) -> DataFrame:
    """Routed series with the interval code their source understands."""
    routed = series.select("series_id", "interval", route(F.col("source")).alias("route"))
    return (routed.where(F.col("route").isNotNull())
            .select("series_id", "route", "interval",
                    resolved_interval(F.col("route"), F.col("interval")).alias("resolved_interval")))


def plan_with_keys(series: DataFrame, initial_depth: int = INITIAL_FEED_DEPTH,
                   incremental_depth: int = INCREMENTAL_DEPTH) -> DataFrame:
    """Active series with route, resolved interval, load mode, load depth and the columns that
    adapters and the run log need.

    mode depends only on whether last_success is NULL. n_bars is NULL for an
    unknown route and for a first chart load (every point is read).
    """
    r = route(F.col("source"))
    initial = F.col("last_success").isNull()
    n_bars = (F.when(r == F.lit(FEED), F.when(initial, F.lit(initial_depth)).otherwise(F.lit(incremental_depth)))
              .when(r == F.lit(CHART), F.when(~initial, F.lit(incremental_depth))))
    return (series.where(is_active(series))
            .select("series_id",
                    r.alias("route"),
                    resolved_interval(r, F.col("interval")).alias("resolved_interval"),
                    F.when(initial, F.lit("initial")).otherwise(F.lit("incremental")).alias("mode"),
                    n_bars.cast("int").alias("n_bars"),
                    "symbol", "exchange", "retry_max", "source", "last_success"))


def load_plan(series: DataFrame, initial_depth: int = INITIAL_FEED_DEPTH,
              incremental_depth: int = INCREMENTAL_DEPTH) -> DataFrame:
    """Active series with route, resolved interval, load mode and load depth."""
    return plan_with_keys(series, initial_depth, incremental_depth).select(
        "series_id", "route", "resolved_interval", "mode", "n_bars")


def key_text(c: Column) -> Column:
    """Comparison form of a natural-key part: case-insensitive, trailing spaces ignored."""
    return F.lower(F.rtrim(c))


def series_register(series: DataFrame, feed_bars: DataFrame,
                    run_ts: dt.datetime = DEFAULT_RUN_TS) -> DataFrame:
    """New catalog rows for feed instrument keys the catalog lacks.

    Keys compare case-insensitively and ignoring trailing spaces. Requests
    that are equal under that rule count once, as the smallest in binary
    order. New ids continue from the largest catalog id in binary key order.
    """
    nk = [key_text(F.col(c)).alias(f"_k_{c}") for c in NATURAL_KEY]
    requests = feed_bars.select(*NATURAL_KEY).distinct().select(*NATURAL_KEY, *nk)
    keys = [f"_k_{c}" for c in NATURAL_KEY]
    known = series.select(*[key_text(F.col(c)).alias(f"_k_{c}") for c in NATURAL_KEY]).distinct()
    first = (requests.groupBy(*keys)
             .agg(F.min(F.struct(*NATURAL_KEY)).alias("_req"))
             .join(known, keys, "left_anti")
             .select("_req.*"))
    # The largest catalog id is one number; new ids continue from it.
    base = series.agg(F.max("series_id")).first()[0] or 0
    return (sum_before(first, NATURAL_KEY, F.lit(1), "_before")
            .select((F.lit(base + 1) + F.col("_before")).cast("long").alias("series_id"),
                    F.col("symbol").alias("name"),
                    *NATURAL_KEY,
                    F.lit(True).alias("is_active"),
                    F.lit(DEFAULT_RETRY_MAX).cast("int").alias("retry_max"),
                    run_time(run_ts).alias("created_at")))


def register_into(series: DataFrame, new_rows: DataFrame) -> DataFrame:
    """The catalog with registered rows appended; omitted columns are NULL."""
    return series.unionByName(new_rows, allowMissingColumns=True).select(*SERIES_COLUMNS)


def constraint_audit(series: DataFrame, bars: DataFrame) -> DataFrame:
    """One row per (table, row, rule) broken by the stored catalog and bars."""
    too_long = [F.coalesce(F.length(c) > F.lit(n), F.lit(False)) for c, n in SERIES_TEXT_LIMITS.items()]
    broken = [
        ("series", "not_null", series.where(F.greatest(*[F.col(c).isNull() for c in SERIES_REQUIRED]))),
        ("series", "too_long", series.where(F.greatest(*too_long))),
        ("series", "duplicate_key", _sharing(series, *[key_text(F.col(c)) for c in NATURAL_KEY])),
        ("series", "duplicate_id", _sharing(series, F.col("series_id"))),
        ("bars", "not_null", bars.where(F.col("record_id").isNull())),
        ("bars", "duplicate_key", _sharing(bars, F.col("series_id"), F.col("ts"))),
        ("bars", "duplicate_id", _sharing(bars.where(F.col("record_id").isNotNull()), F.col("record_id"))),
    ]
    ids = {"series": "series_id", "bars": "record_id"}
    return functools.reduce(DataFrame.unionByName, [
        rows.select(F.lit(table).alias("table_name"), F.col(ids[table]).cast("string").alias("row_id"),
                    F.lit(rule).alias("rule")) for table, rule, rows in broken])


def _sharing(df: DataFrame, *keys: Column) -> DataFrame:
    """Rows of ``df`` that have all ``keys`` in common with another row; NULL equals NULL.

    Keys are counted, which combines inside each map task, and only those found twice are looked up.
    """
    names = [f"_key_{i}" for i in range(len(keys))]
    rows = df.select("*", *[k.alias(n) for k, n in zip(keys, names)])
    twice = (rows.groupBy(*names).agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > 1)
             .select(*[F.col(n).alias(f"{n}_twice") for n in names]))
    same = functools.reduce(operator.and_, [F.col(n).eqNullSafe(F.col(f"{n}_twice")) for n in names])
    return rows.join(twice, same, "left_semi").drop(*names)


def series_locators(series: DataFrame, base: str = DEFAULT_CHART_BASE) -> DataFrame:
    """Every series' chart page address and CSV export name."""
    return series.select("series_id", chart_url(F.col("symbol"), base).alias("url"),
                         export_name(F.col("symbol")).alias("export_name"))


def mark_success(series: DataFrame, succeeded: DataFrame,
                 run_ts: dt.datetime = DEFAULT_RUN_TS) -> DataFrame:
    """The whole catalog with last_success set to run_ts for the ``succeeded`` series ids."""
    ok = succeeded.select("series_id").distinct().withColumn("_ok", F.lit(True))
    return (series.join(ok, "series_id", "left")
            .withColumn("last_success",
                        F.when(F.col("_ok"), run_time(run_ts))
                        .otherwise(F.col("last_success")))
            .select(*SERIES_COLUMNS))
