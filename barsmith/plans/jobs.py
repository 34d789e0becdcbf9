"""Runnable jobs: each reads the tables of a folder and returns one result.

Every job takes ``(spark, tables_dir)``, where ``tables_dir`` holds the
stored and landed tables as ``<name>.parquet`` folders, reads them with their
declared schemas and returns the result DataFrame. Jobs that write a table
write it to a fresh folder under the session's shared checkpoint directory and
return the table read back from there.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from barsmith.operators import (catalog, changes, export, history, merge, monitoring, reconcile, report, runlog, summaries,
                                ticks, upsert)
from barsmith.operators import report_changes as changed_report
from barsmith.plans import cycle
from barsmith.sources import adapters, chart, feed
from barsmith.sources.tables import new_table_path, read_path, read_table, table_path, write_and_reload, write_bars
from barsmith.streaming import chart_stream, feed_stream, tick_stream
from barsmith.streaming.apply import LoadedTables


def _t(spark: SparkSession, tables_dir: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, tables_dir, n) for n in names]


# Catalog


def active_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Active catalog series with the seven columns a load run reads."""
    return catalog.active_series(*_t(spark, tables_dir, "series"))


def source_route(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Source adapter of every catalog series."""
    return catalog.source_route(*_t(spark, tables_dir, "series"))


def interval_resolve(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Interval code each routed series' source understands."""
    return catalog.interval_resolve(*_t(spark, tables_dir, "series"))


def load_plan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load mode and depth of every active series."""
    return catalog.load_plan(*_t(spark, tables_dir, "series"))


def series_register(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Register feed keys missing from the catalog; the extended catalog is written."""
    series, feed_bars = _t(spark, tables_dir, "series", "feed_bars")
    new_rows = write_and_reload(catalog.series_register(series, feed_bars),
                                new_table_path(spark, "series_register"))
    write_and_reload(catalog.register_into(series, new_rows), new_table_path(spark, "series"), "series")
    return new_rows


def constraint_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Catalog and bar rows breaking the stored tables' rules."""
    return catalog.constraint_audit(*_t(spark, tables_dir, "series", "bars"))


def series_locators(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Chart page address and CSV export name of every series."""
    return catalog.series_locators(*_t(spark, tables_dir, "series"))


def mark_success(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The catalog with last_success stamped for series that succeeded in this run."""
    series, attempts = _t(spark, tables_dir, "series", "attempts")
    outcomes = runlog.run_outcomes(series, attempts)
    ok = outcomes.where("status = 'SUCCESS'").select("series_id")
    return write_and_reload(catalog.mark_success(series, ok), new_table_path(spark, "series"), "series")


# Bars: order, changes


def bar_row_number(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each series' bars numbered oldest-first and newest-first."""
    return changes.bar_row_number(*_t(spark, tables_dir, "bars"))


def prev_close(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every bar with the close of the bar before it in its series, whatever the gap."""
    return changes.prev_close(*_t(spark, tables_dir, "bars"))


def close_change_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Change and percentage change of every bar against its predecessor, 6 decimals."""
    return changes.close_change_values(*_t(spark, tables_dir, "bars"))


def close_change_full(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Changes over each series' whole history where both values are defined."""
    return changes.close_change_full(*_t(spark, tables_dir, "bars"))


def close_change_recent(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Changes of each series' ten newest bars, read among its eleven newest."""
    return changes.close_change_recent(*_t(spark, tables_dir, "bars"))


def refresh_tail(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The eleven newest bars of each series, the window an incremental refresh reads."""
    return changes.refresh_tail(*_t(spark, tables_dir, "bars"))


def changes_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One run's change updates: full history for never-loaded series, ten newest otherwise."""
    return changes.changes_refresh(*_t(spark, tables_dir, "series", "bars"))


def changes_apply(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bars with this run's refreshed changes, written as a new bars table."""
    out = changes.changes_apply(*_t(spark, tables_dir, "series", "bars"))
    return write_bars(out, new_table_path(spark, "bars"))


def series_semi_join(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bars of the series that are active in the catalog."""
    return changes.series_semi_join(*_t(spark, tables_dir, "series", "bars"))


def bars_ordered(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bars in series-then-time order with their position."""
    return changes.bars_ordered(*_t(spark, tables_dir, "bars"))


# Batches and upsert


def batch_normalize(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accepted batch rows; the rejected ones are written to a quarantine table."""
    (bar_batch,) = _t(spark, tables_dir, "bar_batch")
    write_and_reload(upsert.batch_rejects(bar_batch), new_table_path(spark, "batch_rejects"))
    return upsert.batch_normalize(bar_batch)


def batch_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fetched batch rows the width and time checks drop, with the reason."""
    return upsert.batch_rejects(*_t(spark, tables_dir, "bar_batch"))


def batch_collapse(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Repeated bar times in a fetched batch resolved: last prices, first change values."""
    return upsert.batch_collapse(upsert.batch_normalize(*_t(spark, tables_dir, "bar_batch")))


def load_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows each series submits to the upsert, as its run log reports them."""
    return upsert.load_counts(upsert.batch_normalize(*_t(spark, tables_dir, "bar_batch")))


def bars_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bars after merging the fetched batch, written as a new bars table.

    The accepted batch and the rows each series submitted (its load count)
    are written beside it.
    """
    bars, bar_batch = _t(spark, tables_dir, "bars", "bar_batch")
    batch = write_and_reload(upsert.batch_normalize(bar_batch), new_table_path(spark, "bar_batch"))
    write_and_reload(upsert.load_counts(batch), new_table_path(spark, "load_counts"))
    collapsed = write_and_reload(upsert.batch_collapse(batch), new_table_path(spark, "collapsed_batch"))
    merged = upsert.bars_upsert(bars, collapsed)
    return write_bars(merged, new_table_path(spark, "bars"))


# Ticks and reports


def bars_from_ticks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """OHLCV bars built from trades at each series' own interval."""
    return ticks.bars_from_ticks(*_t(spark, tables_dir, "ticks", "series"))


def interval_bars(spark: SparkSession, tables_dir: str) -> DataFrame:
    """OHLCV bars of every catalog series at all 13 feed intervals, from one pass over the trades."""
    return ticks.interval_bars(*_t(spark, tables_dir, "ticks", "series"))


def tick_bars_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bars built from ticks upserted into the stored bars; written as a new bars table."""
    t, series, bars = _t(spark, tables_dir, "ticks", "series", "bars")
    return cycle.tick_bars_load(spark, t, series, bars, new_table_path(spark, "bars"))


def daily_close_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each catalog series' daily close from ticks, day-on-day change and value in baht."""
    return report.daily_close_report(*_t(spark, tables_dir, "series", "ticks"))


def series_bars_join(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every catalog series with each of its bars; series without bars appear once."""
    return report.series_bars_join(*_t(spark, tables_dir, "series", "bars"))


def fx_rate_join(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each catalog-bar row with the rate series' close of the same calendar date."""
    return report.fx_rate_join(*_t(spark, tables_dir, "series", "bars"))


def calendar_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Calendar date and first day of the month of every bar."""
    return report.calendar_keys(*_t(spark, tables_dir, "bars"))


def price_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The report, also registered as the temporary view ``report``."""
    return report.register_report(*_t(spark, tables_dir, "series", "bars"))


def report_daily_fx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The report with one USD/THB rate per day, so that no bar appears twice."""
    return report.report_daily_fx(*_t(spark, tables_dir, "series", "bars"))


def report_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The rows of the report with daily rates that one load run adds, changes or removes."""
    series, bars = _t(spark, tables_dir, "series", "bars")
    return changed_report.report_changes(series, bars, ingest_cycle_bars(spark, tables_dir))


def monthly_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each series' monthly prices, change on the month before and average prices, also in baht."""
    return summaries.monthly_report(*_t(spark, tables_dir, "series", "bars"))


def market_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each series' latest price, its changes over a week, a month and a year, and its value in baht."""
    return summaries.market_snapshot(*_t(spark, tables_dir, "series", "bars"))


# Run log


def run_outcomes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each active series' log lines for one run, from its delivery attempts."""
    return runlog.run_outcomes(*_t(spark, tables_dir, "series", "attempts"))


def run_log_append(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The run's log rows, appended to a run log table (twice, to show a rerun adds nothing)."""
    series, attempts = _t(spark, tables_dir, "series", "attempts")
    rows = runlog.run_log_rows(runlog.run_outcomes(series, attempts))
    path = new_table_path(spark, "run_log")
    runlog.append_run_log(rows, None, path)
    runlog.append_run_log(rows, read_path(spark, path, "run_log"), path, catalog.DEFAULT_RUN_TS)
    return read_path(spark, path, "run_log")


# Monitoring


def series_freshness(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per catalog series: stored bar count, first and last bar time and days since the last bar."""
    return monitoring.series_freshness(*_t(spark, tables_dir, "series", "bars"))


def bar_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bars whose previous bar lies more than one interval step back."""
    return monitoring.bar_gaps(*_t(spark, tables_dir, "series", "bars"))


def run_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many series ended a run in each status, per source route."""
    return monitoring.run_summary(*_t(spark, tables_dir, "series", "attempts"))


def store_reconcile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Delivered bars that the store lacks or holds with other values, and whether the next load mends them."""
    return reconcile.store_reconcile(*_t(spark, tables_dir, "series", "bars", "feed_bars", "chart_points"))


def bars_backfill(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Close the holes in stored histories: how deep each series was read again, and what was missing."""
    tables = _t(spark, tables_dir, "series", "bars", "feed_bars", "chart_points")
    return reconcile.bars_backfill(*tables, new_table_path(spark, "bars"))[0]


def series_merge(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The bars after series registered twice under one key were merged; the merged catalog is written too."""
    return merge.series_merge(*_t(spark, tables_dir, "series", "bars"), new_table_path(spark, "series_merge")).bars


# Sources


def bar_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every version of each feed bar with the time it was valid."""
    return history.bar_history(*_t(spark, tables_dir, "series", "feed_bars"))


def feed_latest_n(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each feed series' newest landed bars, as many as its load depth allows."""
    return feed.feed_latest_n(*_t(spark, tables_dir, "series", "feed_bars"))


def ohlcv_cast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The landed feed typed: bar time plus five doubles, non-finite values as NULL."""
    return feed.ohlcv_cast(*_t(spark, tables_dir, "feed_bars"))


def feed_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The bar batch of all feed-routed active series."""
    return feed.feed_ingest(*_t(spark, tables_dir, "series", "feed_bars"))


def chart_latest_n(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Chart positions each chart series reads: all at a first load, the last ten otherwise."""
    return chart.chart_latest_n(*_t(spark, tables_dir, "series", "chart_points"))


def parse_date_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each chart point's date label read into a date."""
    return chart.parse_date_labels(*_t(spark, tables_dir, "chart_points"))


def parse_tooltips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Open, high, low and close from each chart point's tooltip, all four or none."""
    return chart.parse_tooltips(*_t(spark, tables_dir, "chart_points"))


def points_filter(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Chart points that are drawn and whose date and tooltip both parse."""
    return chart.points_filter(*_t(spark, tables_dir, "chart_points"))


def chart_point_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Chart points the filter drops, with the first failing reason."""
    return chart.chart_point_rejects(*_t(spark, tables_dir, "chart_points"))


def chart_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The bar batch of all chart-routed active series, volume left empty."""
    return chart.chart_ingest(*_t(spark, tables_dir, "series", "chart_points"))


def multi_source_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every active series' adapter batch combined into one bar batch."""
    series, feed_bars, chart_points = _t(spark, tables_dir, "series", "feed_bars", "chart_points")
    return adapters.multi_source_ingest(series, {"feed_bars": feed_bars, "chart_points": chart_points})


def chart_csv_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write every capture's CSV folder and return the written lines read back."""
    (chart_points,) = _t(spark, tables_dir, "chart_points")
    return export.chart_csv_export(chart_points, new_table_path(spark, "chart_csv"))


# Continuous loads


def _landed(tables_dir: str, name: str) -> str:
    """The table's files as a pattern, since Spark streams from a single file only by a pattern."""
    return table_path(tables_dir, name)[:-1] + "[t]"


def _feed_load(spark: SparkSession, tables_dir: str) -> LoadedTables:
    return feed_stream.run_feed_load(spark, _landed(tables_dir, "feed_bars"), new_table_path(spark, "feed_load"),
                                     *_t(spark, tables_dir, "series", "bars"))


def ingest_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The bars after the continuous feed load has read the landed feed."""
    return _feed_load(spark, tables_dir).bars


def ingest_stream_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The continuous feed load's log: one line for each fetch and series that it loaded."""
    return _feed_load(spark, tables_dir).run_log


def chart_ingest_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The bars after the continuous chart load has read the landed captures."""
    return chart_stream.run_chart_load(spark, _landed(tables_dir, "chart_points"), new_table_path(spark, "chart_load"),
                                       *_t(spark, tables_dir, "series", "bars")).bars


def tick_bars_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """OHLCV bars kept current from the landed ticks."""
    return tick_stream.run_tick_bars(spark, _landed(tables_dir, "ticks"), new_table_path(spark, "tick_load"),
                                     *_t(spark, tables_dir, "series"))


# Whole runs


def ingest_cycle_bars(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The bars table after one batch load run from the feed and chart sources."""
    series, bars, feed_bars, chart_points = _t(spark, tables_dir, "series", "bars", "feed_bars", "chart_points")
    return cycle.ingest_cycle_bars(spark, series, bars, feed_bars, chart_points,
                                   new_table_path(spark, "ingest_cycle"))


def ingest_cycle(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One whole run driven by the attempts table; returns the run log rows it appended."""
    series, bars, feed_bars, chart_points, attempts = _t(
        spark, tables_dir, "series", "bars", "feed_bars", "chart_points", "attempts")
    result = cycle.ingest_run(spark, series, bars, {"feed_bars": feed_bars, "chart_points": chart_points},
                              new_table_path(spark, "ingest_cycle"), attempts=attempts)
    return result.run_log
