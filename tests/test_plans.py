"""Physical plans stay on the JVM and avoid pair-producing joins."""

import contextlib
import io
import re

import pytest
from pyspark.sql import functions as F

from barsmith.operators import changes
from barsmith.operators.ordering import sum_before
from barsmith.plans import jobs
from barsmith.sources.tables import read_table

# Jobs whose result is a plan over the input tables (writing jobs return a re-read table).
PLAN_JOBS = [
    "active_series", "source_route", "interval_resolve", "load_plan", "constraint_audit",
    "series_locators", "bar_row_number", "prev_close", "close_change_values", "close_change_full",
    "close_change_recent", "refresh_tail", "changes_refresh", "series_semi_join", "bars_ordered",
    "batch_rejects", "batch_collapse", "load_counts", "bars_from_ticks", "daily_close_report",
    "series_bars_join", "fx_rate_join", "calendar_keys", "price_report", "run_outcomes",
    "feed_latest_n", "ohlcv_cast", "feed_ingest", "chart_latest_n", "parse_date_labels",
    "parse_tooltips", "points_filter", "chart_point_rejects", "chart_ingest", "multi_source_ingest",
    "series_freshness", "run_summary", "bar_gaps", "report_daily_fx", "monthly_report", "market_snapshot",
    "bar_history", "interval_bars",
]
PYTHON_NODES = ["BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF"]
PAIR_JOINS = ["BroadcastNestedLoopJoin", "CartesianProduct"]


def _plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


@pytest.mark.parametrize("name", PLAN_JOBS)
def test_plan_has_no_python_and_no_pair_join(spark, data_root, name):
    plan = _plan(getattr(jobs, name)(spark, f"{data_root}/sf0.01"))
    assert not [n for n in PYTHON_NODES if n in plan]
    assert not [n for n in PAIR_JOINS if n in plan]


@pytest.mark.parametrize("name", PLAN_JOBS)
def test_no_rows_are_gathered_in_one_partition(spark, data_root, name):
    assert "SinglePartition" not in _plan(getattr(jobs, name)(spark, f"{data_root}/sf0.01"))


def test_bar_scans_read_only_needed_columns(spark, data_root):
    plan = _plan(jobs.refresh_tail(spark, f"{data_root}/sf0.01"))
    schema_lines = [line for line in plan.splitlines() if line.startswith("ReadSchema")]
    assert schema_lines and all("open" not in line and "volume" not in line for line in schema_lines)


def test_refresh_tail_limits_rows_before_the_shuffle(spark, data_root):
    plan = _plan(jobs.refresh_tail(spark, f"{data_root}/sf0.01"))
    assert "WindowGroupLimit" in plan and "Partial" in plan


UNPARTITIONED_WINDOW = re.compile(r"windowspecdefinition\([^,()]+? (ASC|DESC) NULLS")


@pytest.mark.parametrize("name", PLAN_JOBS)
def test_no_window_gathers_a_whole_table(spark, data_root, name):
    plan = _plan(getattr(jobs, name)(spark, f"{data_root}/sf0.01"))
    assert not UNPARTITIONED_WINDOW.search(plan)


def test_change_refresh_scans_the_bars_three_times_at_most(spark, tables_in):
    tables = tables_in("sf0.01")
    plan = _plan(changes.changes_apply(read_table(spark, tables, "series"), read_table(spark, tables, "bars")))
    bar_scans = [line for line in plan.splitlines() if line.startswith("Location") and "/bars.parquet" in line]
    assert 1 <= len(bar_scans) <= 3


def test_bars_of_all_intervals_shuffle_each_trade_once(spark, tables_in):
    tables = tables_in("sf0.01")
    bars = jobs.interval_bars(spark, tables)
    bars.collect()
    plan = _plan(bars)
    scans = [line for line in plan.splitlines() if line.startswith("Location")]
    assert scans and all(tables in line for line in scans)  # no bars are written and read back
    steps = plan.split("Initial Plan")[0]
    assert len(re.findall(r"- Exchange \(", steps)) == 2  # trades to their day, day bars to their week or month
    assert "ReusedExchange" in steps


@pytest.mark.parametrize("partitions", ["1", "7"])
def test_sums_before_each_row_follow_the_order(spark, partitions):
    rows = [(f"k{i:03d}", i % 5) for i in range(200)]
    old = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", partitions)
    try:
        got = {r.k: r.before for r in sum_before(spark.createDataFrame(rows, "k string, n long"), ["k"], F.col("n"), "before").collect()}
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", old)
    assert got == {k: sum(n for _, n in rows[:i]) for i, (k, _) in enumerate(rows)}
    empty = spark.createDataFrame([], "k string, n long")
    assert sum_before(empty, ["k"], F.col("n"), "before").count() == 0
