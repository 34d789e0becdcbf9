"""Changed report rows and differences between store and sources, against plain comparisons of whole tables."""

import datetime as dt
from collections import Counter

import pytest

from barsmith.operators import reconcile, report, upsert
from barsmith.operators.compare import unequal_groups
from barsmith.operators.report_changes import report_changes
from barsmith.plans import jobs
from barsmith.schemas import BARS, PRICE_COLUMNS, SERIES
from barsmith.sources.chart import chart_ingest, chart_latest_n
from barsmith.sources.feed import feed_ingest
from barsmith.sources.tables import new_table_path, read_table

D = dt.datetime


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def test_only_unequal_groups_are_reported(spark):
    schema = "g int, k int, v double"
    old = spark.createDataFrame([(1, 1, 0.0), (1, 2, None), (2, 1, 5.0), (2, 1, 5.0), (3, 1, 1.0), (4, 1, 1.0), (None, 1, 1.0)], schema)
    new = spark.createDataFrame([(1, 2, None), (1, 1, -0.0), (2, 1, 5.0), (3, 1, 2.0), (5, 1, 1.0), (None, 1, 1.0)], schema)
    assert {r.g for r in unequal_groups(new, old, ["g"], ["k", "v"]).collect()} == {2, 3, 5, None}


def made_up_series(spark, ids):
    return spark.createDataFrame([{"series_id": i, "name": f"n{i}", "symbol": f"S{i}", "exchange": "X", "interval": "Day",
                                   "is_active": True} for i in ids], SERIES)


def made_up_bars(spark, closes):
    return spark.createDataFrame([(r, s, ts, c, c, c, c, 1.0, None, None, D(2024, 1, 1)) for r, s, ts, c in closes], BARS)


def test_a_new_rate_changes_all_converted_bars_of_its_date(spark):
    series = made_up_series(spark, [1, 2, 3, 4, 5])
    day, later = D(2024, 5, 1, 10), D(2024, 5, 2)
    stored = [("fx", 1, day, 35.0), ("wk", 2, day, 35.0), ("a", 3, day, 2.0), ("b", 3, later, 2.0), ("c", 3, None, 2.0),
              ("z", 9, day, 1.0), ("q", None, day, 1.0)]
    after = [("fx", 1, day, 36.0), *stored[1:], ("new", 4, later, 7.0)]
    got = report_changes(series, made_up_bars(spark, stored), made_up_bars(spark, after)).collect()
    assert sorted((r.change, r.ID, r.DateTime, r.Close_THB) for r in got if r.change != "removed") == [
        ("added", 4, later, None), ("changed", 1, day, None), ("changed", 3, day, 72.0)]
    assert [(r.ID, r.Name, r.DateTime) for r in got if r.change == "removed"] == [(4, "n4", None)]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_changes_turn_the_old_report_into_the_new_one(spark, tables_in, folder):
    tables = tables_in(folder)
    series, bars = (read_table(spark, tables, n) for n in ("series", "bars"))
    after = jobs.ingest_cycle_bars(spark, tables)
    got = report_changes(series, bars, after)

    old, new = (Counter(map(str, rows(report.report_daily_fx(series, stored)))) for stored in (bars, after))
    changes = rows(got)
    assert {c[0] for c in changes} >= {"added", "changed"}
    brought = Counter(str(c[1:]) for c in changes if c[0] != "removed")
    removed = Counter(str(c[1:]) for c in changes if c[0] == "removed")
    assert new - old == brought and not removed - (old - new)
    assert (old - new).total() == removed.total() + sum(c[0] == "changed" for c in changes)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_reconciliation_equals_a_plain_comparison(spark, tables_in, folder):
    tables = tables_in(folder)
    series, bars, feed, points = (read_table(spark, tables, n) for n in ("series", "bars", "feed_bars", "chart_points"))
    everything = 10 ** 9
    landed = upsert.batch_collapse(feed_ingest(series, feed, everything, everything)
                                   .unionByName(chart_ingest(series, points, incremental_depth=everything)))
    held = {}
    for r in bars.orderBy("record_id").collect():
        held[r.series_id, r.ts] = tuple(r[c] for c in PRICE_COLUMNS)
    ordinary = {(r.series_id, r.ts) for r in jobs.multi_source_ingest(spark, tables).collect()}
    expected = []
    for r in landed.collect():
        key, prices = (r.series_id, r.ts), tuple(r[c] for c in PRICE_COLUMNS)
        if held.get(key) != prices:
            finding = "revised" if key in held else "missing"
            expected.append((*key, finding, r.close, held[key][3] if key in held else None, key in ordinary))
    got = rows(reconcile.store_reconcile(series, bars, feed, points))
    assert got == sorted(expected, key=str) and {r[2] for r in got} == {"missing", "revised"}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_backfill_reads_as_deep_as_the_holes_reach(spark, tables_in, folder):
    tables = tables_in(folder)
    series, bars, feed, points = (read_table(spark, tables, n) for n in ("series", "bars", "feed_bars", "chart_points"))
    plan, filled = reconcile.bars_backfill(series, bars, feed, points, new_table_path(spark, "test_backfill"))
    stored = {(r.series_id, r.ts) for r in bars.select("series_id", "ts").collect()}
    loads = {}  # each series' deliveries, newest first; None for a position without a usable point
    for r in feed_ingest(series, feed, 10 ** 9, 10 ** 9).orderBy("ts", ascending=False).collect():
        loads.setdefault(r.series_id, []).append(r.ts)
    usable = {(r.series_id, r.seq): r.ts for r in chart_ingest(series, points, incremental_depth=10 ** 9).collect()}
    for r in chart_latest_n(series, points, incremental_depth=10 ** 9).orderBy("point_idx", ascending=False).collect():
        loads.setdefault(r.series_id, []).append(usable.get((r.series_id, r.point_idx)))
    n_bars = {r.series_id: r.n_bars for r in jobs.load_plan(spark, tables).where("route IS NOT NULL").collect()}
    expected = []
    for i, limit in n_bars.items():
        missing = {ts for ts in loads.get(i, []) if ts and (i, ts) not in stored}
        depth = max((loads[i].index(ts) + 1 for ts in missing), default=0)
        expected.append((i, len(missing), min(missing, default=None), max(missing, default=None), depth,
                         limit is not None and limit < depth))
    assert rows(plan) == sorted(expected, key=str) and any(e[5] for e in expected)

    assert bars.join(filled, "record_id", "left_anti").count() == 0
    again, _ = reconcile.bars_backfill(series, filled, feed, points, new_table_path(spark, "test_backfill"))
    assert again.where("depth > 0 OR n_missing > 0").count() == 0
