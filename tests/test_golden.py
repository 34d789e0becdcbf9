"""Hand-made cases with known answers, including edge rows (NULLs, repeats, zero closes)."""

import datetime as dt

from pyspark.sql import functions as F

from barsmith.functions.numeric import round6
from barsmith.operators import catalog, changes, report, runlog, summaries, upsert
from barsmith.schemas import ATTEMPTS, BAR_BATCH_LANDED, BARS, CHART_POINTS, SERIES, TICKS
from barsmith.sources import chart
from barsmith.operators.ticks import bars_from_ticks, interval_bars

D = dt.datetime


def series_rows(spark):
    # A made-up catalog for the tests: symbols and dates are invented, not market data.
    cols = [f.name for f in SERIES.fields]
    base = dict.fromkeys(cols)

    def row(sid, symbol, exchange, interval, active, last, currency, source, retry=3):
        r = dict(base, series_id=sid, name=f"n{sid}", symbol=symbol, exchange=exchange, interval=interval,
                 is_active=active, last_success=last, retry_max=retry, currency=currency, source=source)
        return tuple(r[c] for c in cols)

    rows = [
        row(1, "USDTHB", "OANDA", "Day", True, D(2024, 1, 3), "THB", None),
        row(2, "USDTHB", "OANDA", "Week", True, None, "THB", ""),
        row(3, "commodity/crude-oil", "", "Day", True, None, "USD", "TE"),
        row(4, "XAUUSD", "OANDA", "1H", True, D(2024, 1, 3), "USD", "TV"),
        row(5, "OLD", "X", "Day", False, None, "EUR", "TV"),
        row(6, "commodity/gold", "", "Month", True, D(2024, 1, 3), "USD", "TE"),
        row(7, "ABC", "X", "Day", True, None, "USD", "tv"),
        row(8, "DEF", "X", "Day", None, None, "USD", "TV"),
        row(9, "GHI", "X", "1h", True, None, "USD", "TV"),
    ]
    return spark.createDataFrame(rows, SERIES)


def bars_df(spark, rows):
    """rows: (record_id, series_id, ts, close, close_change[, close_change_pct])."""
    full = []
    for r in rows:
        rid, sid, ts, close, cc = r[:5]
        ccp = r[5] if len(r) > 5 else cc
        full.append((rid, sid, ts, close, close, close, close, 1.0, cc, ccp, D(2024, 1, 1)))
    return spark.createDataFrame(full, BARS)


def test_load_plan(spark):
    got = {r["series_id"]: tuple(r)[1:] for r in catalog.load_plan(series_rows(spark)).collect()}
    assert got == {
        1: ("TV", "Day", "incremental", 10),
        2: ("TV", "Week", "initial", 2000),
        3: ("TE", "1d", "initial", None),
        4: ("TV", "1H", "incremental", 10),
        6: ("TE", "1w", "incremental", 10),
        7: (None, None, "initial", None),
        9: ("TV", "Day", "initial", 2000),
    }


def test_register_counts_case_and_trailing_blanks_as_duplicates(spark):
    feed = spark.createDataFrame(
        [("usdthb", "oanda", "day"), ("USDTHB ", "OANDA", "Day"), ("NEW", "X", "Day"), ("new", "X", "Day")],
        "symbol string, exchange string, interval string")
    got = catalog.series_register(series_rows(spark), feed).collect()
    assert [(r.series_id, r.symbol, r.retry_max, r.is_active) for r in got] == [(10, "NEW", 3, True)]


def test_report_joins_rate_on_exact_date(spark):
    bars = bars_df(spark, [
        ("a", 1, D(2024, 1, 2, 5), 34.0, None), ("b", 1, D(2024, 1, 3, 5), 35.0, 1.0),
        ("c", 2, D(2024, 1, 2, 5), 34.5, None), ("d", 3, D(2024, 1, 2), 70.0, None),
        ("e", 3, D(2024, 1, 3), 72.0, 2.0), ("f", 3, D(2024, 2, 6), 71.0, -1.0),
        ("g", 4, D(2024, 1, 3, 9), 2000.0, None), ("h", 4, D(2024, 1, 3, 10), 2010.0, 10.0),
        ("i", 5, D(2024, 1, 2), 10.0, None), ("j", 99, D(2024, 1, 2), 1.0, None),
    ])
    rows = report.price_report(series_rows(spark), bars).collect()
    got = sorted((r["ID"], str(r["Date"]), str(r["YM1"]), r["Close"], r["1USD_THB"], r["Close_THB"],
                  r["CloseChange_THB"]) for r in rows)
    assert len(rows) == 13
    assert (3, "2024-01-03", "2024-01-01", 72.0, 35.0, 2520.0, 70.0) in got
    assert (4, "2024-01-03", "2024-01-01", 2010.0, 35.0, 70350.0, 350.0) in got
    assert (3, "2024-02-06", "2024-02-01", 71.0, None, None, None) in got
    assert (1, "2024-01-03", "2024-01-01", 35.0, None, None, None) in got
    assert (9, "None", "None", None, None, None, None) in got
    assert all(r[0] != 99 for r in got)
    # A second series-1 bar on 2024-01-03 duplicates the three matching rows.
    extra = bars.unionByName(bars_df(spark, [("k", 1, D(2024, 1, 3, 6), 36.0, None)]))
    assert report.price_report(series_rows(spark), extra).count() == 17


def test_daily_rate_month_and_snapshot(spark):
    # Made-up bars: two rates on January 31, and a leap-day month before March 31.
    bars = bars_df(spark, [
        ("a", 1, D(2024, 1, 31, 5), 30.0, None), ("b", 1, D(2024, 1, 31, 6), 35.0, None),
        ("c", 1, D(2024, 3, 31, 5), 36.0, None),
        ("d", 3, D(2023, 3, 31), 50.0, None), ("e", 3, D(2024, 1, 31), 80.0, None), ("f", 3, D(2024, 2, 29), 90.0, None),
        ("g", 3, D(2024, 3, 24), 120.0, None), ("h", 3, D(2024, 3, 31), 100.0, None), ("i", 3, D(2024, 4, 2), None, None),
        ("j", 3, None, 7.0, None),
    ])
    series = series_rows(spark)
    one_rate = [r["Close_THB"] for r in report.report_daily_fx(series, bars).where("ID = 3").collect()]
    assert len(one_rate) == 7 and sorted(x for x in one_rate if x is not None) == [2800.0, 3600.0]
    months = {str(r.YM1): (r.Open, r.High, r.Close, r.CloseChange, r.CloseChangePct, r.AvgClose, r.AvgClose_THB)
              for r in summaries.monthly_report(series, bars).where("ID = 3").collect()}
    assert months == {
        "2023-03-01": (50.0, 50.0, 50.0, None, None, 50.0, None),
        "2024-01-01": (80.0, 80.0, 80.0, 30.0, 60.0, 80.0, 2800.0),
        "2024-02-01": (90.0, 90.0, 90.0, 10.0, 12.5, 90.0, None),
        "2024-03-01": (120.0, 120.0, 100.0, 10.0, 11.111111, 110.0, 3600.0),
        "2024-04-01": (None, None, None, None, None, None, None),
    }
    latest = {r.series_id: tuple(r)[1:] for r in summaries.market_snapshot(series, bars).collect()}
    assert latest[3] == (D(2024, 3, 31), 100.0, -16.666667, 11.111111, 100.0, 120.0, 80.0, 3600.0)
    assert latest[9] == (None,) * 8 and latest[1][-1] is None and len(latest) == 9


def test_upsert_last_prices_first_changes_and_replay(spark):
    target = bars_df(spark, [("r1", 1, D(2024, 1, 1), 10.0, None), ("r2", 1, D(2024, 1, 2), 11.0, 1.0)])
    target = target.withColumn("volume", F.when(F.col("record_id") == "r1", 100.0).otherwise(200.0))
    batch = spark.createDataFrame([
        (1, 0, D(2024, 1, 2), 12.0, None, 99.0, 8),
        (1, 1, D(2024, 1, 3), 13.0, 300.0, 7.0, 8),
        (1, 2, D(2024, 1, 3), 14.0, None, 8.0, 8),
        (1, 3, D(2024, 1, 4), 15.0, 500.0, None, 8),
        (1, 4, None, 16.0, 600.0, None, 8),
    ], "series_id long, seq long, ts timestamp_ntz, close double, volume double, close_change double, n_fields int")
    batch = batch.select("series_id", "seq", "ts", *[F.col("close").alias(c) for c in ("open", "high", "low")],
                         "close", "volume", "close_change", F.col("close_change").alias("close_change_pct"),
                         "n_fields").select(*[f.name for f in BAR_BATCH_LANDED.fields])
    norm = upsert.batch_normalize(batch)
    assert upsert.load_counts(norm).collect()[0]["n_submitted"] == 4
    once = upsert.bars_upsert(target, upsert.batch_collapse(norm))
    got = {str(r.ts.date()): (r.close, r.volume, r.close_change) for r in once.collect()}
    assert got == {"2024-01-01": (10.0, 100.0, None), "2024-01-02": (12.0, None, 1.0),
                   "2024-01-03": (14.0, None, 7.0), "2024-01-04": (15.0, 500.0, None)}
    twice = upsert.bars_upsert(once, upsert.batch_collapse(norm))
    assert sorted(map(tuple, twice.collect())) == sorted(map(tuple, once.collect()))


def test_batch_with_bad_width_is_rejected_whole(spark):
    batch = spark.createDataFrame([
        (1, 0, D(2024, 1, 1), 6), (1, 1, D(2024, 1, 2), 7), (2, 0, D(2024, 1, 1), 6), (2, 1, None, 8),
    ], "series_id long, seq long, ts timestamp_ntz, n_fields int")
    for c in ("open", "high", "low", "close", "volume", "close_change", "close_change_pct"):
        batch = batch.withColumn(c, F.lit(1.0))
    batch = batch.select(*[f.name for f in BAR_BATCH_LANDED.fields])
    assert [(r.series_id, r.seq, r.close_change) for r in upsert.batch_normalize(batch).collect()] == [(2, 0, None)]
    assert sorted(map(tuple, upsert.batch_rejects(batch).collect())) == [
        (1, 0, "bad_width"), (1, 1, "bad_width"), (2, 1, "null_ts")]


def test_changes_skip_undefined_and_round_half_even(spark):
    closes = [100.0, 103.0, 102.0, None, -10.0, -5.0, 0.0, 0.0, 4.0]
    days = [1, 2, 5, 6, 7, 8, 9, 10, 11]
    bars = bars_df(spark, [(f"r{d:02d}", 1, D(2024, 1, d), c, 999.0) for d, c in zip(days, closes)])
    series = series_rows(spark).where("series_id = 2").withColumn("series_id", F.lit(1).cast("long"))
    out = {r.record_id: (r.close_change, r.close_change_pct) for r in changes.changes_apply(series, bars).collect()}
    assert out == {"r01": (999.0, 999.0), "r02": (3.0, 3.0), "r05": (-1.0, -0.970874),
                   "r06": (999.0, 999.0), "r07": (999.0, 999.0), "r08": (5.0, -50.0),
                   "r09": (5.0, -100.0), "r10": (999.0, 999.0), "r11": (999.0, 999.0)}
    ties = spark.createDataFrame([(0.0001255,), (0.0001265,), (-0.0000004,)], "x double")
    rounded = [r.r for r in ties.select(round6(F.col("x")).alias("r")).collect()]
    assert rounded == [0.000125, 0.000127, 0.0]
    assert str(rounded[2]) == "0.0"


def test_incremental_refresh_rewrites_ten_newest(spark):
    bars = bars_df(spark, [(f"r{i:02d}", 4, D(2024, 1, i), float(i), None) for i in range(1, 16)])
    out = {r.record_id: (r.close_change, r.close_change_pct)
           for r in changes.changes_apply(series_rows(spark), bars).collect()}
    assert all(out[f"r{i:02d}"] == (None, None) for i in range(1, 6))
    assert all(out[f"r{i:02d}"][0] == 1.0 for i in range(6, 16))
    assert out["r06"][1] == 20.0


def test_month_split_order_matches_plain_window(spark):
    rows = [(f"x{i:03d}", 1 + i % 3, D(2023, 1 + i % 12, 1 + i % 27, i % 24) if i % 17 else None,
             float(i % 7) if i % 11 else None, None) for i in range(300)]
    rows += [("dup1", 1, D(2023, 5, 5), 1.0, None), ("dup0", 1, D(2023, 5, 5), 2.0, None)]
    bars = bars_df(spark, rows)
    got = {r.record_id: (r.rn_asc, r.rn_desc) for r in changes.bar_row_number(bars).collect()}
    prev = {r.record_id: r.prev_close for r in changes.prev_close(bars).collect()}
    from pyspark.sql import Window
    w = Window.partitionBy("series_id").orderBy(F.col("ts").asc_nulls_first(), "record_id")
    plain = bars.select("record_id", F.row_number().over(w).alias("a"), F.lag("close").over(w).alias("p"),
                        F.count(F.lit(1)).over(Window.partitionBy("series_id")).alias("n")).collect()
    for r in plain:
        assert got[r.record_id] == (r.a, r.n - r.a + 1)
        assert prev[r.record_id] == r.p


def test_chart_text_parsing(spark):
    # Made-up chart captures for the test.
    labels = ["Jan 05 2024", "jan 5 2024\n", "Jan  5 2024", "Feb 29 2024", "Feb 30 2024", "January 5 2024",
              "Jan 5, 2024", " Jun 05 2024", None]
    tips = ["Open: 75.170\nHigh: 76.700\nLow: 74.900\nClose: 76.100",
            "Open:2,050.5 High:+2,060 Low:-3 Close:2,055 (+0.2%)",
            "Open: 1e3 High: 2 Low: 3 Close: 4", "Open: .5 High: 2 Low: 3 Close: 4",
            "High: 2 Open: 1 Low: 3 Close: 4", "open: 1 high: 2 low: 3 close: 4", None, "N/A", ""]
    pts = spark.createDataFrame([("u", "1d", i, True, labels[i], tips[i]) for i in range(9)], CHART_POINTS)
    dates = {r.point_idx: r.label_date for r in chart.parse_date_labels(pts).collect()}
    assert [str(dates[i]) for i in range(9)] == [
        "2024-01-05", "2024-01-05", "2024-01-05", "2024-02-29", "None", "None", "None", "2024-06-05", "None"]
    ohlc = {r.point_idx: (r.open, r.high, r.low, r.close) for r in chart.parse_tooltips(pts).collect()}
    assert ohlc[0] == (75.17, 76.7, 74.9, 76.1)
    assert ohlc[1] == (2050.5, 2060.0, -3.0, 2055.0)
    assert ohlc[2] == (1.0, 2.0, 3.0, 4.0)
    assert all(ohlc[i] == (None, None, None, None) for i in range(3, 9))


def test_chart_depth_counts_bad_points(spark):
    # Made-up captures for the test; point 5 is hidden and point 9 is deliberately corrupted.
    def capture(symbol):
        return [(f"https://charts.example.test/{symbol}", "1d", i, i != 5, f"Jan {i + 1:02d} 2024",
                 "bad" if i == 9 else f"Open: {i} High: {i} Low: {i} Close: {i}") for i in range(12)]
    pts = spark.createDataFrame(capture("commodity/crude-oil") + capture("x"), CHART_POINTS)
    series = series_rows(spark)
    # Series 3 is a first load (every point); make a daily incremental copy as series 30.
    inc = series.where("series_id = 3").withColumn("series_id", F.lit(30).cast("long")) \
        .withColumn("last_success", F.lit(D(2024, 1, 3)).cast("timestamp_ntz"))
    got = chart.chart_ingest(series.unionByName(inc), pts).groupBy("series_id").count().collect()
    assert {r.series_id: r["count"] for r in got} == {3: 10, 30: 8}


def test_run_outcomes(spark):
    series = series_rows(spark)
    series = series.withColumn("retry_max", F.when(F.col("series_id") == 4, 2)
                               .when(F.col("series_id") == 6, 0).otherwise(F.col("retry_max")))
    attempts = spark.createDataFrame([
        (1, 1, 10, None), (2, 1, 0, None), (2, 2, 4, None), (2, 2, 4, None), (4, 5, 9, None),
        (3, 1, 5, "boom"),
    ], ATTEMPTS)
    lines = sorted(map(tuple, runlog.run_outcomes(series, attempts).collect()))
    empty = runlog.EMPTY_BATCH_REASON
    assert (1, 1, "SUCCESS", "Inserted 10 rows") in lines
    assert (2, 1, "ERROR", f"Attempt 1/3: {empty}") in lines and (2, 2, "SUCCESS", "Inserted 4 rows") in lines
    assert [x for x in lines if x[0] == 4] == [
        (4, 1, "ERROR", f"Attempt 1/2: {empty}"), (4, 2, "ERROR", f"Attempt 2/2: {empty}"),
        (4, 3, "FAILED", "Max retries reached")]
    assert [x for x in lines if x[0] == 6] == [(6, 1, "FAILED", "Max retries reached")]
    assert [x for x in lines if x[0] == 7] == [
        (7, 1, "FAILED", "Unknown DHC_Source 'tv' — no fetcher registered")]
    assert (3, 1, "ERROR", "Attempt 1/3: boom") in lines
    assert not [x for x in lines if x[0] in (5, 8)]
    long_msg = spark.createDataFrame([(1, 1, "ERROR", "x" * 2500)], "series_id long, line int, status string, message string")
    assert len(runlog.run_log_rows(long_msg).collect()[0].message) == 2000


def test_bars_from_ticks_dedup_late_and_buckets(spark):
    # Made-up trades for the test, with a repeated delivery, a late tick and an unpriced one.
    series = series_rows(spark)
    ticks = spark.createDataFrame([
        (4, 1, D(2024, 1, 3, 9, 10), 10.0, 1.0), (4, 2, D(2024, 1, 3, 9, 50), 12.0, 2.0),
        (4, 2, D(2024, 1, 3, 9, 50), 12.0, 2.0), (4, 3, D(2024, 1, 3, 9, 5), 9.0, None),
        (4, 4, D(2024, 1, 3, 10, 0), 11.0, None), (4, 5, D(2024, 1, 3, 10, 1), None, 5.0),
        (2, 6, D(2024, 1, 3), 30.0, 1.0), (2, 7, D(2024, 1, 7, 23), 31.0, 1.0),
        (6, 8, D(2024, 2, 29), 1.0, 1.0), (99, 9, D(2024, 1, 3), 1.0, 1.0),
    ], TICKS)
    got = {(r.series_id, str(r.ts)): (r.open, r.high, r.low, r.close, r.volume)
           for r in bars_from_ticks(ticks, series).collect()}
    assert got == {
        (4, "2024-01-03 09:00:00"): (9.0, 12.0, 9.0, 12.0, 3.0),
        (4, "2024-01-03 10:00:00"): (11.0, 11.0, 11.0, 11.0, None),
        (2, "2024-01-01 00:00:00"): (30.0, 31.0, 30.0, 31.0, 2.0),
        (6, "2024-02-01 00:00:00"): (1.0, 1.0, 1.0, 1.0, 1.0),
    }


def test_interval_bars_add_up_across_days_and_months(spark):
    # Made-up trades for the test: one delivered twice, one late, two at the same time, one unpriced.
    series = series_rows(spark)
    ticks = spark.createDataFrame([
        (4, 1, D(2024, 1, 31, 9, 10), 10.0, 1.0), (4, 3, D(2024, 1, 31, 9, 10), 12.0, 2.0),
        (4, 3, D(2024, 1, 31, 9, 10), 12.0, 2.0), (4, 2, D(2024, 1, 31, 9, 10), 14.0, None),
        (4, 4, D(2024, 2, 1, 0, 0), 11.0, None), (4, 5, D(2024, 1, 30, 23, 59), 9.0, 4.0),
        (4, 6, D(2024, 2, 1, 0, 1), None, 5.0), (99, 7, D(2024, 1, 31), 1.0, 1.0),
    ], TICKS)
    rows = interval_bars(ticks, series).collect()
    got = {(r.interval, str(r.ts)): (r.open, r.high, r.low, r.close, r.volume) for r in rows}
    assert len(rows) == len(got) == 11 * 3 + 1 + 2 and {r.series_id for r in rows} == {4}
    assert got["1", "2024-01-31 09:10:00"] == got["Day", "2024-01-31 00:00:00"] == (10.0, 14.0, 10.0, 12.0, 3.0)
    assert got["45", "2024-01-31 09:00:00"] == got["4H", "2024-01-31 08:00:00"] == (10.0, 14.0, 10.0, 12.0, 3.0)
    assert got["Week", "2024-01-29 00:00:00"] == (9.0, 14.0, 9.0, 11.0, 7.0)
    assert got["Month", "2024-01-01 00:00:00"] == (9.0, 14.0, 9.0, 12.0, 7.0)
    assert got["Month", "2024-02-01 00:00:00"] == (11.0, 11.0, 11.0, 11.0, None)


def test_csv_export_text_and_round_trip(spark):
    import glob
    import uuid

    from barsmith.operators.export import chart_csv_export
    from barsmith.sources.tables import shared_root

    # Made-up captures for the test: one good point, one capture whose only point is hidden.
    pts = spark.createDataFrame([
        ("https://charts.example.test/commodity/crude-oil", "1d", 0, True, "Jan 05 2024",
         "Open: 75.170\nHigh: 76.700\nLow: 74.900\nClose: 76.100"),
        ("https://charts.example.test/commodity/crude-oil", "1d", 1, True, "Jan 08 2024",
         "Open: 12,345,678.5 High: 12,345,679 Low: 0.000001 Close: 3"),
        ("https://charts.example.test/index/x", "1w", 0, False, "Jan 05 2024",
         "Open: 1 High: 1 Low: 1 Close: 1"),
        ("https://elsewhere.test/y", "1d", 0, True, "Jan 05 2024", "Open: 1 High: 1 Low: 1 Close: 1"),
    ], CHART_POINTS)
    out = f"{shared_root(spark)}/test-export-{uuid.uuid4().hex}"
    back = chart_csv_export(pts, out)
    files = glob.glob(f"{out.removeprefix('file:')}/interval=*/export_name=*/*.csv")
    folders = {f.split("/interval=")[1].rsplit("/", 1)[0] for f in files}
    assert folders == {"1d/export_name=commodity_crude-oil.csv"}
    lines = []
    for f in files:
        with open(f) as fh:
            text = fh.read().splitlines()
        assert text[0] == "DateTime,Open,High,Low,Close,Volume"
        lines += text[1:]
    assert lines == ["2024-01-05T00:00:00,75.17,76.7,74.9,76.1,",
                     "2024-01-08T00:00:00,12345678.5,12345679,0.000001,3,"]
    rows = sorted((r.DateTime.day, r.Open, r.High, r.Low, r.Close, r.Volume) for r in back.collect())
    assert rows == [(5, 75.17, 76.7, 74.9, 76.1, None), (8, 12345678.5, 12345679.0, 0.000001, 3.0, None)]


def test_bar_gaps_counts_interval_steps(spark):
    from barsmith.operators.monitoring import bar_gaps

    series = series_rows(spark)
    bars = bars_df(spark, [
        ("h1", 4, D(2024, 1, 3, 9), 1.0, None), ("h2", 4, D(2024, 1, 3, 10), 1.0, None),
        ("h3", 4, D(2024, 1, 3, 13, 30), 1.0, None),
        ("w1", 2, D(2024, 1, 1), 1.0, None), ("w2", 2, D(2024, 1, 8), 1.0, None),
        ("w3", 2, D(2024, 1, 29), 1.0, None),
        ("m1", 6, D(2024, 1, 1), 1.0, None), ("m2", 6, D(2024, 3, 1), 1.0, None),
        ("d1", 1, D(2024, 1, 5), 1.0, None), ("d2", 1, D(2024, 1, 8), 1.0, None),
        ("n1", 1, None, 1.0, None), ("x1", 99, D(2024, 1, 1), 1.0, None), ("x2", 99, D(2024, 2, 1), 1.0, None),
    ])
    got = sorted((r.record_id, r.interval, r.steps) for r in bar_gaps(series, bars).collect())
    assert got == [("d2", "Day", 3), ("h3", "1H", 3), ("m2", "Month", 2), ("w3", "Week", 3)]
