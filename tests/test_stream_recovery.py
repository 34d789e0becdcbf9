"""The continuous feed load survives a stop at any point and ends with the same bars."""

import datetime as dt
import time
import uuid

import numpy as np
import pytest
from pyspark.sql import functions as F

from barsmith.operators.changes import changes_around, close_change_full
from barsmith.operators.ordering import month_key
from barsmith.schemas import BARS, FEED_BARS, SERIES
from barsmith.sources.tables import shared_root
from barsmith.streaming import apply
from barsmith.streaming.apply import DELIVERY, LOADED_BARS
from barsmith.streaming.feed_stream import run_feed_load
from barsmith.streaming.staging import PROGRESS, StagedLoad, newest_rows

D = dt.datetime


def _inputs(spark):
    # A made-up catalog, stored bars and landed feed for the test.
    cols = [f.name for f in SERIES.fields]
    base = dict.fromkeys(cols)
    series = spark.createDataFrame([
        tuple(dict(base, series_id=1, name="a", symbol="AAA", exchange="X", interval="Day", is_active=True,
                   retry_max=3, source="TV")[c] for c in cols),
        tuple(dict(base, series_id=2, name="b", symbol="BBB", exchange="X", interval="1H", is_active=True,
                   last_success=None, retry_max=3, source=None)[c] for c in cols),
        tuple(dict(base, series_id=3, name="c", symbol="CCC", exchange="X", interval="Day", is_active=True,
                   retry_max=3, source="TV")[c] for c in cols),
    ], SERIES)
    bars = spark.createDataFrame([
        ("s1", 1, D(2024, 1, 1), 1.0, 1.0, 1.0, 10.0, 5.0, None, None, D(2023, 12, 31)),
        ("s2", 2, D(2024, 1, 1, 9), 1.0, 1.0, 1.0, 20.0, 5.0, 7.0, 7.0, D(2023, 12, 31)),
    ], BARS)

    def feed(fetch_day, rows):
        return [(sym, "X", iv, ts, c, c, c, c, 1.0, D(2024, 1, fetch_day), seq)
                for seq, (sym, iv, ts, c) in enumerate(rows)]

    landings = [
        feed(2, [("AAA", "Day", D(2024, 1, 1), 11.0), ("AAA", "Day", D(2024, 1, 2), 12.0),
                 ("BBB", "1H", D(2024, 1, 1, 10), 21.0)]),
        # A later fetch revises a bar; an older fetch of the same bar arrives last.
        feed(4, [("AAA", "Day", D(2024, 1, 2), 12.5), ("AAA", "Day", D(2024, 1, 3), float("nan"))]),
        feed(3, [("AAA", "Day", D(2024, 1, 2), 99.0), ("ZZZ", "Day", D(2024, 1, 2), 1.0),
                 ("CCC", "Day", None, 1.0)]),
        # The same fetch again, in another file.
        feed(4, [("AAA", "Day", D(2024, 1, 2), 12.5)]),
    ]
    return series, bars, [spark.createDataFrame(rows, FEED_BARS) for rows in landings]


def _land(batches, root):
    """Each batch as one file, landed in order; returns the pattern that finds them."""
    for i, batch in enumerate(batches):
        batch.coalesce(1).write.parquet(f"{root}/landing/part{i}")
        time.sleep(0.01)  # files of one moment would be read in any order
    return f"{root}/landing/*"


def _rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def _state(spark, root):
    return StagedLoad(spark, f"{root}/state", DELIVERY)


def _root(spark):
    return f"{shared_root(spark)}/test-stream-{uuid.uuid4().hex}"


@pytest.fixture(scope="module")
def loaded(spark):
    """Every landing at once, in one micro-batch."""
    series, bars, landings = _inputs(spark)
    root = _root(spark)
    out = run_feed_load(spark, _land(landings, root), f"{root}/state", series, bars)
    return _rows(out.bars), _rows(out.series), _rows(out.run_log)


def test_one_micro_batch_gives_the_known_bars(loaded):
    by_key = {(r[1], r[2]): r for r in loaded[0]}
    assert len(by_key) == len(loaded[0]) == 5
    assert by_key[(1, D(2024, 1, 2))][6] == 12.5
    assert by_key[(1, D(2024, 1, 2))][8:10] == (1.5, 13.636364)
    assert by_key[(1, D(2024, 1, 3))][6] is None
    assert by_key[(2, D(2024, 1, 1, 10))][8:10] == (1.0, 5.0)
    assert by_key[(2, D(2024, 1, 1, 9))][8:10] == (7.0, 7.0)  # the first bar keeps its stored pair
    # One line for each fetch and series; fetches without a bar time or a series have none.
    assert sorted((r[1], r[2].day, r[3], r[4]) for r in loaded[2]) == [
        ("1", 2, "SUCCESS", "Inserted 2 rows"), ("1", 3, "SUCCESS", "Inserted 1 rows"),
        ("1", 4, "SUCCESS", "Inserted 2 rows"), ("2", 2, "SUCCESS", "Inserted 1 rows")]
    assert {r[0]: r[6] for r in loaded[1]} == {1: D(2024, 7, 1), 2: D(2024, 7, 1), 3: None}


def test_each_micro_batch_leaves_a_version_of_the_bars(spark, loaded):
    series, bars, landings = _inputs(spark)
    root = _root(spark)
    out = run_feed_load(spark, _land(landings, root), f"{root}/state", series, bars, max_files_per_trigger=1)
    assert (_rows(out.bars), _rows(out.series), _rows(out.run_log)) == loaded
    written = _state(spark, root).versions("bars", LOADED_BARS)
    versions = sorted(r.version for r in _state(spark, root).read("progress", PROGRESS).collect())
    assert len(versions) == len(landings)
    # The bar that three fetches delivered, as it was after each of them.
    closes = [newest_rows(written.where(F.col("version") <= v), LOADED_BARS, ["record_id"])
              .where((F.col("series_id") == 1) & (F.col("ts") == F.lit(D(2024, 1, 2)))).first().close for v in versions]
    assert closes == [12.0, 12.5, 12.5, 12.5]


def test_stops_at_every_micro_batch_are_recovered(spark, loaded, monkeypatch):
    """Each is stopped once, after its rows are written but before it is recorded."""
    series, bars, landings = _inputs(spark)
    root = _root(spark)
    files, applied, real = _land(landings, root), [], apply.bar_step

    def stopping(*args):
        step = real(*args)

        def run(rows, version):
            step(rows, version)
            applied.append(version)
            if len(applied) % 2:
                raise RuntimeError("stopped")
        return run

    monkeypatch.setattr(apply, "bar_step", stopping)
    for done in range(len(landings)):
        with pytest.raises(RuntimeError):
            run_feed_load(spark, files, f"{root}/state", series, bars, max_files_per_trigger=1)
        assert _state(spark, root).read("progress", PROGRESS).count() == done
    out = run_feed_load(spark, files, f"{root}/state", series, bars, max_files_per_trigger=1)
    assert (_rows(out.bars), _rows(out.series), _rows(out.run_log)) == loaded
    again = run_feed_load(spark, files, f"{root}/state", series, bars)  # nothing new has landed
    assert (_rows(again.bars), _rows(again.series), _rows(again.run_log)) == loaded


def test_changes_around_written_bars_equal_a_full_refresh(spark):
    """Made-up prices: after a full refresh, rewriting some bars touches these, the others of their month and the next."""
    rng = np.random.default_rng(3)
    days = [D(2023, 1, 1) + dt.timedelta(days=int(d)) for d in np.sort(rng.choice(700, 60, replace=False))]
    rows = [[f"r{s}-{i}", s, ts, 1.0, 1.0, 1.0, float(rng.integers(0, 5)) if i % 7 else None, 1.0, None, None, ts]
            for s in (1, 2) for i, ts in enumerate([None, None, *days])]
    stored = changes_around(spark.createDataFrame(rows, BARS), _months(spark, rows)).collect()
    new = [list(r) for r in stored]
    written = [r for r in new if rng.random() < 0.1]
    for r in written:
        r[6] = 9.0
    df = spark.createDataFrame(new, BARS)
    around = {r.record_id: tuple(r) for r in changes_around(df, _months(spark, written)).collect()}
    full = {r.record_id: tuple(r) for r in changes_around(df, _months(spark, rows)).collect()}
    assert {r.record_id: around.get(r.record_id, tuple(r)) for r in df.collect()} == full
    assert len(around) < len(full) == len(rows)
    by_plain_window = {r.record_id: tuple(r) for r in close_change_full(df).collect()}
    assert all(full[k][8:10] == v[3:5] for k, v in by_plain_window.items())


def _months(spark, rows):
    return spark.createDataFrame([(r[1], r[2]) for r in rows], "series_id long, ts timestamp_ntz").select(
        "series_id", month_key(F.col("ts")).alias("month")).distinct()


def test_tick_bars_over_several_applies_equal_one_build(spark):
    from barsmith.operators.ticks import bars_from_ticks
    from barsmith.schemas import TICKS
    from barsmith.streaming.tick_stream import run_tick_bars

    series, _, _ = _inputs(spark)
    # Made-up trades for the test: the second landing repeats a trade, adds a late trade to an
    # old bar and opens a new month.
    first = [(1, 1, D(2024, 1, 1, 9), 10.0, 1.0), (1, 2, D(2024, 1, 2, 9), 11.0, 2.0),
             (2, 3, D(2024, 1, 1, 9, 30), 20.0, None), (2, 4, D(2024, 1, 1, 10, 5), 21.0, 1.0)]
    second = [(1, 2, D(2024, 1, 2, 9), 11.0, 2.0), (1, 5, D(2024, 1, 1, 8), 9.0, 3.0),
              (2, 6, D(2024, 1, 1, 9, 59), 25.0, 1.0), (1, 7, D(2024, 2, 1, 9), 12.0, 1.0),
              (9, 8, D(2024, 2, 1, 9), 1.0, 1.0)]
    root = f"{shared_root(spark)}/test-ticks-{uuid.uuid4().hex}"
    spark.createDataFrame(first, TICKS).coalesce(1).write.parquet(f"{root}/landing/a")
    run_tick_bars(spark, f"{root}/landing/*", f"{root}/state", series)
    spark.createDataFrame(second, TICKS).coalesce(1).write.parquet(f"{root}/landing/b")
    got = run_tick_bars(spark, f"{root}/landing/*", f"{root}/state", series)
    expected = bars_from_ticks(spark.createDataFrame(first + second, TICKS), series)
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, expected.collect()))
    assert got.count() == 5
