"""Versions of bars over time and merged series, by cases worked by hand."""

import datetime as dt

from barsmith.operators.catalog import constraint_audit
from barsmith.operators.history import bar_history, bars_as_of
from barsmith.operators.merge import series_merge
from barsmith.schemas import BARS, FEED_BARS, SERIES
from barsmith.sources.tables import new_table_path

D = dt.datetime


def test_versions_follow_revisions_and_outlast_fetches_without_the_bar(spark):
    series = spark.createDataFrame([{"series_id": 1, "name": "n", "symbol": "S", "exchange": "X", "interval": "Day",
                                     "is_active": True}], SERIES)
    # Made-up fetches: (hour, seq, close) of one bar; hour 3 delivers only another bar.
    closes = [(1, 0, 5.0), (1, 1, 6.0), (2, 0, 6.0), (4, 0, float("nan")), (5, 0, None), (6, 0, 6.0), (6, 0, 6.0)]
    fetches = [{"symbol": "S", "exchange": "X", "interval": "Day", "datetime": D(2024, 1, 1), "close": close, "seq": seq,
                "fetched_at": D(2024, 2, 1, hour)} for hour, seq, close in closes]
    fetches.append({**fetches[0], "datetime": D(2024, 1, 2), "fetched_at": D(2024, 2, 1, 3)})
    history = bar_history(series, spark.createDataFrame(fetches, FEED_BARS))
    found = [(r.valid_from.hour, r.valid_to and r.valid_to.hour, r.close)
             for r in history.where("ts = TIMESTAMP_NTZ '2024-01-01 00:00:00'").orderBy("valid_from").collect()]
    assert found == [(1, 4, 6.0), (4, 6, None), (6, None, 6.0)]
    for hour, expected in [(0, []), (1, [6.0]), (3, [6.0, 5.0]), (4, [None, 5.0]), (7, [6.0, 5.0])]:
        assert [r.close for r in bars_as_of(history, D(2024, 2, 1, hour)).orderBy("ts").collect()] == expected


def test_series_with_one_key_become_one(spark):
    def registered(i, symbol, source=None, active=False):
        return {"series_id": i, "name": f"n{i}", "symbol": symbol, "exchange": "X", "interval": "Day", "source": source,
                "is_active": active}

    series = spark.createDataFrame([registered(1, "abc"), registered(2, "ABC ", active=True), registered(3, "Abc", "TE"),
                                    registered(4, "other")], SERIES)
    bars = spark.createDataFrame([
        (r, s, ts, c, c, c, c, 1.0, 9.0, 9.0, D(2024, 1, 1)) for r, s, ts, c in [
            ("a", 1, D(2024, 1, 1), 10.0), ("b", 2, D(2024, 1, 1), 11.0), ("c", 2, D(2024, 1, 2), 12.0),
            ("d", 3, D(2024, 1, 3), 13.0), ("e", 4, D(2024, 1, 1), 1.0), ("f", 4, D(2024, 1, 1), 2.0),
            ("g", 7, None, 1.0), ("h", 7, None, 2.0), ("i", None, D(2024, 1, 1), 1.0)]], BARS)
    merged = series_merge(series, bars, new_table_path(spark, "series_merge"))
    assert {(r.series_id, r.is_active) for r in merged.series.collect()} == {(1, True), (4, False)}
    assert {(r.record_id, r.series_id, r.reason) for r in merged.left_out.collect()} == {
        ("b", 2, "repeated_time"), ("d", 3, "other_interval"), ("e", 4, "repeated_time")}
    assert {(r.record_id, r.series_id, r.close_change) for r in merged.bars.collect()} == {
        ("a", 1, 9.0), ("c", 1, 2.0), ("f", 4, 9.0), ("g", 7, 9.0), ("h", 7, 9.0), ("i", None, 9.0)}
    again = series_merge(merged.series, merged.bars, new_table_path(spark, "series_merge"))
    assert again.left_out.count() == 0
    assert again.bars.exceptAll(merged.bars).count() == 0 and again.series.exceptAll(merged.series).count() == 0
    broken = constraint_audit(merged.series, merged.bars).where("rule = 'duplicate_key'")
    assert {r.row_id for r in broken.collect()} == {"g", "h"}  # bars without a time stay as they are
