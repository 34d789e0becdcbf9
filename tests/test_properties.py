"""Properties that must hold for any input: replay safety, order and partitioning invariance."""

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F

from barsmith.functions.text import parse_tooltip
from barsmith.operators import changes, upsert
from barsmith.schemas import BAR_BATCH_LANDED, BARS

SETTINGS = settings(max_examples=8, deadline=None,
                    suppress_health_check=[HealthCheck.function_scoped_fixture, HealthCheck.too_slow])

days = st.integers(min_value=0, max_value=120)
price = st.one_of(st.none(), st.floats(min_value=-5, max_value=5, allow_nan=False).map(lambda x: round(x, 2)))


def _bars(spark, rows):
    out = [(f"r{i:04d}", sid, None if d is None else dt.datetime(2023, 1, 1) + dt.timedelta(days=d),
            p, p, p, p, 1.0, None, None, dt.datetime(2023, 1, 1)) for i, (sid, d, p) in enumerate(rows)]
    return spark.createDataFrame(out, BARS)


@SETTINGS
@given(st.lists(st.tuples(st.integers(1, 3), st.one_of(st.none(), days), price), min_size=1, max_size=60))
def test_month_split_window_equals_plain_window(spark, rows):
    bars = _bars(spark, rows).repartition(3)
    w = Window.partitionBy("series_id").orderBy(F.col("ts").asc_nulls_first(), "record_id")
    plain = {r.record_id: (r.a, r.p) for r in bars.select(
        "record_id", F.row_number().over(w).alias("a"), F.lag("close").over(w).alias("p")).collect()}
    split = {r.record_id: (r.rn_asc, r.prev_close) for r in changes.with_series_order(bars).collect()}
    assert split == plain


@SETTINGS
@given(st.lists(st.tuples(st.integers(1, 2), days, price), min_size=1, max_size=30),
       st.lists(st.tuples(st.integers(1, 3), days, price), min_size=1, max_size=30))
def test_upsert_is_idempotent_and_keeps_keys_unique(spark, stored, batch_rows):
    seen, unique = set(), []
    for sid, d, p in stored:
        if (sid, d) not in seen:
            seen.add((sid, d))
            unique.append((sid, d, p))
    bars = _bars(spark, unique)
    batch = spark.createDataFrame(
        [(sid, i, dt.datetime(2023, 1, 1) + dt.timedelta(days=d), p, p, p, p, None, None, None, 6)
         for i, (sid, d, p) in enumerate(batch_rows)], BAR_BATCH_LANDED)
    collapsed = upsert.batch_collapse(upsert.batch_normalize(batch))
    once = upsert.bars_upsert(bars, collapsed)
    twice = upsert.bars_upsert(once, collapsed)
    assert sorted(map(tuple, once.collect())) == sorted(map(tuple, twice.collect()))
    keys = once.groupBy("series_id", "ts").count().where("count > 1").count()
    assert keys == 0
    assert once.count() == len(unique) + collapsed.join(bars, ["series_id", "ts"], "left_anti").count()
    # Collapsed prices are those of the last record per key.
    last = {}
    for sid, d, p in batch_rows:
        last[(sid, d)] = p
    got = {(r.series_id, (r.ts - dt.datetime(2023, 1, 1)).days): r.close for r in once.collect()
           if (r.series_id, (r.ts - dt.datetime(2023, 1, 1)).days) in last}
    assert got == last


@SETTINGS
@given(st.lists(st.tuples(st.integers(1, 3), days, price), min_size=1, max_size=50), st.integers(1, 7))
def test_change_refresh_does_not_depend_on_partitioning(spark, rows, parts):
    seen, unique = set(), []
    for sid, d, p in rows:
        if (sid, d) not in seen:
            seen.add((sid, d))
            unique.append((sid, d, p))
    bars = _bars(spark, unique)
    series = spark.createDataFrame([(1, True, None), (2, True, dt.datetime(2024, 1, 1)), (3, None, None)],
                                   "series_id long, is_active boolean, last_success timestamp_ntz")
    a = sorted(map(tuple, changes.changes_apply(series, bars).collect()))
    b = sorted(map(tuple, changes.changes_apply(series, bars.repartition(parts)).collect()))
    assert a == b


def test_tooltip_numbers_drop_signs_and_commas(spark):
    tooltip = "Open: +2,060 (+0.2%) High: 1,5 Low: -3.25 Close: 1e3"
    df = spark.createDataFrame([(tooltip,)], "t string")
    assert tuple(df.select(*[c.alias(n) for n, c in parse_tooltip(F.col("t")).items()]).first()) == (2060.0, 15.0, -3.25, 1.0)
