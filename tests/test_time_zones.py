"""Ids, run times and exported prices don't depend on time zones or on the size of a number."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from barsmith.functions.ids import bar_record_id, run_time
from barsmith.operators.export import plain_decimal


@pytest.fixture
def new_york(spark):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    yield spark
    spark.conf.set("spark.sql.session.timeZone", before)


def test_hourly_bars_keep_unique_ids_where_clocks_change(new_york):
    hours = new_york.range(48).select(
        F.expr("TIMESTAMP_NTZ'2024-03-09 12:30:00' + make_dt_interval(0, id)").alias("ts"))
    assert hours.select(bar_record_id(F.lit(1), F.col("ts")).alias("id")).distinct().count() == 48


def test_run_time_is_not_shifted(new_york):
    at = dt.datetime(2024, 7, 1, 0, 0)
    assert new_york.range(1).select(run_time(at).cast("string").alias("t")).first().t == "2024-07-01 00:00:00"


def test_exported_prices_read_back_equal(spark):
    prices = [0.00012345678901234567, 1e-19, 1.5e21, 75.17, -0.1, 0.0, 123456789.12345678]
    df = spark.createDataFrame([(p,) for p in prices], "p double")
    text = [r.t for r in df.select(plain_decimal(F.col("p")).alias("t")).collect()]
    assert [float(t) for t in text] == prices
    assert not any("e" in t.lower() for t in text)
