"""A whole load run repeated (after a crash or by mistake) changes nothing."""

import uuid

from barsmith.operators.upsert import load_counts
from barsmith.plans import cycle
from barsmith.sources.adapters import multi_source_ingest
from barsmith.sources.tables import read_path, read_table, shared_root


def test_repeated_run_adds_no_log_rows_and_same_bars(spark, tables_in):
    tables = tables_in("odd")
    series, bars, feed, points, attempts = (read_table(spark, tables, n) for n in
                                            ("series", "bars", "feed_bars", "chart_points", "attempts"))
    landed = {"feed_bars": feed, "chart_points": points}
    root = f"{shared_root(spark)}/test-replay-{uuid.uuid4().hex}"
    log_path = f"{root}/run_log"
    first = cycle.ingest_run(spark, series, bars, landed, f"{root}/a", attempts=attempts, run_log_path=log_path)
    n_log = read_path(spark, log_path, "run_log").count()
    second = cycle.ingest_run(spark, series, bars, landed, f"{root}/b", attempts=attempts,
                              existing_log=read_path(spark, log_path, "run_log"), run_log_path=log_path)
    assert read_path(spark, log_path, "run_log").count() == n_log == first.run_log.count()
    assert sorted(map(tuple, first.bars.collect())) == sorted(map(tuple, second.bars.collect()))
    assert sorted(map(tuple, first.series.collect())) == sorted(map(tuple, second.series.collect()))
    # Stamped series are exactly those with a SUCCESS line.
    ok = {int(r.series_id) for r in first.run_log.where("status = 'SUCCESS'").collect()}
    stamped = {r.series_id for r in first.series.where("last_success = TIMESTAMP_NTZ'2024-07-01 00:00:00'").collect()}
    before = {r.series_id for r in series.where("last_success = TIMESTAMP_NTZ'2024-07-01 00:00:00'").collect()}
    assert stamped == ok | before


def test_only_series_with_a_successful_attempt_are_loaded(spark, tables_in):
    tables = tables_in("sf0.01")
    series, bars, feed, points, attempts = (read_table(spark, tables, n) for n in
                                            ("series", "bars", "feed_bars", "chart_points", "attempts"))
    landed = {"feed_bars": feed, "chart_points": points}
    root = f"{shared_root(spark)}/test-success-{uuid.uuid4().hex}"
    result = cycle.ingest_run(spark, series, bars, landed, root, attempts=attempts)
    submitted = dict(map(tuple, load_counts(multi_source_ingest(series, landed)).collect()))
    log = result.run_log.collect()
    ok = {int(r.series_id): r.message for r in log if r.status == "SUCCESS"}
    failed = {int(r.series_id) for r in log if r.status == "FAILED"}
    assert ok and failed & submitted.keys()
    assert ok == {s: f"Inserted {submitted.get(s, 0)} rows" for s in ok}
    old = {r.record_id for r in bars.select("record_id").collect()}
    loaded = {r.series_id for r in result.bars.select("record_id", "series_id").collect() if r.record_id not in old}
    assert loaded and loaded <= ok.keys()
