"""Without small sides, operators fall back to shuffle joins with the same results."""

import contextlib
import io
import uuid

from barsmith.operators import upsert
from barsmith.sources.tables import read_table, shared_root


def _plan(df, extended: bool = False) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(extended=extended)
    return out.getvalue()


def test_upsert_through_shuffle_equals_broadcast(spark, tables_in):
    tables = tables_in("odd")
    bars, bar_batch = read_table(spark, tables, "bars"), read_table(spark, tables, "bar_batch")
    collapsed = upsert.batch_collapse(upsert.batch_normalize(bar_batch))
    broadcast_rows = sorted(map(tuple, upsert.bars_upsert(bars, collapsed).collect()))
    # Stop Spark from broadcasting the small test batch on its own size estimate.
    old = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        shuffled = upsert.bars_upsert(bars, collapsed)
        assert "SortMergeJoin" in _plan(shuffled)
        assert sorted(map(tuple, shuffled.collect())) == broadcast_rows
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", old)
    spill = f"{shared_root(spark)}/test-spill-{uuid.uuid4().hex}"
    materialized = upsert.upsert_for_refresh(bars, collapsed, spill)
    assert sorted(map(tuple, materialized.collect())) == broadcast_rows
    assert spill.removeprefix("file:") in " ".join(materialized.inputFiles())
