"""Source adapters: each route's landed input turned into one combined bar batch.

An adapter is a function ``(series, landed, **options) -> bar batch`` for one
route. ``ADAPTERS`` maps a route code to its adapter and the name of the
landed table it reads; users add a source by adding an entry. Batches are
combined with ``unionByName``; no Python runs per row.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame

from barsmith.functions.intervals import CHART, FEED
from barsmith.sources.chart import chart_ingest
from barsmith.sources.feed import feed_ingest

Adapter = Callable[..., DataFrame]

ADAPTERS: dict[str, tuple[Adapter, str]] = {
    FEED: (feed_ingest, "feed_bars"),
    CHART: (chart_ingest, "chart_points"),
}


def multi_source_ingest(series: DataFrame, landed: dict[str, DataFrame],
                        adapters: dict[str, tuple[Adapter, str]] | None = None) -> DataFrame:
    """Bar batches of every registered route combined into one.

    ``landed`` maps a landed table name to its DataFrame. Series with an
    unknown route and inactive series contribute nothing.
    """
    batches = [fn(series, landed[table]) for fn, table in (adapters or ADAPTERS).values()]
    out = batches[0]
    for b in batches[1:]:
        out = out.unionByName(b)
    return out
