"""Where a series' chart lives and what its CSV export is called."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Page address prefix of the chart host; a series' page is this plus its symbol.
DEFAULT_CHART_BASE = "https://charts.example.test/"


def chart_url(symbol: Column, base: str = DEFAULT_CHART_BASE) -> Column:
    """Chart page address: base followed by the symbol exactly as stored (exchange ignored)."""
    return F.concat(F.lit(base), symbol)


def export_name(symbol: Column) -> Column:
    """CSV file name: the symbol with every '/' replaced by '_', plus '.csv'."""
    return F.concat(F.translate(symbol, "/", "_"), F.lit(".csv"))


def symbol_of_url(url: Column, base: str = DEFAULT_CHART_BASE) -> Column:
    """The symbol part of a chart address; NULL when the address does not start with base."""
    return F.when(url.startswith(base), F.substring(url, len(base) + 1, 1 << 30))
