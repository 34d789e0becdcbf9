"""Source routing and interval codes as column expressions.

Lookups are exact: letter case and blanks count, as with dictionary keys.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

FEED = "TV"
CHART = "TE"
KNOWN_ROUTES = (FEED, CHART)

# The feed's interval codes, as the feed provider names them.
FEED_INTERVALS = ("1", "3", "5", "15", "30", "45", "1H", "2H", "3H", "4H", "Day", "Week", "Month")
FEED_DEFAULT_INTERVAL = "Day"

# Chart interval attributes: daily charts for 'Day', weekly for everything else.
CHART_DAILY = "1d"
CHART_WEEKLY = "1w"

# Bucket length in minutes of each intraday feed code; Day, Week and Month are calendar buckets.
INTRADAY_MINUTES = {"1": 1, "3": 3, "5": 5, "15": 15, "30": 30, "45": 45,
                    "1H": 60, "2H": 120, "3H": 180, "4H": 240}


def route(source: Column) -> Column:
    """'TV' for NULL or empty source, the source itself when exactly 'TV' or 'TE', else NULL."""
    return (F.when(source.isNull() | (source == F.lit("")), F.lit(FEED))
            .when(source.isin(*KNOWN_ROUTES), source)
            .otherwise(F.lit(None).cast("string")))


def feed_interval(interval: Column) -> Column:
    """The feed's code for a catalog interval: itself when a feed code, else 'Day'."""
    return F.when(interval.isin(*FEED_INTERVALS), interval).otherwise(F.lit(FEED_DEFAULT_INTERVAL))


def chart_interval(interval: Column) -> Column:
    """The chart's interval attribute: '1d' for exactly 'Day', '1w' for anything else."""
    return F.when(interval == F.lit("Day"), F.lit(CHART_DAILY)).otherwise(F.lit(CHART_WEEKLY))


def resolved_interval(route_col: Column, interval: Column) -> Column:
    """Interval code understood by the route's source; NULL for an unknown route."""
    return (F.when(route_col == F.lit(FEED), feed_interval(interval))
            .when(route_col == F.lit(CHART), chart_interval(interval))
            .otherwise(F.lit(None).cast("string")))
