"""barsmith: market price series on Spark.

A catalog of instruments drives the loading of price bars from landed feed
files, captured chart text and trade ticks; bars are upserted without
duplicates, close-to-close changes are kept current, every load outcome is
logged, and a currency-converted report and CSV exports are served. Every
operator is a DataFrame-to-DataFrame function over all series at once.
"""

__version__ = "0.1.0"
