"""CSV export of chart captures, one folder per capture.

Every capture's drawn, parseable points are written as CSV with the header
DateTime,Open,High,Low,Close,Volume, in position order, times as
YYYY-MM-DDTHH:MM:SS, prices as plain decimal numbers and Volume empty. The
files of all captures are written by one job partitioned by (interval,
export_name); a capture without rows gets no folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType, TimestampNTZType

from barsmith.functions.locators import DEFAULT_CHART_BASE, export_name, symbol_of_url
from barsmith.sources.chart import points_filter

CSV_HEADER = ["DateTime", "Open", "High", "Low", "Close", "Volume"]
CSV_TIME_FORMAT = "yyyy-MM-dd'T'HH:mm:ss"

EXPORT_READ_SCHEMA = StructType(
    [StructField("DateTime", TimestampNTZType())]
    + [StructField(c, DoubleType()) for c in CSV_HEADER[1:]]
    + [StructField("interval", StringType()), StructField("export_name", StringType())])


def plain_decimal(x) -> F.Column:
    """A double as plain decimal text (no exponent), shortest digits that read back equal."""
    digits = F.format_string("%.340f", x)  # a double has no digit beyond the 340th place
    return F.when(x.isNotNull(), F.regexp_replace(F.regexp_replace(digits, r"0+$", ""), r"\.$", ""))


def export_rows(chart_points: DataFrame, base: str = DEFAULT_CHART_BASE) -> DataFrame:
    """Rows to export: every capture under ``base`` with its export name and good points."""
    pts = points_filter(chart_points)
    symbol = symbol_of_url(F.col("url"), base)
    return (pts.where(symbol.isNotNull())
            .select("interval", export_name(symbol).alias("export_name"), "point_idx",
                    F.col("ts").alias("DateTime"),
                    *[F.col(c.lower()).alias(c) for c in CSV_HEADER[1:5]],
                    F.lit(None).cast("double").alias("Volume")))


def chart_csv_export(chart_points: DataFrame, out_dir: str,
                     base: str = DEFAULT_CHART_BASE) -> DataFrame:
    """Write one CSV folder per capture under ``out_dir`` and return the lines read back."""
    rows = export_rows(chart_points, base)
    text = rows.select(
        "interval", "export_name", "point_idx", "DateTime",
        *[plain_decimal(F.col(c)).alias(c) for c in CSV_HEADER[1:5]], "Volume")
    (text.repartition("interval", "export_name")
     .sortWithinPartitions("interval", "export_name", "point_idx")
     .select(*CSV_HEADER, "interval", "export_name")
     .write.mode("errorifexists")
     .partitionBy("interval", "export_name")
     .option("header", True)
     .option("timestampNTZFormat", CSV_TIME_FORMAT)
     .csv(out_dir))
    return read_export(rows.sparkSession, out_dir)


def read_export(spark: SparkSession, out_dir: str) -> DataFrame:
    """Exported CSV lines as typed rows with their interval and export_name."""
    return (spark.read.schema(EXPORT_READ_SCHEMA).option("header", True)
            .option("timestampNTZFormat", CSV_TIME_FORMAT).csv(out_dir)
            .select("interval", "export_name", *CSV_HEADER))
