"""Stored tables kept in a relational database instead of Parquet.

The catalog, bars and run log can live in any database with a JDBC driver.
Reads are split into parallel range scans on a numeric column when bounds
are given, and cast to the library's declared types; writes are batched.
Neither function is used by the Parquet-based jobs; they exist so the same
operators can run against a database-held catalog or bar table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barsmith.schemas import TABLES


def read_jdbc(spark: SparkSession, url: str, db_table: str, name: str, properties: dict[str, str],
              partition_column: str | None = None, lower_bound: int | None = None,
              upper_bound: int | None = None, num_partitions: int | None = None) -> DataFrame:
    """Read ``db_table`` and return it with the columns and types of table ``name``.

    With ``partition_column`` and its bounds the read runs as
    ``num_partitions`` parallel range queries instead of one connection.
    """
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", db_table)
    for k, v in properties.items():
        reader = reader.option(k, v)
    if partition_column is not None:
        reader = (reader.option("partitionColumn", partition_column)
                  .option("lowerBound", lower_bound).option("upperBound", upper_bound)
                  .option("numPartitions", num_partitions))
    df = reader.load()
    schema = TABLES[name]
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def write_jdbc(df: DataFrame, url: str, db_table: str, properties: dict[str, str],
               mode: str = "append", batch_size: int = 10_000) -> None:
    """Write ``df`` to ``db_table`` with batched inserts, one connection per partition."""
    writer = (df.write.format("jdbc").mode(mode).option("url", url).option("dbtable", db_table)
              .option("batchsize", batch_size))
    for k, v in properties.items():
        writer = writer.option(k, v)
    writer.save()
