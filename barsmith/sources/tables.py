"""Reading and writing the stored tables.

Tables are Parquet folders. Reads always carry a declared schema so that
column pruning and filter pushdown reach the scan and no schema is inferred.
Writes never go to a path that is being read: every new table state lands in
a fresh folder under the session's shared checkpoint directory (or a caller
supplied path) and is read back from there.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from barsmith.schemas import TABLES


def table_path(root: str, name: str) -> str:
    """Path of table ``name`` inside a folder of ``<name>.parquet`` tables."""
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read table ``name`` from ``root`` with its declared schema."""
    return spark.read.schema(TABLES[name]).parquet(table_path(root, name))


def read_path(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read a table folder written by this library with the schema of ``name``."""
    return spark.read.schema(TABLES[name]).parquet(path)


def shared_root(spark: SparkSession) -> str:
    """The cluster-shared folder named by ``spark.checkpoint.dir``.

    Falls back to the checkpoint directory set on the SparkContext. Raises
    when neither is set: the library never picks a machine-local folder.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; it must name a folder shared by all executors"
        )
    return root.rstrip("/")


def new_table_path(spark: SparkSession, name: str) -> str:
    """A fresh, never-used folder for a new state of table ``name``."""
    return f"{shared_root(spark)}/barsmith/{name}/{uuid.uuid4().hex}"


def write_and_reload(df: DataFrame, path: str, name: str | None = None,
                     partition_by: list[str] | None = None) -> DataFrame:
    """Write ``df`` to a new Parquet folder and return the table read back.

    Reading back cuts the lineage, so later stages (and executor loss) start
    from the written files instead of recomputing the whole plan.
    """
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    spark = df.sparkSession
    if name is not None and not partition_by:
        return read_path(spark, path, name)
    return spark.read.parquet(path)


def write_bars(df: DataFrame, path: str) -> DataFrame:
    """Write a bars table to a new folder, each file sorted by (series_id, ts), and read it back.

    Sorting inside each task costs no shuffle and makes every file's row
    groups cover narrow series ranges, so scans filtered on a series (the rate
    series, a set of series) skip most row groups by their min/max statistics.
    """
    return write_and_reload(df.sortWithinPartitions("series_id", "ts"), path, "bars")
