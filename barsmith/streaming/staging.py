"""Continuous loads: a staging stream, and a step that follows it micro-batch by micro-batch.

Landed files are read with Structured Streaming and written, typed and keyed, to a staging table by
the built-in file sink. Every staged row carries its micro-batch's ``load`` number, which is a
partition of the staging table. The stream's checkpoint and the sink's own log stage each landed file
exactly once, also after a stop.

While the stream runs, ``follow`` hands each finished micro-batch to an apply step. What that step
changes is appended to the load's tables under a new ``version``; rows of a key replace those of
earlier versions when a table is read. Nothing is rewritten or deleted, so an apply costs what its
micro-batch touches, and every version stays readable. A micro-batch is recorded as applied only after
its rows are written. After a stop in between it is applied again, and the unrecorded rows are replaced
by equal ones.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType
from pyspark.sql.utils import AnalysisException

POLL_SECONDS = 0.5
PROGRESS = StructType([StructField("load", LongType()), StructField("version", LongType())])


class StagedLoad:
    """The tables and the progress of one continuous load under ``root``."""

    def __init__(self, spark: SparkSession, root: str, staged_schema: StructType):
        self.spark = spark
        self.root = root.rstrip("/")
        self.staged_schema = StructType([*staged_schema.fields, StructField("load", LongType())])
        self.version = self.read("progress", PROGRESS).agg(F.max("version")).first()[0] or 0
        """The newest version whose rows count, 0 before the first."""

    def read(self, table: str, schema: StructType) -> DataFrame:
        """All rows of one of the load's tables, none when it was never written."""
        try:
            return self.spark.read.schema(schema).parquet(f"{self.root}/{table}")
        except AnalysisException:
            return self.spark.createDataFrame([], schema)

    def staged(self) -> DataFrame:
        """All staged rows with their ``load`` number."""
        return self.read("staged", self.staged_schema)

    def append(self, rows: DataFrame, table: str, version: int) -> DataFrame:
        """Add ``rows`` to a table as part of ``version``; returns them as written, so that Spark knows their size."""
        rows.write.mode("errorifexists").parquet(f"{self.root}/{table}/version={version}")
        return self.read(f"{table}/version={version}", rows.schema)

    def versions(self, table: str, schema: StructType) -> DataFrame:
        """Rows of all recorded versions of a table, with their ``version``."""
        with_version = StructType([*schema.fields, StructField("version", LongType())])
        return self.read(table, with_version).where(F.col("version") <= self.version)

    def newest(self, table: str, schema: StructType, keys: list[str]) -> DataFrame:
        """The rows that are valid now: those of each key's newest version."""
        return newest_rows(self.versions(table, schema), schema, keys)

    def pending(self) -> list[int]:
        """Load numbers that are staged but not applied yet, oldest first."""
        loads = self.staged().select("load").distinct().join(self.read("progress", PROGRESS), "load", "left_anti")
        return sorted(row["load"] for row in loads.collect())

    def apply_pending(self, apply: Callable[[DataFrame, int], None]) -> None:
        """Call ``apply`` with the rows of each pending micro-batch and the version it makes."""
        for load in self.pending():
            version = max(self.version + 1, time.time_ns() // 1_000_000)  # never that of an apply that was stopped
            apply(self.staged().where(F.col("load") == load).drop("load"), version)
            (self.spark.createDataFrame([(load, version)], PROGRESS).coalesce(1)
             .write.mode("append").parquet(f"{self.root}/progress"))
            self.version = version

    def follow(self, stream: DataFrame, apply: Callable[[DataFrame, int], None],
               partition_by: tuple[str, ...] = ()) -> None:
        """Stage every landed file not staged yet, and apply each micro-batch as soon as it is complete."""
        query = (stream.withColumn("load", F.unix_millis(F.current_timestamp()))  # one value for a micro-batch
                 .writeStream.format("parquet").queryName(f"stage_{uuid.uuid4().hex[:8]}")
                 .partitionBy("load", *partition_by)
                 .option("checkpointLocation", f"{self.root}/checkpoint")
                 .trigger(availableNow=True).start(f"{self.root}/staged"))
        try:
            seen, finished = None, False
            while not finished:
                finished = query.awaitTermination(POLL_SECONDS)
                progress = query.lastProgress
                if finished or (progress is not None and progress["batchId"] != seen):
                    seen = None if progress is None else progress["batchId"]
                    self.apply_pending(apply)
        finally:
            query.stop()


def newest_rows(versions: DataFrame, schema: StructType, keys: list[str]) -> DataFrame:
    """Of rows with a ``version``, each key's newest."""
    others = [c for c in schema.names if c not in keys]
    return (versions.groupBy(*keys).agg(F.max_by(F.struct(*others), "version").alias("_row"))
            .select(*[F.col(c) if c in keys else F.col(f"_row.{c}").alias(c) for c in schema.names]))


def landed_files(spark: SparkSession, landing_dir: str, schema: StructType, max_files_per_trigger: int | None) -> DataFrame:
    """Landed Parquet files as a stream, at most so many of them in a micro-batch."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(landing_dir)
