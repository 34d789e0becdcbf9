"""What the training-data operations share: input tables, the held-out fold, bounded label samples
and intermediate tables in the cluster's shared folder."""

from __future__ import annotations

import ctypes
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from pyspark.sql.window import Window

from barsmith.sources.tables import new_table_path, table_path, write_and_reload


def read(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """The Parquet table ``name`` in ``tables_dir``."""
    return spark.read.parquet(table_path(tables_dir, name))


def staged(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once to the shared folder and read back.

    Later stages and lost executors start from the files, and Spark knows their true size when it
    chooses how to join them.
    """
    return write_and_reload(df, new_table_path(df.sparkSession, name))


def held_out(doc_id: Column) -> Column:
    """True for the quarter of documents that no model may learn from; null ids are never held out."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2, F.lit(False))


def bounded_sample(rows: DataFrame, id_col: str, label_col: str, per_label: int) -> DataFrame:
    """At most ``per_label`` rows (1000 at most) of each non-null label, the same ones on every run.

    Rows are ranked by a hash of their id, so each task keeps only its own first ``per_label`` ids of
    a label before anything is shuffled; the full rows are fetched afterwards.
    """
    if per_label > 1000:
        raise ValueError("per_label must not exceed 1000, or whole labels would be sorted in one task")
    order = Window.partitionBy(label_col).orderBy(F.xxhash64(id_col), id_col)
    chosen = (rows.filter(F.col(label_col).isNotNull() & F.col(id_col).isNotNull())
              .select(id_col, label_col)
              .withColumn("_rank", F.row_number().over(order))
              .filter(F.col("_rank") <= per_label).select(id_col).distinct())
    return rows.join(F.broadcast(chosen), id_col, "left_semi")


def add_from_arrow(df: DataFrame, new: str, compute: Callable[[pa.RecordBatch], list[pa.Array]],
                   max_bytes: int | None = None) -> DataFrame:
    """``df`` with the columns declared in ``new``, computed from Arrow batches.

    ``compute`` gets a batch of all columns of ``df`` and returns one array for each new column. As
    with ``withColumn``, a column of the same name is replaced. With ``max_bytes``, batches are cut so
    that their ``text`` column holds about so much.
    """
    added = StructType.fromDDL(new)
    taken = {name.lower() for name in added.names}
    df = df.select(*[F.col(f"`{c}`") for c in df.columns if c.lower() not in taken])
    schema = StructType([*df.schema.fields, *added.fields])
    names = schema.names

    def run(batches):
        for batch in batches:
            for start, rows in slices(batch.column("text"), max_bytes) if max_bytes else [(0, batch.num_rows)]:
                part = batch.slice(start, rows)
                yield pa.RecordBatch.from_arrays([*part.columns, *compute(part)], names=names)
        free_memory()

    return df.mapInArrow(run, schema)


def free_memory() -> None:
    """Give unused memory back to the system; called at a task's end, as its worker process lives on."""
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # only some C libraries have it
    if trim:
        trim(0)


def slices(texts: pa.Array, max_bytes: int) -> list[tuple[int, int]]:
    """Consecutive (first row, row count) ranges of about ``max_bytes`` of text each.

    A longer single text gets a range of its own.
    """
    sizes = np.asarray(pc.fill_null(pc.binary_length(texts), 0), dtype=np.int64)
    group = np.cumsum(sizes) // max_bytes
    starts = [0, *(np.flatnonzero(np.diff(group)) + 1).tolist(), len(sizes)]
    return [(a, b - a) for a, b in zip(starts, starts[1:]) if b > a]
