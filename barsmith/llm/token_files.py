"""Token ids of documents in Parquet files made for selective reads.

Each row is one document: its id, its position in the whole token stream and the list of its token
ids. Files and rows are in ascending id order. Ids are dictionary-encoded (a vocabulary fits in one
dictionary page, so an id takes 16 bits); ids and positions that don't repeat fall back to delta
encoding. Small row groups and pages with their own minimum and maximum let a reader fetch a range of
documents, or only the positions, without touching the rest.

Defined results: a null or empty text is a document that holds the end id only. Documents of the same
id lie side by side, ordered by text. Rows with a null id come first. An empty table gives no rows.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barsmith.llm.byte_tokens import byte_tokenizer, default_tokenizer
from barsmith.llm.shared import read, slices
from barsmith.sources.tables import new_table_path

END_ID = 2
SLICE_BYTES = 6_000_000  # text encoded at once; a longer single document is encoded alone

LAYOUT = {
    "parquet.writer.version": "PARQUET_2_0",  # delta encoding where a dictionary doesn't pay
    "parquet.enable.dictionary": "true",
    "parquet.dictionary.page.size": str(1 << 20),
    "parquet.block.size": str(32 << 20),
    "parquet.page.size": str(256 << 10),
    "parquet.page.row.count.limit": "2000",
    "compression": "zstd",
}


def _token_rows(tokenizer: str, end_id: int):
    """Rows of one file: documents with their ids and the number of ids before them in this file."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, before = TaskContext.get().partitionId(), 0
        for whole in batches:
            for start, rows in slices(whole.column(1), SLICE_BYTES):
                batch = whole.slice(start, rows)
                ids, offsets = byte_tokenizer(tokenizer).encode(batch.column(1))
                ids = np.insert(ids, offsets[1:], end_id)
                offsets = offsets + np.arange(rows + 1)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0), pa.array(np.full(rows, part, np.int32)), pa.array(before + offsets[:-1]),
                     pa.array(np.diff(offsets)),
                     pa.ListArray.from_arrays(pa.array(offsets.astype(np.int32)), pa.array(ids.view(np.int32)))],
                    ["doc_id", "file_no", "file_start", "n_tokens", "token_ids"])
                before += int(offsets[-1])
        byte_tokenizer(tokenizer).forget()
    return run


def write_token_files(documents: DataFrame, path: str, tokenizer: str, end_id: int = END_ID) -> None:
    """Encode ``documents`` (doc_id, text) and write them to the new folder ``path`` in id order."""
    (documents.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string"))
     .repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
     .mapInArrow(_token_rows(tokenizer, end_id),
                 "doc_id bigint, file_no int, file_start bigint, n_tokens bigint, token_ids array<int>")
     .write.options(**LAYOUT).parquet(path))


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Documents of a token folder: doc_id, start (ids of all documents before it), n_tokens, token_ids.

    A filter on ``doc_id`` skips row groups and pages, and a query that doesn't use ``token_ids``
    doesn't read them. The start of each file follows from the sizes of the files before it; that
    table has one row for each file, so it is small enough to broadcast.
    """
    files = spark.read.parquet(path)
    sizes = files.groupBy("file_no").agg(F.sum("n_tokens").alias("n")).collect()
    first, starts = 0, []
    for row in sorted(sizes, key=lambda r: r["file_no"]):
        starts.append((row["file_no"], first))
        first += row["n"]
    first_of_file = spark.createDataFrame(starts, "file_no int, first bigint")
    return (files.join(F.broadcast(first_of_file), "file_no")
            .select("doc_id", (F.col("first") + F.col("file_start")).alias("start"), "n_tokens", "token_ids"))


def with_checksum(tokens: DataFrame, ids_col: str = "token_ids") -> DataFrame:
    """``tokens`` with the CRC-32 of each id list (little-endian, four bytes an id) in its place."""
    names = [c for c in tokens.columns if c != ids_col]
    schema = tokens.select(*names, F.lit(0).cast("bigint").alias("ids_crc32")).schema

    def run(batches):
        for batch in batches:
            lists = batch.column(len(names))
            offsets = np.asarray(lists.offsets)
            data = np.asarray(lists.flatten()).astype("<u4", copy=False)
            offsets = offsets - offsets[0]
            sums = [zlib.crc32(data[a:b]) for a, b in zip(offsets.tolist(), offsets[1:].tolist())]
            yield pa.RecordBatch.from_arrays([*batch.columns[:len(names)], pa.array(sums, pa.int64())], schema.names)

    return tokens.select(*names, ids_col).mapInArrow(run, schema)


def document_token_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write every document's token ids, read the files back and return positions and checksums."""
    path = new_table_path(spark, "document_tokens")
    write_token_files(read(spark, tables_dir, "documents"), path, default_tokenizer())
    return with_checksum(read_token_files(spark, path)).select("doc_id", "start", "n_tokens", "ids_crc32")
