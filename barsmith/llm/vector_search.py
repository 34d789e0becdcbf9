"""Nearest neighbours by a block matrix join with int8 products.

Queries and candidates are dealt into blocks of bounded size, and every query block meets every
candidate block once. A meeting multiplies int8 copies of both blocks. What rounding took from each
vector is known exactly, so the product gives a lower and an upper bound of every distance. Only pairs
whose lower bound doesn't exceed the k-th smallest upper bound are computed from the original vectors
in double precision. Each meeting sends at most k neighbours of a query on, and these short lists are
merged at the end. The result is exact.

Defined results: vectors that are null, empty, zero or hold a null or non-finite component take no
part. Vectors of another length are never neighbours. A query has fewer than k neighbours when there
are fewer candidates, and none when there is no other vector. A query is never its own neighbour; ties
go to the smaller id. An id that occurs twice is two candidates but one query, with the smaller vector.
"""

from __future__ import annotations

import heapq

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from barsmith.llm.shared import read

QUERY_BLOCK = 4096  # queries of a block on average
CANDIDATE_BLOCK = 16384  # candidates of a block on average
TILE = 2048  # candidates multiplied at once
NEIGHBOURS = 10


def usable(vectors: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """The vectors that can be compared, as (id, vector)."""
    v = F.col(vector_col)
    infinite = F.lit(float("inf"))
    return (vectors.select(F.col(id_col).cast("bigint").alias("id"), v.cast("array<double>").alias("vector"))
            .filter(F.col("id").isNotNull() & (F.size("vector") > 0)
                    & F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < infinite))
                    & F.exists("vector", lambda x: x != 0)))


def _quantised(x: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """int8 codes (as float32, whose products of such codes are exact), their scale and the rounding error's length."""
    scale = np.abs(x).max(1, keepdims=True) / 127
    codes = np.rint(x / scale)
    return codes.astype(np.float32), scale[:, 0], np.linalg.norm(x - codes * scale, axis=1)


def _distances(query: np.ndarray, candidates: np.ndarray) -> np.ndarray:
    return np.sqrt(((candidates - query) ** 2).sum(1))


def block_neighbours(query_ids, queries, candidate_ids, candidates, k: int) -> list[tuple[int, int, float]]:
    """(query id, candidate id, distance) of the k nearest candidates of each query of a block."""
    codes_q, scale_q, error_q = _quantised(queries)
    norm_q = (codes_q.astype(np.float64) ** 2).sum(1) * scale_q ** 2
    best: list[list[tuple[float, int]]] = [[] for _ in query_ids]  # heaps of (-distance, -id)
    for start in range(0, len(candidate_ids), TILE):
        ids, vectors = candidate_ids[start:start + TILE], candidates[start:start + TILE]
        codes, scale, error = _quantised(vectors)
        norm = (codes.astype(np.float64) ** 2).sum(1) * scale ** 2
        squared = norm_q[:, None] + norm - 2 * (codes_q @ codes.T) * (scale_q[:, None] * scale)
        rounded = np.sqrt(np.maximum(squared, 0))
        slack = (error_q[:, None] + error) + 1e-6 * (np.sqrt(norm_q)[:, None] + np.sqrt(norm))
        low, high = rounded - slack, rounded + slack
        high[query_ids[:, None] == ids] = np.inf
        limit = np.partition(high, k - 1, axis=1)[:, k - 1] if len(ids) > k else np.full(len(query_ids), np.inf)
        for q, heap in enumerate(best):
            within = min(limit[q], -heap[0][0]) if len(heap) == k else limit[q]
            near = np.flatnonzero((low[q] <= within) & (ids != query_ids[q]))
            for distance, candidate in zip(_distances(queries[q], vectors[near]).tolist(), ids[near].tolist()):
                entry = (-distance, -candidate)
                if len(heap) < k:
                    heapq.heappush(heap, entry)
                elif entry > heap[0]:
                    heapq.heapreplace(heap, entry)
    return [(q, -i, -d) for q, heap in zip(query_ids.tolist(), best) for d, i in heap]


def _matrix(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    vectors = table.column("vector").combine_chunks()
    flat = np.asarray(vectors.flatten(), dtype=np.float64)
    return np.asarray(table.column("id").combine_chunks()), flat.reshape(len(vectors), -1)


def nearest_neighbours(vectors: DataFrame, is_query: Column, k: int = NEIGHBOURS, id_col: str = "id",
                       vector_col: str = "vector") -> DataFrame:
    """The ``k`` nearest other vectors of each row for which ``is_query`` (on the column ``id``) holds.

    Returns query_id, rank, neighbour_id and distance. Both sides are dealt out by a hash of the id
    into as many blocks as their row counts ask for, so a task never holds more than about one block
    of each, and every pair of blocks is a key of its own.
    """
    rows = usable(vectors, id_col, vector_col).withColumn("width", F.size("vector"))
    counts = rows.agg(F.count("*").alias("n"), F.count_if(is_query).alias("q")).first()
    query_blocks = max(1, -(-counts["q"] // QUERY_BLOCK))
    spread = int(vectors.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    candidate_blocks = max(1, -(-counts["n"] // CANDIDATE_BLOCK), min(spread, counts["n"] // TILE))
    block = lambda n: F.pmod(F.xxhash64("id", F.lit(7)), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))

    queries = (rows.filter(is_query).groupBy("id", "width").agg(F.min("vector").alias("vector"))
               .select("id", "vector", "width").withColumn("q", block(query_blocks)).withColumn("c", every(candidate_blocks)))
    candidates = rows.withColumn("c", block(candidate_blocks)).withColumn("q", every(query_blocks))

    def meet(asked: pa.Table, others: pa.Table) -> pa.Table:
        found = []
        if asked.num_rows and others.num_rows:
            found = block_neighbours(*_matrix(asked), *_matrix(others), k)
        columns = list(zip(*found)) or [[], [], []]
        return pa.table([pa.array(columns[0], pa.int64()), pa.array(columns[1], pa.int64()),
                         pa.array(columns[2], pa.float64())], ["query_id", "neighbour_id", "distance"])

    keys = ("width", "q", "c")
    lists = (queries.groupBy(*keys).cogroup(candidates.groupBy(*keys))
             .applyInArrow(meet, "query_id bigint, neighbour_id bigint, distance double"))
    nearest = Window.partitionBy("query_id").orderBy("distance", "neighbour_id")
    return (lists.withColumn("rank", F.row_number().over(nearest)).filter(F.col("rank") <= k)
            .select("query_id", "rank", "neighbour_id", "distance"))


def embedding_neighbours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten nearest embeddings of every hundredth one, among all others."""
    found = nearest_neighbours(read(spark, tables_dir, "embeddings"), F.col("id") % 100 == 0,
                               id_col="vec_id", vector_col="embedding")
    return found.select("query_id", "rank", F.col("neighbour_id").alias("vec_id"), F.col("distance").alias("score"))
