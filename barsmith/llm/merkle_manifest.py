"""A Merkle manifest of a dataset: one root digest, and short proofs that a record belongs to it.

Records are the leaves of one tree for each part of the dataset, such as a language; the trees' roots are
the leaves of a last tree. Every ``FAN`` consecutive nodes are hashed into their parent while several
remain. A digest is the SHA-256 of the concatenated inputs, where digests count as lowercase hex text.

Trees are stored as aligned blocks of ``ROWS`` rows of nodes. A block is one row of the manifest, and its
nodes lie in van Emde Boas order: the upper half of the rows first, then each tree below it, all split
again in the same way, so that a path from leaf to root stays within few pages at any page size.
``address`` gives a node's place; building a block and looking up siblings both use it. The roots of a
tier's blocks are the leaves of the next tier, until each tree is a single block. A task holds one block
at a time, however large the dataset is.

Defined results: nulls are digested as ``-``, unlike empty texts. Records without an id come first in
their tree, repeated ones lie side by side. A tree of one leaf has that leaf as its root. An empty table
has an empty manifest and no proofs.
"""

from __future__ import annotations

from functools import reduce
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from barsmith.llm.shared import staged
from barsmith.operators.ordering import sum_before

FAN = 8
ROWS = 4  # rows of nodes in a block: 512 leaves
HEX = 64  # characters of a digest
BLOCKS = "tier int, tree bigint, block bigint, n_leaves int, n_rows int, nodes binary, root string"
PATH = "array<struct<place: int, siblings: string>>"


def record_digest(*values: Column) -> Column:
    """Digest of a record: each value's text after its length in bytes and a colon, ``-`` for a null."""
    texts = [v.cast("string") for v in values]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def n_nodes(rows: int) -> int:
    """Nodes of a full tree of ``rows`` rows."""
    return (FAN ** rows - 1) // (FAN - 1)


def address(row: int, index: np.ndarray, rows: int) -> np.ndarray:
    """Places of the nodes ``index`` of ``row`` (0 holds the root) in a tree of ``rows`` rows."""
    if rows == 1:
        return np.zeros_like(index)
    upper = rows // 2
    if row < upper:
        return address(row, index, upper)
    in_one_tree = FAN ** (row - upper)
    return (n_nodes(upper) + index // in_one_tree * n_nodes(rows - upper)
            + address(row - upper, index % in_one_tree, rows - upper))


def _row_sizes(n_leaves: int, rows: int) -> list[int]:
    """Nodes in each row of a block with ``n_leaves`` leaves, the root's row first."""
    return [-(-n_leaves // FAN ** (rows - 1 - row)) for row in range(rows)]


def _build(rows_per_block: int):
    """One manifest row from the leaves of a block: tier, tree, block, position, tree_size, digest."""
    def run(leaves: pa.Table) -> pa.Table:
        leaves = leaves.sort_by("position")
        n, first = leaves.num_rows, {c: leaves.column(c)[0].as_py() for c in ("tier", "tree", "block", "tree_size")}
        rows = rows_per_block
        if first["tree_size"] <= FAN ** (rows_per_block - 1):  # the whole tree: no row above its root
            rows = next(r for r in range(1, rows_per_block + 1) if n <= FAN ** (r - 1))
        nodes = np.zeros((n_nodes(rows), HEX // 2), np.uint8)
        digests = "".join(leaves.column("digest").to_pylist())
        for row, size in reversed(list(enumerate(_row_sizes(n, rows)))):
            if row < rows - 1:
                digests = "".join(sha256(digests[i:i + FAN * HEX].encode()).hexdigest()
                                  for i in range(0, len(digests), FAN * HEX))
            nodes[address(row, np.arange(size), rows)] = np.frombuffer(bytes.fromhex(digests), np.uint8).reshape(size, -1)
        return pa.table({"tier": pa.array([first["tier"]], pa.int32()), "tree": [first["tree"]], "block": [first["block"]],
                         "n_leaves": pa.array([n], pa.int32()), "n_rows": pa.array([rows], pa.int32()),
                         "nodes": pa.array([nodes.tobytes()], pa.binary()), "root": [digests]})
    return run


def build_manifest(leaves: DataFrame, rows_per_block: int = ROWS) -> DataFrame:
    """Blocks of all trees, written to the shared folder.

    ``leaves`` holds each leaf's ``tree``, ``position`` in it (from 0, gapless), ``tree_size`` and ``digest``.
    """
    in_block = FAN ** (rows_per_block - 1)
    largest = leaves.agg(F.max("tree_size")).first()[0] or 0
    tier, tiers, nodes = 0, [], leaves.select("tree", "position", "tree_size", "digest")
    while True:
        blocks = (nodes.withColumn("tier", F.lit(tier)).withColumn("block", F.expr(f"position div {in_block}"))
                  .groupBy("tree", "block").applyInArrow(_build(rows_per_block), BLOCKS))
        # Each tier is written, as the next one and all proofs start from it.
        tiers.append(staged(blocks, "manifest_blocks"))
        if largest <= in_block:
            return reduce(DataFrame.unionByName, tiers)
        sizes = tiers[-1].groupBy("tree").agg(F.count(F.lit(1)).alias("tree_size"))
        nodes = (tiers[-1].join(sizes, "tree")
                 .select("tree", F.col("block").alias("position"), "tree_size", F.col("root").alias("digest")))
        largest, tier = -(-largest // in_block), tier + 1


def tree_roots(manifest: DataFrame) -> DataFrame:
    """``tree`` and ``root`` of every tree."""
    return manifest.groupBy("tree").agg(F.max_by("root", "tier").alias("root"))


_PATH_TYPE = pa.list_(pa.struct([("place", pa.int32()), ("siblings", pa.string())]))


def _siblings(schema: StructType):
    """Paths of the nodes of one block: their siblings within it, then the block's own path."""
    def run(nodes: pa.Table, block: pa.Table) -> pa.Table:
        if not nodes.num_rows or not block.num_rows:
            return to_arrow_schema(schema).empty_table()
        n, rows = block.column("n_leaves")[0].as_py(), block.column("n_rows")[0].as_py()
        stored = np.frombuffer(block.column("nodes")[0].as_py(), np.uint8).reshape(-1, HEX // 2)
        texts = [stored[address(row, np.arange(size), rows)].tobytes().hex()
                 for row, size in enumerate(_row_sizes(n, rows))]
        above, paths = block.column("path")[0].as_py(), []
        for index in (nodes.column("position").to_numpy() % FAN ** (rows - 1)).tolist():
            path = []
            for row in range(rows - 1, 0, -1):
                place = index % FAN
                run_start, own = (index - place) * HEX, index * HEX
                path.append({"place": place, "siblings": texts[row][run_start:own]
                             + texts[row][own + HEX:run_start + FAN * HEX]})
                index //= FAN
            paths.append(path + above)
        return pa.table([*nodes.select(schema.names[:-1]).columns, pa.array(paths, _PATH_TYPE)], schema.names)
    return run


def with_paths(leaves: DataFrame, manifest: DataFrame, rows_per_block: int = ROWS) -> DataFrame:
    """``leaves`` (``tree``, ``position`` and any others) with ``path``: for each row of nodes from the
    leaf up, its place among its siblings there and their digests from left to right."""
    in_block = FAN ** (rows_per_block - 1)
    top = manifest.agg(F.max("tier")).first()[0] or 0

    def from_blocks(nodes: DataFrame, blocks: DataFrame) -> DataFrame:
        schema = StructType([*nodes.schema.fields, *StructType.fromDDL(f"path {PATH}").fields])
        # New names for Spark, as nodes may be blocks of the same manifest.
        keyed = nodes.select(*[F.col(c).alias(c) for c in nodes.columns], F.expr(f"position div {in_block}").alias("_block"))
        return (keyed.groupBy("tree", "_block").cogroup(blocks.groupBy("tree", "block"))
                .applyInArrow(_siblings(schema), schema))

    def tier(number: int) -> DataFrame:
        return manifest.filter(F.col("tier") == number).drop("tier", "root")

    blocks = tier(top).withColumn("path", F.array().cast(PATH))
    for below in range(top - 1, -1, -1):
        paths = from_blocks(tier(below).select("tree", F.col("block").alias("position")), blocks)
        blocks = tier(below).join(paths.withColumnRenamed("position", "block"), ["tree", "block"])
    return from_blocks(leaves, blocks)


def path_digest(path: Column) -> Column:
    """Digest of all siblings on a path."""
    return F.sha2(F.concat_ws("", F.transform(path, lambda step: step["siblings"])), 256)


def fold(leaf: Column, path: Column) -> Column:
    """The root that follows from a leaf's digest and its path."""
    def parent(node: Column, step: Column) -> Column:
        before = step["place"] * HEX
        return F.sha2(F.concat(F.substring(step["siblings"], F.lit(1), before), node,
                               F.substring(step["siblings"], before + 1, F.lit(FAN * HEX))), 256)
    return F.aggregate(path, leaf, parent)


def verify_copies(records: DataFrame, part: str, order: str, rows_per_block: int = ROWS) -> DataFrame:
    """Build the manifest of ``records`` and check received copies of them against its root.

    ``records`` holds the columns ``part`` (one tree for each value) and ``order`` (a record's rank in its
    tree), the digests ``leaf`` of the original and ``received`` of the copy. Returned for each record:
    ``order``, ``leaf``, its tree's ``subroot``, the dataset's ``root``, ``proof_sha256`` over all siblings
    on its path, the ``folded_root`` that follows from the copy, and whether it was ``verified``.
    """
    rows = staged(records.select(F.col(part).alias("part"), F.col(order).alias("id"), "leaf", "received"), "record_digests")
    numbered = staged(sum_before(rows, ["part", "id", "leaf", "received"], F.lit(1), "number"), "numbered_records")
    parts = numbered.groupBy("part").agg(F.min("number").alias("first"), F.count(F.lit(1)).alias("tree_size"))
    parts = staged(sum_before(parts, ["part"], F.lit(1), "tree"), "manifest_parts")
    leaves = staged(
        numbered.join(parts.withColumnRenamed("part", "_part"), F.col("part").eqNullSafe(F.col("_part")))
        .select("tree", (F.col("number") - F.col("first")).alias("position"), "tree_size", "id", "leaf", "received"),
        "manifest_leaves")

    manifest = build_manifest(leaves.withColumnRenamed("leaf", "digest"), rows_per_block)
    n_trees = parts.count()
    roots = tree_roots(manifest).select(F.lit(0).cast("bigint").alias("tree"), F.col("tree").alias("position"),
                                        F.lit(n_trees).cast("bigint").alias("tree_size"), F.col("root").alias("digest"))
    summit = build_manifest(roots, rows_per_block)
    upper = (with_paths(roots, summit, rows_per_block).join(tree_roots(summit), "tree")
             .select(F.col("position").alias("tree"), F.col("digest").alias("subroot"), "root", F.col("path").alias("_upper")))
    path = F.concat("path", "_upper")
    return (with_paths(leaves, manifest, rows_per_block).join(staged(upper, "manifest_roots"), "tree")
            .select(F.col("id").alias(order), "leaf", "subroot", "root", path_digest(path).alias("proof_sha256"),
                    fold(F.col("received"), path).alias("folded_root"))
            .withColumn("verified", F.col("folded_root") == F.col("root")))
