"""Near-duplicate documents by MinHash with tensored banding.

A table key normally needs minimum hashes of its own. Here two small collections of half keys are
made, and every pair of halves, one of each collection, is a table key: 8 + 8 half keys of two hashes
give 64 tables from 32 hashes instead of 256. Two texts of similarity 0.8 share about 26 of the 64
keys and miss all of them once in 2,000 cases; at 0.85 it is once in 20,000, at 0.9 once in 300,000.

Documents with equal shingle sets are one node from the start, so groups of copies cost one row. In
each table bucket the members are first compared with the two most central ones only, which share most
keys with others: the text from which a group was copied is central, so the copies meet there. Where the
members of a large bucket are not all in one component by then, those outside its largest component may
still have links that were not seen. Blocks of them and of all members are compared by their minimum
hashes, where a similar pair falls short of the required number once in 10,000 cases. Texts that may be
similar form a family, and each pair of a family is compared once on the full shingle sets, unless it is
connected already. Only connecting links leave a block, so nothing grows with the square of a group but
the comparisons themselves. Every link is confirmed on the full shingle sets.

Defined results: null and wordless texts have an empty set and are linked with nothing. A text with
fewer words than a shingle has its whole word sequence as its one shingle. Rows that share an id count
as one document. Rows without an id keep a null component and are not linked.
"""

from __future__ import annotations

from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from barsmith.llm.shared import free_memory, read, slices, staged
from barsmith.llm.shingles import minimum_hashes, shingle_sets

HALVES = 8  # half keys in each of the two collections
HASHES = 2  # minimum hashes of a half key
CENTRES = 2  # central members of a bucket with which the others are compared first
BLOCK = 1000  # members on each side of a block, on average
BLOCK_SHINGLES = 2_000_000  # and their shingles
SLICE_BYTES = 1_000_000


def _per_slice(documents: DataFrame, schema: str, compute) -> DataFrame:
    names = [f.split()[0] for f in schema.split(", ")]

    def run(batches):
        for whole in batches:
            for first, rows in slices(whole.column(1), SLICE_BYTES):
                batch = whole.slice(first, rows)
                yield pa.RecordBatch.from_arrays([batch.column(0), *compute(batch.column(1))], names)
        free_memory()

    return documents.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string")).mapInArrow(run, schema)


def signatures(documents: DataFrame, words: int) -> DataFrame:
    """``doc_id``, size and 128-bit digest of its shingle set, the half keys of both collections and the
    last 16 bits of each minimum hash."""
    def compute(texts):
        sets, bounds = shingle_sets(texts, words)
        hashes = minimum_hashes(sets, bounds, 2 * HALVES * HASHES)
        halves = hashes[:, 0::HASHES].copy()
        for i in range(1, HASHES):
            halves = halves * np.uint64(0x9E3779B97F4A7C15) + hashes[:, i::HASHES]
        filled, digest = np.flatnonzero(np.diff(bounds)), np.zeros((len(bounds) - 1, 2), np.int64)
        for i, factor in enumerate((0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F)):
            mixed = (sets ^ (sets >> np.uint64(31))) * np.uint64(factor)
            if len(filled):
                digest[filled, i] = np.add.reduceat(mixed ^ (mixed >> np.uint64(29)), bounds[:-1][filled]).view(np.int64)
        lists = pa.ListArray.from_arrays(pa.array(np.arange(0, halves.size + 1, halves.shape[1], dtype=np.int32)),
                                         pa.array(halves.ravel().view(np.int64)))
        ends = hashes.astype(np.uint16)
        places = np.arange(0, ends.nbytes + 1, 2 * ends.shape[1], dtype=np.int32)
        minima = pa.Array.from_buffers(pa.binary(), len(ends), [None, pa.py_buffer(places), pa.py_buffer(ends.tobytes())])
        return pa.array(np.diff(bounds), pa.int64()), pa.array(digest[:, 0]), pa.array(digest[:, 1]), lists, minima

    return _per_slice(documents, "doc_id bigint, n_shingles bigint, digest_1 bigint, digest_2 bigint, halves array<bigint>, "
                      "minima binary", compute)


def table_keys(nodes: DataFrame) -> DataFrame:
    """The table keys of ``nodes`` (id, n_shingles, halves): one row for each node and table it may meet others in.

    Half keys that only one node has can't make a shared table key, so nodes without a shared half in
    both collections leave before the pairs of halves, the actual table keys, are formed.
    """
    halves = nodes.select("id", "n_shingles", F.posexplode("halves").alias("place", "half"))
    shared = staged(halves.groupBy("place", "half").agg(F.count("*").alias("members")).filter("members > 1"), "shared_halves")
    first, second = F.col("place") < HALVES, F.col("place") >= HALVES
    active = (halves.join(shared, ["place", "half"]).groupBy("id", "n_shingles")
              .agg(F.sum("members").alias("central"),
                   F.collect_list(F.when(first, F.xxhash64("place", "half"))).alias("firsts"),
                   F.collect_list(F.when(second, F.xxhash64("place", "half"))).alias("seconds")))
    return staged(active.withColumn("first", F.explode("firsts")).withColumn("second", F.explode("seconds"))
                  .select(F.xxhash64("first", "second").alias("key"), "id", "n_shingles", "central"), "table_keys")


def bucket_pairs(keys: DataFrame, centres: DataFrame, per_cent: int) -> DataFrame:
    """Pairs (a, b) of a bucket's members and its ``centres`` that belong to different components so far.

    Sets of which one is too small to reach the similarity are left out.
    """
    centres = staged(centres.select("key", F.col("id").alias("centre"), F.col("n_shingles").alias("centre_size"),
                                    F.col("component").alias("centre_component")), "bucket_centres")
    smaller, larger = F.least("n_shingles", "centre_size"), F.greatest("n_shingles", "centre_size")
    return (keys.join(centres, "key")
            .filter((F.col("component") != F.col("centre_component")) & (100 * smaller >= per_cent * larger))
            .select(F.least("id", "centre").alias("a"), F.greatest("id", "centre").alias("b")).distinct())


def leading_members(keys: DataFrame) -> DataFrame:
    """The most central members of each bucket, with which all others are compared at first."""
    rank = F.row_number().over(Window.partitionBy("key").orderBy(F.desc("central"), "id"))
    return keys.withColumn("rank", rank).filter(F.col("rank") <= CENTRES).drop("rank")


def mixed_buckets(keys: DataFrame) -> DataFrame:
    """The rows of ``keys`` whose bucket holds more than one component.

    ``main`` is the bucket's largest component, ``outside`` the number of members in others and
    ``members`` that of all.
    """
    mixed = (keys.groupBy("key", "component").count()
             .groupBy("key").agg(F.max(F.struct("count", "component")).alias("most"), F.sum("count").alias("members"))
             .select("key", F.col("most.component").alias("main"), (F.col("members") - F.col("most.count")).alias("outside"), "members")
             .filter("outside > 0"))
    return staged(keys.join(staged(mixed, "mixed_buckets"), "key"), "mixed_bucket_members")


def least_equal(per_cent: int) -> int:
    """How many minimum hashes of two texts are equal at least, but for one in 10,000 pairs of that similarity."""
    count, share, below = 2 * HALVES * HASHES, per_cent / 100, 0.0
    for equal in range(count):
        below += comb(count, equal) * share ** equal * (1 - share) ** (count - equal)
        if below > 1e-4:
            return equal
    return count


def similar_minima(minima: np.ndarray, left: np.ndarray, right: np.ndarray, enough: int) -> np.ndarray:
    """Whether each of the rows ``left`` shares ``enough`` minimum hashes with each of the rows ``right``."""
    equal = np.zeros((len(left), len(right)), np.uint8)
    for own, others in zip(minima[left].T, minima[right].T):
        equal += own[:, None] == others
    return equal >= enough


def _minima(block: pa.Table) -> np.ndarray:
    return np.frombuffer(b"".join(block.column("minima").to_pylist()), np.uint16).reshape(block.num_rows, -1)


def possible_links(members: DataFrame, nodes: DataFrame, per_cent: int) -> DataFrame:
    """Links (a, b) that join all texts of a mixed bucket which may be similar, by their minimum hashes.

    Outsiders and members are dealt into blocks, and each pair of blocks is compared by itself, so one
    bucket is spread over many tasks. Chains of possibly similar pairs are followed inside the block, which
    returns one link for each of its members at most.
    """
    enough = least_equal(per_cent)

    def compare(block: pa.Table) -> pa.Table:
        ids, minima, outsider = block.column("id").to_numpy(), _minima(block), block.column("outsider").to_numpy()
        left, right = np.flatnonzero(outsider), np.flatnonzero(~outsider)
        near = similar_minima(minima, left, right, enough)
        chain, before = ids.copy(), None  # the smallest id that each member reaches
        while before is None or (chain != before).any():
            before = chain.copy()
            for near_by, own, others in ((near, left, right), (near.T, right, left)):
                for i in np.flatnonzero(near_by.any(1)):
                    chain[own[i]] = min(chain[own[i]], chain[others[near_by[i]]].min())
        linked = chain != ids
        return pa.table({"a": chain[linked], "b": ids[linked]})

    rows = members.join(nodes.select("id", "minima"), "id")
    lefts, rights = (F.ceil(F.col(c) / BLOCK).cast("int") for c in ("outside", "members"))
    every = lambda blocks: F.explode(F.sequence(F.lit(0), blocks - 1))
    own = lambda blocks: F.pmod(F.xxhash64("id"), blocks).cast("int")
    outsiders = (rows.filter("component != main")
                 .select("key", "id", "minima", F.lit(True).alias("outsider"), own(lefts).alias("left"), every(rights).alias("right")))
    others = rows.select("key", "id", "minima", F.lit(False).alias("outsider"), every(lefts).alias("left"), own(rights).alias("right"))
    return (outsiders.unionByName(others).groupBy("key", "left", "right")
            .applyInArrow(compare, "a bigint, b bigint").distinct())


def family_links(families: DataFrame, per_cent: int) -> DataFrame:
    """Links (a, b) between similar texts of a family, confirmed on their full shingle sets.

    ``families`` holds id, family, component, minima and shingles. A large family is dealt into blocks, and
    each pair of its members meets in one block only. Members that are connected already aren't compared,
    so a block returns fewer links than it has members.
    """
    enough = least_equal(per_cent)

    def compare(block: pa.Table) -> pa.Table:
        block = block.combine_chunks()
        ids, minima, part = block.column("id").to_numpy(), _minima(block), block.column("own").to_numpy()
        group, links = block.column("component").to_numpy().copy(), []
        lists = block.column("shingles").chunk(0)
        sets, at = np.asarray(lists.flatten()).view(np.uint64), np.asarray(lists.offsets, np.int64)
        at = at - at[0]
        sizes = np.diff(at)
        left, right = np.flatnonzero(part == part.min()), np.flatnonzero(part == part.max())
        for first in range(0, len(left), 256):
            rows = left[first:first + 256]
            for i, near in zip(rows, similar_minima(minima, rows, right, enough)):
                others = right[near]
                small, large = np.minimum(sizes[i], sizes[others]), np.maximum(sizes[i], sizes[others])
                others = others[(group[others] != group[i]) & (100 * small >= per_cent * large)]
                if not len(others):
                    continue
                own, joined = sets[at[i]:at[i + 1]], np.concatenate([sets[at[j]:at[j + 1]] for j in others])
                place = np.minimum(np.searchsorted(own, joined), len(own) - 1)
                common = np.add.reduceat((own[place] == joined).astype(np.int64), np.cumsum(sizes[others]) - sizes[others])
                for j in others[100 * common >= per_cent * (sizes[i] + sizes[others] - common)]:
                    if group[i] != group[j]:
                        links.append((ids[i], ids[j]))
                        group[group == group[j]] = group[i]
        a, b = np.array(links, np.int64).reshape(-1, 2).T
        return pa.table({"a": a, "b": b})

    blocks = families.groupBy("family").agg(F.greatest(F.ceil(F.count("*") / BLOCK), F.ceil(F.sum(F.size("shingles")) / BLOCK_SHINGLES))
                                            .cast("int").alias("blocks"))
    dealt = (families.join(blocks, "family").withColumn("own", F.pmod(F.xxhash64("id"), "blocks").cast("int"))
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))))
    return (dealt.select("family", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"),
                         "own", "id", "component", "minima", "shingles")
            .groupBy("family", "low", "high").applyInArrow(compare, "a bigint, b bigint"))


def remaining_links(documents: DataFrame, keys: DataFrame, found: DataFrame, nodes: DataFrame, words: int,
                    per_cent: int) -> DataFrame:
    """Links that the comparison with ``leading_members`` leaves out in large buckets.

    Texts that may be similar, directly or over others, form a family; its members are compared with each other.
    """
    large = staged(keys.groupBy("key").count().filter(F.col("count") > CENTRES + 1).select("key"), "large_buckets")
    known = (keys.drop("component").join(large, "key", "left_semi").join(found, "id", "left")
             .withColumn("component", F.coalesce("component", "id")))
    members = mixed_buckets(staged(known, "large_bucket_members"))
    families = staged(connected(possible_links(members, nodes, per_cent)).withColumnRenamed("component", "family"), "families")
    families = staged(families.join(full_sets(documents, families.select("id"), words), "id")
                      .join(nodes.select("id", "minima"), "id").join(found, "id", "left")
                      .withColumn("component", F.coalesce("component", "id")), "family_members")
    return family_links(families, per_cent)


def full_sets(documents: DataFrame, ids: DataFrame, words: int) -> DataFrame:
    """``id`` and ``shingles`` of the documents with these ids."""
    def compute(texts):
        sets, bounds = shingle_sets(texts, words)
        return [pa.ListArray.from_arrays(pa.array(bounds.astype(np.int32)), pa.array(sets.view(np.int64)))]

    texts = documents.join(ids.withColumnRenamed("id", "doc_id"), "doc_id", "left_semi")
    return _per_slice(texts, "id bigint, shingles array<bigint>", compute)


def confirmed_links(documents: DataFrame, pairs: DataFrame, words: int, per_cent: int) -> DataFrame:
    """The pairs whose full shingle sets are similar enough."""
    pairs = staged(pairs, "candidate_pairs")
    wanted = staged(pairs.select(F.explode(F.array("a", "b")).alias("id")).distinct(), "candidates")
    sets = staged(full_sets(documents, wanted, words), "candidate_sets")
    both = (pairs.join(sets.select(F.col("id").alias("a"), F.col("shingles").alias("of_a")), "a")
            .join(sets.select(F.col("id").alias("b"), F.col("shingles").alias("of_b")), "b"))
    common = F.size(F.array_intersect("of_a", "of_b"))
    return (both.select("a", "b", common.alias("common"), (F.size("of_a") + F.size("of_b") - common).alias("all"))
            .filter(100 * F.col("common") >= per_cent * F.col("all")).select("a", "b"))


def connected(links: DataFrame) -> DataFrame:
    """``id`` and ``component`` (the smallest id it can reach) of every id in ``links`` (a, b).

    Each round hangs all neighbours of an id on the smallest of them, first the larger and then the
    smaller ones, until every component is a star. The number of rounds grows with the logarithm of
    the longest path; links are never gathered in one place.
    """
    edges = staged(links.select(F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low"))
                   .filter("high > low").distinct(), "links")
    state = None
    while True:
        ways = edges.union(edges.select(F.col("low").alias("high"), F.col("high").alias("low")))
        smallest = ways.groupBy("high").agg(F.least(F.min("low"), F.col("high")).alias("root"))
        larger = (ways.join(smallest, "high").filter("low > high")
                  .select(F.col("low").alias("high"), F.col("root").alias("low"))
                  .union(smallest.filter("root < high").select("high", F.col("root").alias("low"))).distinct())
        smallest = larger.groupBy("high").agg(F.min("low").alias("root"))
        edges = staged(larger.join(smallest, "high").filter("low > root")
                       .select(F.col("low").alias("high"), F.col("root").alias("low"))
                       .union(smallest.select("high", F.col("root").alias("low"))).distinct(), "links")
        before, state = state, edges.agg(F.count("*"), F.sum(F.xxhash64("high", "low") % 1_000_003)).first()
        if state == before:
            break
    return edges.select(F.col("high").alias("id"), F.col("low").alias("component")).union(
        edges.select(F.col("low").alias("id"), F.col("low").alias("component")).distinct())


def near_duplicate_components(documents: DataFrame, words: int = 5, per_cent: int = 80) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id`` of every row of ``documents`` (doc_id, text).

    ``component_id`` is the smallest id that the document reaches over links of at least ``per_cent``
    per cent similarity, itself included.
    """
    documents = documents.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text")
    rows = staged(signatures(documents, words), "signatures")
    set_key = ["digest_1", "digest_2", "n_shingles"]
    filled = rows.filter((F.col("n_shingles") > 0) & F.col("doc_id").isNotNull())
    copies = staged(filled.groupBy(*set_key).agg(F.min("doc_id").alias("node"), F.count("*").alias("rows"))
                    .filter("rows > 1").drop("rows"), "copies")
    named = staged(rows.join(copies, set_key, "left")
                   .select("doc_id", "n_shingles", "halves", "minima", F.coalesce("node", "doc_id").alias("node")), "nodes")
    nodes = (named.filter((F.col("doc_id") == F.col("node")) & (F.col("n_shingles") > 0))
             .select(F.col("node").alias("id"), "n_shingles", "halves", "minima"))
    keys = table_keys(nodes).withColumn("component", F.col("id"))
    links = confirmed_links(documents, bucket_pairs(keys, leading_members(keys), per_cent), words, per_cent)
    # A repeated id may stand for several sets; its rows belong together.
    own = named.filter("doc_id > node").select(F.col("node").alias("a"), F.col("doc_id").alias("b"))
    repeated = named.groupBy("doc_id").agg(F.count_distinct("node").alias("n")).filter("n > 1")
    links = links.union(own.join(repeated.select(F.col("doc_id").alias("b")), "b", "left_semi").select("a", "b"))
    found = staged(connected(links), "components")
    further = staged(remaining_links(documents, keys, found, nodes, words, per_cent), "further_links")
    if not further.isEmpty():
        found = staged(connected(further.union(found.select("component", "id"))), "components")
    return (named.join(found.withColumnRenamed("id", "node"), "node", "left")
            .select("doc_id", "n_shingles", F.coalesce("component", "node").alias("component_id")))


def document_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate component of every document, on shingles of four words."""
    found = near_duplicate_components(read(spark, tables_dir, "documents"), words=4)
    return found.withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)))
