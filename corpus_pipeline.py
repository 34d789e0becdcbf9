"""From raw documents to packed training sequences, one written stage after another.

Each stage takes the documents that the one before it kept. All but the last return the columns of
``documents``. Reading each stage's Parquet files back keeps lineages short, so a lost executor costs
one stage at most.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barsmith.llm import (compression_quality, language_bloom, line_dedup, near_duplicates, vector_packing)
from barsmith.llm.byte_tokens import default_tokenizer
from barsmith.llm.shared import read, staged


def _named(documents: DataFrame) -> list:
    return [F.col(f"`{c}`") for c in documents.columns]


def _free(documents: DataFrame, name: str) -> str:
    """A column name that ``documents`` doesn't have."""
    taken = {c.lower() for c in documents.columns}
    return next(n for n in (f"_{name}{i}" for i in count()) if n not in taken)


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose text has a recognisable language; those without letters go."""
    filters = language_bloom.learn_languages(docs)
    language, score = _free(docs, "language"), _free(docs, "language_score")
    found = language_bloom.identify_languages(docs, filters, language, score)
    return found.filter((F.col(language) != language_bloom.UNKNOWN) & (F.col(score) > 0)).select(*_named(docs))


def keep_good_writing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that compress like good labelled texts rather than bad ones."""
    scorer = compression_quality.learn_quality(docs, read(spark, sf_dir, "labels"))
    quality = _free(docs, "quality")
    scored = compression_quality.score_quality(docs, scorer, quality)
    return scored.filter(F.col(quality) >= compression_quality.FILTER).select(*_named(docs))


def drop_site_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the lines that their source repeats; ``n_chars`` follows the new text."""
    own = {c: _free(docs, "own") for c in docs.columns if c.lower() == "n_lines_dropped"}
    cleaned = (line_dedup.drop_boilerplate(docs.withColumnsRenamed(own)).drop("n_lines_dropped")
               .withColumnsRenamed({new: c for c, new in own.items()}))
    if "n_chars" in docs.columns:
        cleaned = cleaned.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return cleaned.select(*_named(docs))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each near-duplicate group, the one with the smallest id; rows without an id stay.

    Of rows that share an id one stays.
    """
    groups = staged(near_duplicates.near_duplicate_components(docs), "near_duplicate_groups")
    copies = staged(groups.filter(F.col("doc_id") != F.col("component_id")).select("doc_id").distinct(), "dropped_copies")
    kept = docs.join(copies, "doc_id", "left_anti")
    repeated = staged(groups.groupBy("doc_id").count().filter("doc_id IS NOT NULL AND count > 1").select("doc_id"), "repeated_ids")
    # Only the texts of repeated ids are shuffled.
    once = kept.join(repeated, "doc_id", "left_semi").dropDuplicates(["doc_id"])
    return kept.join(repeated, "doc_id", "left_anti").unionByName(once).select(*_named(docs))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of all documents, packed into sequences of 2048."""
    return vector_packing.pack_documents(docs, default_tokenizer())


STAGES = [
    ("language", keep_known_languages),
    ("quality", keep_good_writing),
    ("line_dedup", drop_site_boilerplate),
    ("near_duplicates", drop_near_duplicates),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages on the table ``documents`` in ``sf_dir``."""
    docs = read(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, sf_dir), f"pipeline_{name}")
    return docs
