"""Stages of the corpus pipeline keep the table's own columns and handle odd rows."""

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline

SCHEMA = ("doc_id bigint, text string, lang string, source string, n_chars bigint, `_language0` int, `_quality0` int, "
          "N_lines_dropped int, `_own0` int")


def made_up_text(seed, words=60):
    return " ".join(np.random.default_rng(seed).choice([f"word{chr(97 + i)}{chr(97 + j)}" for i in range(20) for j in range(20)], words))


@pytest.fixture(scope="module")
def docs(spark):
    texts = [made_up_text(i) for i in range(40)]
    rows = [(i, t, "en", "site", len(t), i, -i, 7, 8) for i, t in enumerate(texts)]
    rows += [(100, texts[3], "en", "site", 1, 1, 1, 1, 1), rows[5], rows[5]]  # a copy, and one row three times
    rows += [(200, None, None, None, None, 1, 1, 1, 1), (201, "", "en", "site", 0, 1, 1, 1, 1), (None, made_up_text(99), "en", None, 1, 1, 1, 1, 1),
             (202, made_up_text(98, 30_000), "en", "site", 1, 1, 1, 1, 1)]
    return spark.createDataFrame(rows, SCHEMA)


def ids(df):
    return sorted((r.doc_id for r in df.collect()), key=str)


def test_near_duplicates_leave_one_row_of_each_group(spark, docs):
    left = corpus_pipeline.drop_near_duplicates(spark, docs, "")
    assert left.schema == docs.schema
    assert ids(left) == sorted([*range(40), 200, 201, 202, None], key=str)


def test_stages_keep_columns_of_any_name(spark, docs):
    for stage in (corpus_pipeline.keep_known_languages, corpus_pipeline.drop_site_boilerplate):
        left = stage(spark, docs, "")
        assert left.columns == docs.columns
        row = left.where(F.col("doc_id") == 7).first()
        assert tuple(row)[5:] == (7, -7, 7, 8) and row.text == made_up_text(7)
    assert not {200, 201} & set(ids(corpus_pipeline.keep_known_languages(spark, docs, "")))  # no letters


@pytest.mark.parametrize("stage", ["keep_known_languages", "drop_site_boilerplate", "drop_near_duplicates", "pack_sequences"])
def test_stages_take_an_empty_table(spark, docs, stage):
    assert getattr(corpus_pipeline, stage)(spark, docs.limit(0), "").count() == 0
