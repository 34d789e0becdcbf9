"""Text quality by compression: does a text compress better beside good or beside bad writing?

Two zstandard dictionaries are built from labelled texts, one from good and one from bad ones. A text
is cut into blocks and each block is compressed with both; the difference of the two sizes, divided
by their sum, says which collection the block resembles. This happens in two alphabets: the text
itself, and its outline, in which every run of letters is one letter so that layout and punctuation
remain whatever the language. A logistic model fitted on other labelled texts turns the differences
of all blocks into a calibrated score from 0 to 1.

Defined results: null and empty texts are scored as an empty block (not an error), repeated rows get
equal scores, a document may be of any length because every block counts, and without any labelled
text every score is 0.5.
"""

from __future__ import annotations

import random
import re
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barsmith.llm.logistic import Logistic, fit_logistic
from barsmith.llm.shared import add_from_arrow, bounded_sample, held_out, read

PER_LABEL = 1000  # labelled texts of each label that dictionaries and calibration use at most
DICTIONARY_BYTES = 100_000
EXCERPT = 1500  # bytes that one labelled text gives to a dictionary at most
BLOCK = 800
LEVEL = 3
ACCEPT = 0.7  # from here on a text counts as good
FILTER = 0.5  # below it, a filter that must spare good texts drops a text

_LOWER = re.compile(rb"(?:[a-z]|[\xc3-\xdf][\x80-\xbf]|[\xe0-\xef][\x80-\xbf]{2})+")
_UPPER = re.compile(rb"(?:[A-Z]|\xc3[\x80-\x9e])+")
_DIGITS = re.compile(rb"[0-9]+")


def outline(text: bytes) -> bytes:
    """``text`` with each run of capitals, other letters or digits cut to one sign."""
    return _DIGITS.sub(b"0", _LOWER.sub(b"a", _UPPER.sub(b"A", text)))


def _blocks(text: bytes, size: int = BLOCK) -> list[bytes]:
    count = max(1, round(len(text) / size))
    step = -(-len(text) // count) or 1
    return [text[i:i + step] for i in range(0, len(text), step)] or [b""]


def build_dictionary(texts: list[bytes], seed: int = 0) -> bytes:
    """Excerpts of ``texts``, joined up to the dictionary's size."""
    pick, parts, size = random.Random(seed), [], 0
    for text in texts:
        start = pick.randrange(max(1, len(text) - EXCERPT))
        parts.append(text[start:start + EXCERPT])
        size += len(parts[-1]) + 1
        if size >= DICTIONARY_BYTES:
            break
    return b"\n".join(parts)[:DICTIONARY_BYTES]


@dataclass
class CompressionScorer:
    """The two pairs of dictionaries and the fitted calibration; small enough to ship to every task."""

    good: tuple[bytes, bytes]
    bad: tuple[bytes, bytes]
    model: Logistic | None = None

    def __getstate__(self):
        return {k: v for k, v in self.__dict__.items() if k != "_compressors"}

    @cached_property
    def _compressors(self):
        def compressor(content: bytes):
            if len(content) < 8:
                return zstandard.ZstdCompressor(level=LEVEL, write_content_size=False)
            known = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
            known.precompute_compress(level=LEVEL)
            return zstandard.ZstdCompressor(dict_data=known, level=LEVEL, write_content_size=False)
        return [(compressor(g), compressor(b)) for g, b in zip(self.good, self.bad)]

    def features(self, text: str | None) -> list[float]:
        """Mean, lowest and mean-of-lowest-three difference in both alphabets, and the tightest block."""
        raw = (text or "").encode("utf-8", "replace")
        out = []
        for alphabet, (good, bad) in zip((raw, outline(raw)), self._compressors):
            blocks = _blocks(alphabet)
            sizes = np.array([(len(good.compress(b)), len(bad.compress(b)), len(b) + 20) for b in blocks], float)
            difference = np.sort((sizes[:, 1] - sizes[:, 0]) / (sizes[:, 0] + sizes[:, 1]))
            out += [difference.mean(), difference[0], difference[:3].mean(),
                    (sizes[:, :2].min(1) / sizes[:, 2]).min()]
        return [*out, np.log1p(len(raw))]

    def scores(self, texts) -> np.ndarray:
        if self.model is None:
            return np.full(len(texts), 0.5)
        return self.model.predict(np.array([self.features(t) for t in texts]).reshape(len(texts), -1))


def fit_scorer(texts: list[str], labels: list[int], good_share: float) -> CompressionScorer:
    """Dictionaries from one half of the texts, calibration on the other half."""
    pairs = [((t or "").encode("utf-8", "replace"), y) for t, y in zip(texts, labels)]
    half = [pairs[0::2], pairs[1::2]]

    def dictionaries(label: int) -> tuple[bytes, bytes]:
        chosen = [t for t, y in half[0] if y == label]
        return build_dictionary(chosen), build_dictionary([outline(t) for t in chosen])

    scorer = CompressionScorer(dictionaries(1), dictionaries(0))
    if half[1]:
        features = np.array([scorer.features(t.decode("utf-8", "replace")) for t, _ in half[1]])
        scorer.model = fit_logistic(features, np.array([y for _, y in half[1]]), good_share)
    return scorer


def learn_quality(documents: DataFrame, labels: DataFrame, per_label: int = PER_LABEL) -> CompressionScorer:
    """A scorer from at most ``per_label`` good and bad texts outside the held-out fold."""
    known = labels.filter(F.col("quality").isin(0, 1) & ~held_out(F.col("doc_id")))
    counts = {r["quality"]: r["count"] for r in known.groupBy("quality").count().collect()}
    chosen = F.broadcast(bounded_sample(known.select("doc_id", "quality"), "doc_id", "quality", per_label)
                         .groupBy("doc_id").agg(F.max("quality").alias("_quality")))
    rows = (documents.select("doc_id", "text").join(chosen, "doc_id")
            .select("text", "_quality", F.xxhash64("doc_id").alias("_order")).collect())
    rows.sort(key=lambda r: (r["_order"], r["text"] or ""))
    good = counts.get(1, 0)
    return fit_scorer([r["text"] for r in rows], [r["_quality"] for r in rows], good / max(1, sum(counts.values())))


def score_quality(documents: DataFrame, scorer: CompressionScorer, score_col: str = "quality_score") -> DataFrame:
    """``documents`` with the score of each text in a new column; all other columns stay as they are."""
    return add_from_arrow(documents, f"`{score_col}` double",
                          lambda batch: [pa.array(scorer.scores(batch.column("text").to_pylist()), pa.float64())])


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality score of every document, learned from the labels outside the held-out fold."""
    documents = read(spark, tables_dir, "documents").select("doc_id", "text")
    scorer = learn_quality(documents, read(spark, tables_dir, "labels"))
    scored = score_quality(documents, scorer, "score")
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score",
                         (F.col("score") >= ACCEPT).cast("int").alias("predicted"))
