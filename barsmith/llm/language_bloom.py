"""Language identification with one bit-sliced Bloom filter for all languages.

The most widespread letter n-grams of each language are stored in a table of bitmasks: slot ``s``
holds one bit for each language, in as many 64-bit words as the languages need. An n-gram's few slots, combined with AND, give all languages that
contain it at once. Over a whole text the bits of each language are counted, the count is corrected
for the hits that a filter of that fill gives by chance, and the largest share of known n-grams wins.

Defined results: a null text, an empty one and one without any letter get ``und`` with score 0; so
does every text when no language could be learned. A text whose n-grams no language knows gets the
most frequent learned language with score 0. Ties go to the language that has more documents.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from barsmith.llm.shared import add_from_arrow, bounded_sample, held_out, read, slices

UNKNOWN = "und"
PER_LANGUAGE = 1000  # labelled texts of each language that the filters learn from at most
NGRAMS = 8000  # n-grams that a language's filter holds at most
NGRAM_BYTES = 5
SLOTS = 1 << 18
HASHES = 3
WORD = 64  # languages in one word of a slot
SLICE_BYTES = 1_000_000


def letters_only(texts: pa.Array) -> pa.Array:
    """Lower-case words with single spaces around them; empty when a text has no letter."""
    words = pc.replace_substring_regex(pc.utf8_lower(pc.fill_null(texts.cast(pa.large_string()), "")),
                                       r"[^\p{L}\p{M}]+", " ")
    has_letter = pc.match_substring_regex(words, r"\p{L}")
    space, nothing = pa.scalar(" ", pa.large_string()), pa.scalar("", pa.large_string())
    padded = pc.binary_join_element_wise(space, pc.utf8_trim(words, " "), space, nothing)
    return pc.if_else(has_letter, padded, nothing)


def ngram_codes(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit code for the n-gram at each byte, and where each text's codes start and end.

    N-grams are bytes of UTF-8, so every script is treated alike.
    """
    offsets = np.frombuffer(words.buffers()[1], np.int64)[words.offset:words.offset + len(words) + 1]
    data = np.frombuffer(words.buffers()[2] or b"", np.uint8)[offsets[0]:offsets[-1]]
    offsets = offsets - offsets[0]
    padded = np.concatenate([data, np.full(NGRAM_BYTES, 32, np.uint8)]).astype(np.uint64)
    code = np.zeros(len(data), np.uint64)
    for i in range(NGRAM_BYTES):
        code = (code << np.uint64(8)) | padded[i:i + len(data)]
    return code, offsets


def _slots(codes: np.ndarray):
    mixed = codes * np.uint64(0x9E3779B97F4A7C15)
    mixed ^= mixed >> np.uint64(29)
    mixed *= np.uint64(0xBF58476D1CE4E5B9)
    for i in range(HASHES):
        yield ((mixed >> np.uint64(18 * i + 4)) & np.uint64(SLOTS - 1)).astype(np.int64)


@dataclass
class LanguageFilters:
    """The languages, most frequent first, and their shared table of bitmasks."""

    languages: list[str]
    masks: np.ndarray  # one row of all slots for each word
    chance: np.ndarray  # share of unknown n-grams that each language's filter reports all the same

    @classmethod
    def build(cls, ngrams: dict[str, np.ndarray]) -> "LanguageFilters":
        """Filters that hold the given n-gram codes of each language."""
        languages = list(ngrams)
        masks = np.zeros((-(-len(languages) // WORD), SLOTS), np.uint64)
        for n, codes in enumerate(ngrams.values()):
            for slot in _slots(np.asarray(codes, np.uint64)):
                masks[n // WORD, slot] |= np.uint64(1 << n % WORD)
        filled = np.array([((masks[n // WORD] >> np.uint64(n % WORD)) & np.uint64(1)).mean() for n in range(len(languages))])
        small = np.uint8 if len(languages) <= 8 else np.uint64
        return cls(languages, masks.astype(small), filled ** HASHES)

    def identify(self, texts: pa.Array) -> tuple[list[str], np.ndarray]:
        """The language of each text and how clearly it wins, from 0 to 1."""
        words = letters_only(texts)
        codes, offsets = ngram_codes(words)
        sizes = np.diff(offsets)
        if not self.languages or not len(codes):
            return [UNKNOWN if not n or not self.languages else self.languages[0] for n in sizes], np.zeros(len(sizes))
        slots = list(_slots(codes))
        known = np.zeros((len(sizes), len(self.languages)))
        filled = np.flatnonzero(sizes)
        for n in range(len(self.languages)):
            if n % WORD == 0:
                word = self.masks[n // WORD]
                found = word[slots[0]]
                for slot in slots[1:]:
                    found &= word[slot]
            hit = (found >> found.dtype.type(n % WORD)) & found.dtype.type(1)
            known[filled, n] = np.add.reduceat(hit, offsets[:-1][filled], dtype=np.int64)
        share = np.maximum(0, (known / np.maximum(sizes, 1)[:, None] - self.chance) / (1 - self.chance))
        best, total = share.argmax(1), share.sum(1)
        score = np.where(total > 0, share.max(1) / np.where(total > 0, total, 1), 0.0)
        return [self.languages[b] if n else UNKNOWN for b, n in zip(best.tolist(), sizes.tolist())], score


def learn_languages(documents: DataFrame, per_language: int = PER_LANGUAGE, ngrams: int = NGRAMS) -> LanguageFilters:
    """Filters from at most ``per_language`` labelled texts of each language outside the held-out fold.

    Spark counts in how many of these texts each n-gram occurs; the driver receives only each
    language's ``ngrams`` most widespread ones.
    """
    known = documents.filter(F.col("lang").isNotNull() & F.col("text").isNotNull() & ~held_out(F.col("doc_id")))
    languages = [r["lang"] for r in known.groupBy("lang").count()
                 .orderBy(F.desc("count"), "lang").collect()]
    sample = bounded_sample(known.select("doc_id", "lang", "text"), "doc_id", "lang", per_language)

    def codes(batches):
        for batch in batches:
            for start, rows in slices(batch.column(1), SLICE_BYTES):
                part = batch.slice(start, rows)
                code, offsets = ngram_codes(letters_only(part.column(1)))
                text = np.repeat(np.arange(rows), np.diff(offsets))
                pairs = np.unique(np.rec.fromarrays([text, code]))
                yield pa.RecordBatch.from_arrays(
                    [part.column(0).take(pa.array(pairs.f0)), pa.array(pairs.f1.astype(np.int64))], ["lang", "code"])

    widest = Window.partitionBy("lang").orderBy(F.desc("count"), "code")
    rows = (sample.select("lang", "text").mapInArrow(codes, "lang string, code bigint")
            .groupBy("lang", "code").count()
            .withColumn("rank", F.row_number().over(widest)).filter(F.col("rank") <= ngrams)
            .groupBy("lang").agg(F.collect_list("code").alias("codes")).toArrow())
    by_language = {k.as_py(): v.values.to_numpy().view(np.uint64) for k, v in zip(rows["lang"], rows["codes"])}
    return LanguageFilters.build({k: by_language[k] for k in languages if k in by_language})


def identify_languages(documents: DataFrame, filters: LanguageFilters,
                       language_col: str = "language", score_col: str = "language_score") -> DataFrame:
    """``documents`` with the language of each text and its score in two new columns."""
    def identify(batch: pa.RecordBatch) -> list[pa.Array]:
        languages, scores = filters.identify(batch.column("text"))
        return [pa.array(languages, pa.string()), pa.array(scores, pa.float64())]

    return add_from_arrow(documents, f"`{language_col}` string, `{score_col}` double", identify, SLICE_BYTES)


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of every document, learned from the documents outside the held-out fold."""
    documents = read(spark, tables_dir, "documents")
    filters = learn_languages(documents)
    found = identify_languages(documents.select("doc_id", "text"), filters, "lang_pred", "score")
    return found.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score")
