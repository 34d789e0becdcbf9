"""Fill-in-the-middle examples: a text's middle moves behind its end, so that a model learns to fill gaps.

Texts are cut at borders of units such as lines. Each batch of texts is held as a wavelet matrix over the
classes of its UTF-8 bytes: ends of lines, ends of sentences, blanks, inner bytes of characters and all
others. Rank queries count units and characters before any position, and bisection on these ranks finds
the position of a cut, for all texts of the batch at once. Cuts are drawn from a hash of the document id,
so a run repeats exactly.

Defined results: a null text counts as empty. Empty texts and texts that contain a marker stay plain.
Repeated rows are cut alike; a null id is drawn like an empty one. Columns of the input named like a new
one are replaced. An empty table gives no rows.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from barsmith.llm.shared import read, slices

LINE_END, SENTENCE_END, BLANK, INNER_BYTE, OTHER = range(5)
CLASS_BITS = 3
UNITS = {"line": [LINE_END], "sentence": [LINE_END, SENTENCE_END], "word": [LINE_END, BLANK]}
SLICE_BYTES = 4_000_000  # text held in one matrix; a longer single text has its own


class Markers(NamedTuple):
    """Texts before the three parts; none may be a part of another."""
    prefix: str = "<P>"
    suffix: str = "<S>"
    middle: str = "<M>"


def _classes() -> np.ndarray:
    """Class of each byte value."""
    out = np.full(256, OTHER, np.uint8)
    out[128:192] = INNER_BYTE
    for ends, number in ((b"\n", LINE_END), (b".!?", SENTENCE_END), (b" \t\r\v\f", BLANK)):
        out[list(ends)] = number
    return out


class WaveletMatrix:
    """Ranks over a sequence of small numbers, in little more than one bit for each bit of a number."""

    def __init__(self, symbols: np.ndarray, bits: int):
        self._levels = []
        for bit in reversed(range(bits)):
            ones = (symbols >> bit & 1).astype(bool)
            packed = np.packbits(ones, bitorder="little")
            words = np.zeros(len(symbols) // 64 + 1, np.uint64)
            words.view(np.uint8)[:len(packed)] = packed
            before = np.concatenate([[0], np.cumsum(np.bitwise_count(words), dtype=np.int64)])
            self._levels.append((bit, words, before, len(symbols) - int(before[-1])))
            symbols = np.concatenate([symbols[~ones], symbols[ones]])

    @staticmethod
    def _ones(words: np.ndarray, before: np.ndarray, at: np.ndarray) -> np.ndarray:
        mask = (np.uint64(1) << (at & 63).astype(np.uint64)) - np.uint64(1)
        return before[at >> 6] + np.bitwise_count(words[at >> 6] & mask)

    def rank(self, symbol: int, at: np.ndarray) -> np.ndarray:
        """How often ``symbol`` occurs before each position."""
        low, high = np.zeros_like(at), at
        for bit, words, before, zeros in self._levels:
            low_ones, high_ones = self._ones(words, before, low), self._ones(words, before, high)
            if symbol >> bit & 1:
                low, high = zeros + low_ones, zeros + high_ones
            else:
                low, high = low - low_ones, high - high_ones
        return high - low


def cut_texts(texts: pa.Array, draws: list[np.ndarray], unit: str = "line") -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Units of each text, and the characters before its first and its second cut.

    Each of the two ``draws`` puts a cut behind ``draw % (units + 1)`` units.
    """
    texts = texts.cast(pa.large_string()).fill_null("")
    at = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[at[0]:at[-1]]
    starts, ends = at[:-1] - at[0], at[1:] - at[0]
    matrix = WaveletMatrix(_classes()[data], CLASS_BITS)

    def borders(position: np.ndarray) -> np.ndarray:
        return sum(matrix.rank(number, position) for number in UNITS[unit])

    before = borders(starts)
    closed = borders(ends) - before
    last = np.maximum(ends - 1, starts)
    unfinished = (ends > starts) & (borders(ends) == borders(last))
    units = closed + unfinished

    places = []
    for draw in draws:
        wanted = draw % (units + 1)
        low, high = starts.copy(), ends.copy()  # the first position with so many borders before it, or the end
        while (low < high).any():
            middle = (low + high) // 2
            enough = borders(middle) - before >= wanted
            high = np.where(enough, middle, high)
            low = np.where(enough | (low >= high), low, middle + 1)
        places.append(low - starts - (matrix.rank(INNER_BYTE, low) - matrix.rank(INNER_BYTE, starts)))
    return units, np.minimum(*places), np.maximum(*places)


def fill_in_middle(documents: DataFrame, seed: int, rate: int = 100, suffix_first: int = 50, unit: str = "line",
                   markers: Markers = Markers()) -> DataFrame:
    """``documents`` (``doc_id``, ``text``) with ``n_units``, ``form``, ``prefix_chars``, ``middle_chars``
    and the rearranged ``output``.

    ``rate`` percent of the texts are rearranged; of these, ``suffix_first`` percent start with the suffix
    (form ``spm``) and the others with the prefix (``psm``).
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    draws = [F.conv(F.substring(digest, 8 * i + 1, 8), 16, 10).cast("bigint") for i in range(4)]

    @F.arrow_udf("struct<units: bigint, first: bigint, second: bigint>")
    def cuts(texts: pa.Array, one: pa.Array, two: pa.Array) -> pa.Array:
        parts = [cut_texts(texts.slice(start, n), [d.slice(start, n).to_numpy(zero_copy_only=False) for d in (one, two)], unit)
                 for start, n in slices(texts, SLICE_BYTES)]
        columns = [np.concatenate(c) for c in zip(*parts)] or [np.zeros(0, np.int64)] * 3
        return pa.StructArray.from_arrays([pa.array(c, pa.int64()) for c in columns], ["units", "first", "second"])

    plain = (text == "") | (draws[2] % 100 >= rate)
    for marker in markers:
        plain = plain | F.contains(text, F.lit(marker))
    new = ["n_units", "form", "prefix_chars", "middle_chars", "output"]
    kept = [F.col(f"`{c}`") for c in documents.columns if c.lower() not in new]
    found = documents.select(*kept, F.struct(text.alias("text"), cuts(text, draws[0], draws[1]).alias("at"),
                                             F.when(plain, "plain").when(draws[3] % 100 < suffix_first, "spm")
                                             .otherwise("psm").alias("form")).alias("_cut"))
    text, first, second = F.col("_cut.text"), F.col("_cut.at.first").cast("int"), F.col("_cut.at.second").cast("int")
    prefix = F.concat(F.lit(markers.prefix), F.substring(text, F.lit(1), first))
    suffix = F.concat(F.lit(markers.suffix), F.substring(text, second + 1, F.length(text)))
    middle = F.concat(F.lit(markers.middle), F.substring(text, first + 1, second - first))
    form, moved = F.col("_cut.form"), F.col("_cut.form") != "plain"
    return found.select(
        *kept, F.col("_cut.at.units").alias("n_units"), form.alias("form"),
        F.when(moved, F.col("_cut.at.first")).alias("prefix_chars"),
        F.when(moved, F.col("_cut.at.second") - F.col("_cut.at.first")).alias("middle_chars"),
        F.when(form == "psm", F.concat(prefix, suffix, middle)).when(form == "spm", F.concat(suffix, prefix, middle))
        .otherwise(text).alias("output"))


def restore(output: Column, form: Column, markers: Markers = Markers()) -> Column:
    """The text from which ``fill_in_middle`` made ``output``."""
    def behind(marker: str) -> Column:
        return F.element_at(F.split(output, _literal(marker)), 2)

    def until(part: Column, marker: str) -> Column:
        return F.element_at(F.split(part, _literal(marker)), 1)

    middle = behind(markers.middle)
    return (F.when(form == "psm", F.concat(until(behind(markers.prefix), markers.suffix), middle,
                                           until(behind(markers.suffix), markers.middle)))
            .when(form == "spm", F.concat(until(behind(markers.prefix), markers.middle), middle,
                                          until(behind(markers.suffix), markers.prefix)))
            .otherwise(output))


def _literal(text: str) -> str:
    """A pattern that matches ``text`` itself."""
    return rf"\Q{text}\E"


def document_infills(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document rearranged at line borders, with digests of the result and of the text restored from it."""
    made = fill_in_middle(read(spark, tables_dir, "documents").select("doc_id", "text"), seed=7)
    return made.select("doc_id", F.col("n_units").alias("n"), "form", "prefix_chars", "middle_chars",
                       F.sha2("output", 256).alias("output_sha256"),
                       F.sha2(restore(F.col("output"), F.col("form")), 256).alias("restored_sha256"))
