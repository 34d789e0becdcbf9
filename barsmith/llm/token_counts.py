"""Token counts of whole texts, exactly as a tokenizer's own library gives them.

Texts go to the library in batches of about the same number of bytes, and only lengths come back. Long
texts are cut where no token can cross: before a single space that a visible character follows. The
pieces between such cuts are mostly words, so each distinct one is encoded once and its length kept.

Defined results: a null or empty text has no bytes and no tokens. Repeated rows are counted alike. A
text without a safe cut is encoded whole, however long it is. An empty table gives no rows. Columns of
the input named like a new one are replaced.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterable
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from barsmith.llm.byte_tokens import default_tokenizer
from barsmith.llm.shared import free_memory, read

FILE_NAME = "word_bpe_49k.json"
LIMIT = 2048
BATCH_CHARS = 500_000  # text handled at once; longer texts are cut
LONG_PIECE = 40  # longer pieces are rare and aren't remembered
MAX_PIECES = 500_000
SPACE_MARK = "▁"  # stands for a space in SentencePiece vocabularies


class TokenCounter:
    """Counts tokens by the file at ``path``: ``.model`` files with sentencepiece, others with tokenizers."""

    def __init__(self, path: str):
        self._known: dict[str, int] = {}
        load = self._load_sentencepiece if path.endswith(".model") else self._load_tokenizers
        self._encoded_lengths, self._cut = load(path)

    @staticmethod
    def _load_tokenizers(path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # a task has one core
        from tokenizers import Tokenizer

        library = Tokenizer.from_file(path)
        library.no_truncation()
        library.no_padding()
        added = library.get_added_tokens_decoder().values()
        safe = not any(t.lstrip or t.rstrip or t.single_word or " " in t.content for t in added)

        def lengths(texts: list[str]) -> list[int]:
            return [len(e) for e in library.encode_batch(texts, add_special_tokens=False)]

        return lengths, re.compile(r"(?= \S)") if safe else None

    @staticmethod
    def _load_sentencepiece(path: str):
        from sentencepiece import SentencePieceProcessor

        library = SentencePieceProcessor(model_file=path)
        pieces = map(library.id_to_piece, range(library.get_piece_size()))
        crossing = any(SPACE_MARK in p.lstrip(SPACE_MARK) for p in pieces)
        starts_with_space = library.encode("a", out_type=str)[0].startswith(SPACE_MARK)

        def lengths(texts: list[str]) -> list[int]:
            return [len(ids) for ids in library.encode(texts, num_threads=1)]

        # The library puts the space that a cut takes away before the next piece again.
        return lengths, re.compile(r"(?<=\S) (?=\S)") if starts_with_space and not crossing else None

    def counts(self, texts: Iterable[str]) -> list[int]:
        """Number of tokens of each text."""
        totals, batch, size = [], [], 0
        for row, text in enumerate(texts):
            totals.append(0)
            for part in self._parts(text):
                batch.append((row, part))
                size += len(part)
                if size >= BATCH_CHARS:
                    self._add(totals, batch)
                    batch, size = [], 0
        self._add(totals, batch)
        return totals

    def _parts(self, text: str) -> Iterable[str]:
        """``text`` cut into parts of about ``BATCH_CHARS`` characters, as far as safe cuts allow."""
        start = 0
        while self._cut and len(text) - start > BATCH_CHARS:
            cut = self._cut.search(text, start + BATCH_CHARS)
            if not cut:
                break
            yield text[start:cut.start()]
            start = cut.end()
        if start < len(text):
            yield text[start:]

    def _add(self, totals: list[int], batch: list[tuple[int, str]]) -> None:
        known = self._known
        pieces = [self._cut.split(part) if self._cut else [part] for _, part in batch]
        new = list(set().union(*pieces) - known.keys())
        if new:
            known.update(zip(new, self._encoded_lengths(new)))
        for (row, _), found in zip(batch, pieces):
            totals[row] += sum(map(known.__getitem__, found))
        for piece in new:
            if len(piece) > LONG_PIECE:
                del known[piece]
        if len(known) > MAX_PIECES:  # this batch holds the frequent ones
            self._known = {p: known[p] for p in set().union(*pieces) & known.keys()}


@lru_cache(maxsize=2)
def token_counter(path: str) -> TokenCounter:
    """The worker process's counter for ``path``."""
    return TokenCounter(path)


def count_tokens(documents: DataFrame, tokenizer: str, text_col: str = "text") -> DataFrame:
    """``documents`` with ``n_bytes`` (of UTF-8) and ``n_tokens`` in place of their text."""
    taken = {text_col.lower(), "n_bytes", "n_tokens"}
    kept = [c for c in documents.columns if c.lower() not in taken]
    rows = documents.select(*[F.col(f"`{c}`") for c in kept], F.col(f"`{text_col}`").cast("string").alias(text_col))
    schema = StructType(rows.schema.fields[:-1]).add("n_bytes", "long").add("n_tokens", "long")

    def run(batches):
        counter = token_counter(tokenizer)
        for batch in batches:
            texts = batch.column(len(kept))
            sizes = pc.fill_null(pc.binary_length(texts), 0).cast(pa.int64())
            counts = np.array(counter.counts(t.as_py() or "" for t in texts), np.int64)
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], sizes, pa.array(counts)], schema.names)
        free_memory()

    return rows.mapInArrow(run, schema)


def document_token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it is longer than a training sequence."""
    documents = read(spark, tables_dir, "documents").select("doc_id", "text")
    return (count_tokens(documents, default_tokenizer(FILE_NAME))
            .withColumn("over_limit", F.col("n_tokens") > LIMIT))
