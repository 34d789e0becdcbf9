"""Packing token sequences under several limits at once.

Every training sequence may hold so many tokens, so many segments and so many loss-bearing tokens. An
example therefore is a vector, and so is the room that a sequence has left. A sequence is filled by
always adding the waiting example whose vector has the largest dot product with the room left among
those that fit: it uses most of what is plentiful. When none fits, an example is cut so that its
first part fills the rest, and its second part goes on waiting.

Each task packs the examples that it reads, so nothing is shuffled. It holds a bounded number of
waiting tokens, whatever the size of its input. What is left at its end is laid out in sequences
whose sizes are powers of two, which need no padding either.

Defined results: an example without any id gives no piece. Repeated rows are packed as separate
examples. An example longer than a sequence is spread over several.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barsmith.llm.byte_tokens import SLICE_BYTES, byte_tokenizer, default_tokenizer
from barsmith.llm.shared import read, slices
from barsmith.llm.token_files import with_checksum

END_ID = 1
WAITING = 512  # examples that a task chooses from


@dataclass(frozen=True)
class Limits:
    """What one sequence may hold."""

    tokens: int = 2048
    segments: int = 64
    loss_tokens: int = 2048


@dataclass
class _Part:
    """The ids of one example from ``start`` on that aren't packed yet."""

    example: object
    ids: np.ndarray
    total: int
    prompt: int  # the first ids of the example, which bear no loss
    start: int = 0

    def loss(self, length: int) -> int:
        """Loss-bearing ids among the next ``length``."""
        return max(0, self.start + length - max(self.start, self.prompt))

    def longest(self, tokens: int, loss_tokens: int) -> int:
        """How many of the next ids fit into so much room."""
        free = max(0, self.prompt - self.start)
        return min(tokens, len(self.ids), free + loss_tokens)

    def take(self, length: int) -> "_Part":
        first = _Part(self.example, self.ids[:length], self.total, self.prompt, self.start)
        self.ids, self.start = self.ids[length:], self.start + length
        return first


class SequencePacker:
    """Packs examples one after another; ``add`` and ``finish`` yield finished sequences."""

    def __init__(self, limits: Limits = Limits(), waiting: int = WAITING):
        self.limits, self._most = limits, waiting
        self._capacity = np.array([limits.tokens, limits.segments, limits.loss_tokens], float)
        self._parts: list[_Part] = []
        self._needs = np.zeros((waiting + 1, 3))

    def add(self, example, ids: np.ndarray, prompt: int = 0) -> Iterator[list[_Part]]:
        part = _Part(example, ids, len(ids), prompt)
        while len(part.ids) > self.limits.tokens:
            length = part.longest(self.limits.tokens, self.limits.loss_tokens)
            if length < self.limits.tokens:
                break
            yield [part.take(length)]
        while part.loss(len(part.ids)) > self.limits.loss_tokens or len(part.ids) > self.limits.tokens:
            self._wait(part.take(part.longest(self.limits.tokens, self.limits.loss_tokens)))
            yield from self._make_room()
        if len(part.ids):
            self._wait(part)
            yield from self._make_room()

    def finish(self) -> Iterator[list[_Part]]:
        """The sequences of everything that still waits; the last ones have sizes of powers of two."""
        while self._parts:
            sequence = self._fill()
            size = sum(len(p.ids) for p in sequence)
            if size == self.limits.tokens or self._parts:
                yield sequence
                continue
            while size:
                room = 1 << (size.bit_length() - 1)
                size -= room
                cut = []
                while room:
                    part = sequence[0].take(min(room, len(sequence[0].ids)))
                    room -= len(part.ids)
                    cut.append(part)
                    if not len(sequence[0].ids):
                        sequence.pop(0)
                yield cut

    def _make_room(self) -> Iterator[list[_Part]]:
        while len(self._parts) >= self._most:
            yield self._fill()

    def _wait(self, part: _Part) -> None:
        part.ids = part.ids.copy()  # or the whole batch that it comes from would stay in memory
        self._needs[len(self._parts)] = len(part.ids), 1, part.loss(len(part.ids))
        self._parts.append(part)

    def _remove(self, i: int) -> _Part:
        part, last = self._parts[i], self._parts.pop()
        if part is not last:
            self._parts[i] = last
            self._needs[i] = self._needs[len(self._parts)]
        return part

    def _fill(self) -> list[_Part]:
        room, sequence = self._capacity.copy(), []
        while self._parts and room[0] > 0 and room[1] > 0:
            needs = self._needs[:len(self._parts)]
            product = (needs / self._capacity) @ (room / self._capacity)
            product[(needs > room).any(1)] = -1
            best = int(product.argmax())
            if product[best] < 0:
                best = int(needs[:, 0].argmax())
                part = self._parts[best]
                length = part.longest(int(room[0]), int(room[2]))
                if not length:
                    break
                added = part.take(length)
                needs[best] = len(part.ids), 1, part.loss(len(part.ids))
            else:
                added = self._remove(best)
            room -= len(added.ids), 1, added.loss(len(added.ids))
            sequence.append(added)
        return sequence


PIECES = ("doc_id bigint, start bigint, length bigint, ids array<int>, doc_tokens bigint, "
          "sequence_id bigint, offset bigint")


def packed_pieces(examples: Iterator[tuple[object, np.ndarray, int]], limits: Limits,
                  rows: int = 4000) -> Iterator[pa.RecordBatch]:
    """Arrow batches of the pieces into which one task packs its (id, token ids, prompt length) examples."""
    packer, sequence_id, out = SequencePacker(limits), TaskContext.get().partitionId() << 40, []

    def sequences():
        for example, ids, prompt in examples:
            yield from packer.add(example, ids, prompt)
        yield from packer.finish()

    def batch():
        ends = np.cumsum([0, *(len(p.ids) for p, _, _ in out)]).astype(np.int32)
        ids = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate([p.ids for p, _, _ in out]).view(np.int32)))
        column = lambda values: pa.array(values, pa.int64())
        return pa.RecordBatch.from_arrays(
            [column([p.example for p, _, _ in out]), column([p.start for p, _, _ in out]),
             column([len(p.ids) for p, _, _ in out]), ids, column([p.total for p, _, _ in out]),
             column([s for _, s, _ in out]), column([o for _, _, o in out])],
            ["doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"])

    for sequence in sequences():
        offset = 0
        for part in sequence:
            out.append((part, sequence_id, offset))
            offset += len(part.ids)
        sequence_id += 1
        if len(out) >= rows:
            yield batch()
            out.clear()
    if out:
        yield batch()


def tokenized(batches: Iterator[pa.RecordBatch], tokenizer: str, end_id: int) -> Iterator[tuple[object, np.ndarray, int]]:
    """(doc_id, token ids and the end id, no prompt) of each (doc_id, text) row."""
    for whole in batches:
        for start, rows in slices(whole.column(1), SLICE_BYTES):
            batch = whole.slice(start, rows)
            ids, offsets = byte_tokenizer(tokenizer).encode(batch.column(1))
            ids = np.insert(ids, offsets[1:], end_id)
            offsets = (offsets + np.arange(rows + 1)).tolist()
            for doc, a, b in zip(batch.column(0).to_pylist(), offsets, offsets[1:]):
                yield doc, ids[a:b], 0
    byte_tokenizer(tokenizer).forget()


def pack_examples(examples: DataFrame, limits: Limits = Limits()) -> DataFrame:
    """Pack tokenised examples (doc_id, token_ids, prompt_tokens) into sequences.

    The first ``prompt_tokens`` ids of an example bear no loss. Returns one row for each piece with
    its ids and its place in example and sequence.
    """
    def rows(batches):
        for batch in batches:
            for doc, ids, prompt in zip(*(batch.column(i).to_pylist() for i in range(3))):
                yield doc, np.array(ids or [], np.uint32), prompt or 0

    return examples.select("doc_id", "token_ids", "prompt_tokens").mapInArrow(
        lambda batches: packed_pieces(rows(batches), limits), PIECES)


def pack_documents(documents: DataFrame, tokenizer: str, limits: Limits = Limits(segments=2048), end_id: int = END_ID) -> DataFrame:
    """Tokenise and pack ``documents`` (doc_id, text) in one pass; every id bears loss.

    A null text counts as empty, and holds the end id only.
    """
    return documents.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string")).mapInArrow(
        lambda batches: packed_pieces(tokenized(batches, tokenizer, end_id), limits), PIECES)


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document packed into sequences of 2048 tokens; pieces carry a checksum of their ids."""
    pieces = with_checksum(pack_documents(read(spark, tables_dir, "documents"), default_tokenizer()), "ids")
    return pieces.select("doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset")
