"""SentencePiece encoding that knows which bytes of the original text every piece stands for.

A piece model first normalises a text: its compiled character map replaces the longest matching
prefix at each position, and spaces become visible marks. Here that step also records, for each
normalised byte, where its source starts. The model then only has to cut normalised text into pieces,
and the record turns each piece's place into a span of the original UTF-8 bytes.

Defined results: a null text counts as empty; an empty text has the begin and end ids only, whose spans
are empty. Texts of any length are encoded whole.
"""

from __future__ import annotations

import hashlib
import re
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barsmith.llm.byte_tokens import default_tokenizer
from barsmith.llm.shared import read, slices
from barsmith.llm.wordwise import WordwiseEncoder

FILE_NAME = "piece_bpe_32k.model"
SLICE_BYTES = 4_000_000
SPACE = "▁"  # the visible mark for a space


def read_character_map(compiled: bytes) -> dict[str, str]:
    """All replacements in a compiled character map.

    The map holds the size of a double-array trie, the trie's 32-bit units, and the replacements as
    strings that end with a zero byte; a leaf's value is its replacement's position. A unit keeps its
    label in the low byte, a leaf flag in bit 8 and the distance to its children in the bits from 10
    on (times 256 if bit 9 is set).
    """
    if not compiled:
        return {}
    size = int.from_bytes(compiled[:4], "little")
    units, strings = np.frombuffer(compiled[4:4 + size], "<u4").astype(np.int64), compiled[4 + size:]
    below = lambda unit: (unit >> 10) << ((unit & 512) >> 6)
    found, level, labels = {}, [(b"", int(below(units[0])))], np.arange(1, 256)
    while level:
        following = []
        for prefix, base in level:
            children = base ^ labels
            children_units = units[np.minimum(children, len(units) - 1)]
            match = (children < len(units)) & ((children_units & 0x800000FF) == labels)
            for label, child, unit in zip(labels[match].tolist(), children[match].tolist(), children_units[match].tolist()):
                key, next_base = prefix + bytes([label]), child ^ below(unit)
                if unit >> 8 & 1:
                    start = int(units[next_base]) & 0x7FFFFFFF
                    found[key.decode("utf-8", "replace")] = strings[start:strings.index(b"\0", start)].decode()
                following.append((key, next_base))
        level = following
    return found


@dataclass
class Normaliser:
    """Longest-prefix replacement and space marking, with a record of where each byte came from."""

    replacements: dict[str, str]
    add_prefix: bool = True
    merge_spaces: bool = False

    def __post_init__(self):
        longest: dict[str, int] = {}
        for key in self.replacements:
            longest[key[0]] = max(longest.get(key[0], 0), len(key))
        self._longest = longest

    def normalise(self, text: str) -> tuple[str, np.ndarray]:
        """Normalised text, and for each of its bytes and its end the offset of the source byte."""
        parts, sources, at, i = [], [], 0, 0
        while i < len(text):
            taken, new = 1, text[i]
            for length in range(self._longest.get(new, 0), 0, -1):
                if text[i:i + length] in self.replacements:
                    taken, new = length, self.replacements[text[i:i + length]]
                    break
            parts.append(new)
            sources.append(at)
            at += len(text[i:i + taken].encode())
            i += taken
        if self.merge_spaces:
            parts, sources, at = self._merge(parts, sources, at)
        if not any(parts):
            return "", np.array([at])
        if self.add_prefix:
            parts.insert(0, " ")
            sources.insert(0, sources[0])
        parts = [p.replace(" ", SPACE) for p in parts]
        lengths = [len(p.encode()) for p in parts]
        return "".join(parts), np.append(np.repeat(sources, lengths), at)

    @staticmethod
    def _merge(parts: list[str], sources: list[int], end: int) -> tuple[list[str], list[int], int]:
        """Drop spaces at both ends and all but the first of each run."""
        kept, origin, after_space = [], [], True
        for part, source in zip(parts, sources):
            new = ""
            for char in part:
                if char != " " or not after_space:
                    new += char
                after_space = char == " "
            if new:
                kept.append(new)
                origin.append(source)
        while kept and kept[-1].endswith(" "):
            kept[-1] = kept[-1][:-1]
            end = origin[-1] if not kept[-1] else end
            if not kept[-1]:
                kept.pop()
                origin.pop()
        return kept, origin, end


class PieceEncoder(WordwiseEncoder):
    """Pieces of normalised text, as (id, length in normalised bytes) pairs.

    No piece of a BPE vocabulary that was trained on words holds a space mark behind another
    character, so each word is encoded by itself; other vocabularies are refused.
    """

    separator = SPACE
    width = 2

    def __init__(self, path: str, max_words: int = 250_000):
        from sentencepiece import SentencePieceProcessor, sentencepiece_model_pb2

        super().__init__(max_words)
        model = sentencepiece_model_pb2.ModelProto()
        with open(path, "rb") as file:
            model.ParseFromString(file.read())
        if model.trainer_spec.model_type != 2 or any(
                p.type == 4 or SPACE in p.piece.lstrip(SPACE) for p in model.pieces):
            raise ValueError(f"{path}: only BPE vocabularies whose pieces stay within words are supported")
        self.library = SentencePieceProcessor(model_proto=model.SerializeToString())
        spec = model.normalizer_spec
        self.normaliser = Normaliser(read_character_map(spec.precompiled_charsmap),
                                     spec.add_dummy_prefix, spec.remove_extra_whitespaces)
        self._lengths = np.array([1 if p.type == 6 else len(p.piece.encode()) for p in model.pieces], np.uint32)
        self._unknown = self.library.unk_id()
        spec.precompiled_charsmap, spec.name = b"", "identity"
        spec.add_dummy_prefix = spec.remove_extra_whitespaces = spec.escape_whitespaces = False
        self._pieces = SentencePieceProcessor(model_proto=model.SerializeToString())

    def is_irregular(self, word: str) -> bool:
        return not word

    def split(self, text: str) -> tuple[str, list[str]]:
        start, *words = re.split(f"(?<=[^{SPACE}])(?={SPACE})", text)
        return start, [w[1:] for w in words]

    def encode_start(self, text: str) -> bytes:
        return self._encoded([text])[0]

    def encode_words(self, words: list[str]) -> list[bytes]:
        return self._encoded([SPACE + w for w in words])

    def _encoded(self, texts: list[str]) -> list[bytes]:
        out = []
        for text, ids in zip(texts, self._pieces.encode(texts, num_threads=1)):
            pairs = np.empty((len(ids), 2), "<u4")
            pairs[:, 0] = ids
            pairs[:, 1] = self._lengths[ids]
            if self._unknown in ids:
                pairs[:, 1] = [1 if i != self._unknown and self._lengths[i] == 1 and len(p) == 6 else len(p.encode())
                               for i, p in zip(ids, self._pieces.encode(text, out_type=str))]
            out.append(pairs.tobytes())
        return out

    def normalise(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
        """Normalised texts, the source offset of every normalised byte and end, and where each text's start."""
        texts = pc.fill_null(texts.cast(pa.large_string()), "")
        rules = self.normaliser
        if rules.replacements or rules.merge_spaces:
            pairs = [rules.normalise(t) for t in texts.to_pylist()]
            starts = np.cumsum([0, *(len(s) for _, s in pairs)])
            return pa.array([t for t, _ in pairs], pa.large_string()), np.concatenate([s for _, s in pairs] or [[]]), starts
        marked = pc.replace_substring(texts, " ", SPACE)
        prefix = pc.if_else(pc.equal(texts, ""), "", SPACE if rules.add_prefix else "").cast(pa.large_string())
        marked = pc.binary_join_element_wise(prefix, marked, pa.scalar("", pa.large_string()))
        # Only a space changes its length: one byte becomes the three of its mark.
        bounds = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
        data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[bounds[0]:bounds[-1]]
        bounds = bounds - bounds[0]
        sizes = np.diff(bounds)
        width = np.where(data == 32, 3, 1)
        # Each text gets one more entry for its end, and its first byte also stands for the prefix.
        at = np.insert(np.arange(len(data)), bounds[1:], bounds[1:]) - np.repeat(bounds[:-1], sizes + 1)
        width = np.insert(width, bounds[1:], 1)
        starts = bounds + np.arange(len(bounds))
        if rules.add_prefix:
            width[starts[:-1][sizes > 0]] += 3
        return marked, np.repeat(at.astype(np.int32), width), np.concatenate([[0], np.cumsum(width)])[starts]

    def encode_with_spans(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Ids, span starts and span ends of all pieces with begin and end ids, and each text's offsets."""
        marked, sources, source_starts = self.normalise(texts)
        pairs, offsets = self.encode(marked)
        ids, lengths = (pairs & 0xFFFFFFFF).astype(np.uint32), (pairs >> np.uint64(32)).astype(np.int64)
        counts = np.diff(offsets)
        ends = np.cumsum(lengths)
        before = np.concatenate([[0], ends])[offsets[:-1]]
        ends += np.repeat(source_starts[:-1] - before, counts)
        span_start, span_end = sources[ends - lengths], sources[ends]
        last = sources[source_starts[1:] - 1]
        around = np.stack([offsets[:-1], offsets[1:]], 1).ravel()
        edge = lambda first, final: np.stack([np.broadcast_to(first, len(last)), np.broadcast_to(final, len(last))], 1).ravel()
        return (np.insert(ids, around, edge(self.library.bos_id(), self.library.eos_id())),
                np.insert(span_start, around, edge(0, last)), np.insert(span_end, around, edge(0, last)),
                offsets + 2 * np.arange(len(offsets)))


@lru_cache(maxsize=2)
def piece_encoder(path: str) -> PieceEncoder:
    """The worker process's encoder for ``path``."""
    return PieceEncoder(path)


ENCODED = "doc_id bigint, piece_ids array<int>, span_starts array<int>, span_ends array<int>, decoded string"


def encoded_batches(batches, path: str):
    """Arrow batches of ``ENCODED`` rows for batches of (doc_id, text)."""
    encoder = piece_encoder(path)
    for whole in batches:
        for first, rows in slices(whole.column(1), SLICE_BYTES):
            batch = whole.slice(first, rows)
            ids, starts, ends, offsets = encoder.encode_with_spans(batch.column(1))
            where = pa.array(offsets.astype(np.int32))
            lists = [pa.ListArray.from_arrays(where, pa.array(v.astype(np.int32))) for v in (ids, starts, ends)]
            decoded = encoder.library.decode([ids[a:b].tolist() for a, b in zip(offsets, offsets[1:])], num_threads=1)
            yield pa.RecordBatch.from_arrays([batch.column(0), *lists, pa.array(decoded, pa.string())],
                                             ["doc_id", "piece_ids", "span_starts", "span_ends", "decoded"])
    encoder.forget()


def _texts(documents: DataFrame) -> DataFrame:
    return documents.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string"))


def encode_pieces(documents: DataFrame, path: str) -> DataFrame:
    """Piece ids of each (doc_id, text) row with begin and end ids, each piece's span of original
    bytes, and the text that the ids decode to."""
    return _texts(documents).mapInArrow(lambda batches: encoded_batches(batches, path), ENCODED)


def piece_digests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Piece count of every document and SHA-256 of its ids and of its decoded text.

    The digests are taken in the task that encodes, so that ids and spans needn't leave it.
    """
    path = default_tokenizer(FILE_NAME)

    def digests(batches):
        for batch in encoded_batches(batches, path):
            lists = batch.column(1)
            offsets, ids = np.asarray(lists.offsets).tolist(), np.asarray(lists.values).astype("<u4")
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(np.diff(offsets), pa.int64()),
                 pa.array([hashlib.sha256(ids[a:b]).hexdigest() for a, b in zip(offsets, offsets[1:])]),
                 pa.array([hashlib.sha256(t.encode()).hexdigest() for t in batch.column(4).to_pylist()], pa.string())],
                ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])

    return _texts(read(spark, tables_dir, "documents")).mapInArrow(
        digests, "doc_id bigint, n_tokens bigint, ids_sha256 string, decoded_sha256 string")
