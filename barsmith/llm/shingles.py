"""Word shingles of texts as 64-bit hashes, and their minimum hashes."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

LOWER = bytes(c + 32 if 65 <= c <= 90 else c for c in range(256))
_SPACES = " \t\n\x0b\x0c\r"


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _word_hashes(words: pa.Array) -> np.ndarray:
    """A hash of each string's bytes, made from its letters' values at their places."""
    coded = words.dictionary_encode()
    distinct = coded.dictionary.cast(pa.large_string())
    offsets = np.frombuffer(distinct.buffers()[1], np.int64)[distinct.offset:distinct.offset + len(distinct) + 1]
    data = np.frombuffer(distinct.buffers()[2] or b"", np.uint8)[offsets[0]:offsets[-1]]
    offsets = offsets - offsets[0]
    sizes = np.diff(offsets)
    place = np.arange(len(data)) - np.repeat(offsets[:-1], sizes)
    letters = _mix((place.astype(np.uint64) << np.uint64(8)) + data + np.uint64(1))
    sums, filled = np.zeros(len(sizes), np.uint64), np.flatnonzero(sizes)
    if len(filled):
        sums[filled] = np.add.reduceat(letters, offsets[:-1][filled])
    return _mix(sums)[np.asarray(coded.indices)]


def shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct shingle hashes of all texts in one array, and where each text's start and end.

    A-Z count as a-z, and words end at ASCII white space. A text with fewer than ``width`` words has
    its whole word sequence as its one shingle; a null text or one without words has none.
    """
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    lowered = pa.LargeStringArray.from_buffers(
        len(texts), texts.buffers()[1], pa.py_buffer((texts.buffers()[2] or pa.py_buffer(b"")).to_pybytes().translate(LOWER)),
        offset=texts.offset)
    parts = pc.split_pattern_regex(lowered, r"[ \t-\r]+")
    words = parts.flatten()
    bounds = np.asarray(parts.offsets, dtype=np.int64)
    bounds = bounds - bounds[0]
    filled = np.asarray(pc.greater(pc.binary_length(words), 0)) if len(words) else np.zeros(0, bool)
    hashes = _word_hashes(words)[filled] if len(words) else np.zeros(0, np.uint64)
    starts = np.concatenate([[0], np.cumsum(filled)])[bounds]
    counts = np.diff(starts)

    padded = np.concatenate([hashes, np.zeros(width, np.uint64)])
    runs = np.zeros(len(hashes), np.uint64)
    text = np.repeat(np.arange(len(counts)), counts)
    left = starts[1:][text] - np.arange(len(hashes))  # words from here to the text's end
    for i in range(width):
        runs = _mix(runs * np.uint64(3) + np.where(left > i, padded[i:i + len(hashes)], 0).astype(np.uint64) + np.uint64(i))
    first = np.zeros(len(hashes), bool)
    first[starts[:-1][counts > 0]] = True
    keep = (left >= width) | (first & (counts[text] < width))
    runs, text = runs[keep], text[keep]
    order = np.lexsort((runs, text))
    runs, text = runs[order], text[order]
    new = np.ones(len(runs), bool)
    new[1:] = (runs[1:] != runs[:-1]) | (text[1:] != text[:-1])
    runs, text = runs[new], text[new]
    return runs, np.searchsorted(text, np.arange(len(counts) + 1))


def minimum_hashes(sets: np.ndarray, bounds: np.ndarray, count: int) -> np.ndarray:
    """``count`` independent minimum hashes of each set; an empty set has zeros."""
    out = np.zeros((len(bounds) - 1, count), np.uint64)
    filled = np.flatnonzero(np.diff(bounds))
    if len(filled):
        odd = np.random.default_rng(11).integers(0, 2**63, (count, 2), dtype=np.uint64) * np.uint64(2) + np.uint64(1)
        for i, (factor, added) in enumerate(odd):
            x = (sets ^ added) * factor
            x ^= x >> np.uint64(32)
            out[filled, i] = np.minimum.reduceat(x * factor, bounds[:-1][filled])
    return out
