"""Encoding texts word by word, each distinct word once per task.

A subword tokenizer that never merges across a word border gives a word the same ids wherever it
stands. ``WordwiseEncoder`` cuts a batch of texts at a separator, looks the distinct words up in a
bounded cache, has only unseen ones encoded and gathers the results with Arrow.
"""

from __future__ import annotations

from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from barsmith.llm.shared import free_memory

LONG_WORD = 40  # longer words are rare and aren't remembered
KEPT_WORDS = 100_000  # remembered from task to task, about 20 MB


def first_words(known: dict[str, bytes]) -> dict[str, bytes]:
    """The words that were met first, which are the most common ones."""
    return dict(islice(known.items(), KEPT_WORDS))


class WordwiseEncoder:
    """Base of tokenizers; a subclass says where words end and encodes words it is given.

    Results are unsigned 32-bit numbers, ``width`` of them for each token.
    """

    separator = " "
    width = 1

    def __init__(self, max_words: int):
        self._max_words = max_words
        self._words: dict[str, bytes] = {}  # results for a word with a separator before it
        self._older: dict[str, bytes] = {}  # the same for words that were seen longer ago

    def unsplit(self, texts: pa.Array) -> np.ndarray:
        """Numbers of the texts that only ``whole`` encodes rightly."""
        return np.zeros(0, np.int64)

    def is_irregular(self, word: str) -> bool:
        """Whether the separator before ``word`` is no word border, so that its text needs ``split``."""
        raise NotImplementedError

    def split(self, text: str) -> tuple[str, list[str]]:
        """Start of ``text`` and its further words, each without its separator."""
        raise NotImplementedError

    def encode_start(self, text: str) -> bytes:
        """Tokens of the start of a text, which has no separator before it."""
        raise NotImplementedError

    def encode_words(self, words: list[str]) -> list[bytes]:
        """Tokens of words with a separator before each."""
        raise NotImplementedError

    def forget(self) -> None:
        """Keep only the most common words; called at the end of a task, as its worker process lives on."""
        self._words, self._older = first_words(self._words or self._older), {}
        free_memory()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All tokens of ``texts`` in one array, and the offsets at which each text's tokens start and end.

        Null texts count as empty.
        """
        texts = pc.fill_null(texts.cast(pa.large_string()), "")
        parts = pc.split_pattern(texts, self.separator)
        first = np.asarray(parts.offsets, dtype=np.int64)
        first = first - first[0]
        words = parts.flatten().dictionary_encode()
        codes = np.array(words.indices, dtype=np.int64)
        distinct = words.dictionary.to_numpy(zero_copy_only=False).tolist()  # much faster than to_pylist
        heads = first[:-1]

        odd = [i for i, w in enumerate(distinct) if self.is_irregular(w)]
        irregular = self.unsplit(texts)
        if odd:
            at_odd = np.isin(codes, odd)
            at_odd[heads] = False
            irregular = np.union1d(irregular, np.searchsorted(first, np.flatnonzero(at_odd), side="right") - 1)

        table = self.lookup(distinct)
        empty = len(table)
        table.append(b"")
        for text in irregular.tolist():
            codes[first[text]:first[text + 1]] = empty
        whole = set(irregular.tolist())
        starts = [distinct[c] if i not in whole else "" for i, c in enumerate(codes[heads].tolist())]
        codes[heads] = len(table) + np.arange(len(heads))
        table += [self.whole(texts[i].as_py()) if i in whole else self.encode_start(w) if w else b""
                  for i, w in enumerate(starts)]

        size = 4 * self.width
        lengths = np.fromiter(map(len, table), np.int64, len(table)) // size
        values = pa.array(np.frombuffer(b"".join(table), "<u4" if self.width == 1 else "<u8"))
        tokens = pa.LargeListArray.from_arrays(np.concatenate([[0], np.cumsum(lengths)]), values)
        flat = np.asarray(tokens.take(pa.array(codes)).flatten())
        ends = np.concatenate([[0], np.cumsum(lengths[codes])])
        return flat, ends[first]

    def whole(self, text: str) -> bytes:
        """Tokens of one text."""
        start, words = self.split(text)
        return (self.encode_start(start) if start else b"") + b"".join(self.lookup(words))

    def lookup(self, words: list[str]) -> list[bytes]:
        """Tokens of each word with a separator before it, from the cache where possible."""
        if len(self._words) > self._max_words:
            self._older, self._words = self._words, {}
        known, older = self._words, self._older
        found = list(map(known.get, words))
        missing = []
        for i in [i for i, tokens in enumerate(found) if tokens is None]:
            found[i] = tokens = older.get(words[i])
            if tokens is None:
                missing.append(i)
            else:
                known[words[i]] = tokens
        if missing:
            new = [words[i] for i in missing]
            for i, word, tokens in zip(missing, new, self.encode_words(new)):
                found[i] = tokens
                if len(word) <= LONG_WORD:
                    known[word] = tokens
        return found
