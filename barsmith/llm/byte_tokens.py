"""Byte-level BPE token ids, equal to those of the ``tokenizers`` library for the whole text.

The tokenizer first cuts a text into words and then merges bytes inside each word. A space that is
followed by a visible character always starts a word: the split pattern attaches exactly that space
to what stands behind it, and ends every run of white space before it.
"""

from __future__ import annotations

import os
import re
import sys
from array import array
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex

from barsmith.llm.wordwise import LONG_WORD, WordwiseEncoder, first_words

FILE_NAME = "byte_bpe_50k.json"
SLICE_BYTES = 3_000_000  # text encoded at once; a longer single document is encoded alone

_BORDER = re.compile(r"(?= \S)")
_WHITE_SPACE = "".join(c for c in map(chr, range(sys.maxunicode + 1)) if c.isspace())
_MARKS = ".,;:!?"
# The tokenizer's own split pattern.
_SPLIT = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")


def default_tokenizer(name: str = FILE_NAME) -> str:
    """Path of a tokenizer file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


class _ByteLetters(dict):
    """The visible letters that stand for a character's UTF-8 bytes in the vocabulary.

    Printable Latin-1 characters stand for the byte of their number, the letters from 256 on for the
    other bytes in order.
    """

    def __init__(self):
        shown = {*range(33, 127), *range(161, 173), *range(174, 256)}
        others = iter(range(256, 512))
        self._of_byte = [chr(b if b in shown else next(others)) for b in range(256)]

    def __missing__(self, char: int) -> str:
        self[char] = out = "".join(self._of_byte[b] for b in chr(char).encode())
        return out


class ByteTokenizer(WordwiseEncoder):
    """Encodes string arrays to unsigned 32-bit ids."""

    def __init__(self, path: str, max_words: int = 250_000):
        from tokenizers import Tokenizer

        super().__init__(max_words)
        library = Tokenizer.from_file(path)
        self._model = library.model
        # Texts that the tokenizer's file gives an id of their own, wherever they stand.
        self._added = {t.content: array("I", [i]).tobytes() for i, t in library.get_added_tokens_decoder().items()}
        self._at_added = re.compile(f"({'|'.join(map(re.escape, self._added)) or '(?!)'})")
        self._letters = _ByteLetters()
        self._pieces: dict[str, bytes] = {}  # ids of what the split pattern finds

    def forget(self) -> None:
        self._pieces = first_words(self._pieces)
        super().forget()

    def unsplit(self, texts: pa.Array) -> np.ndarray:
        found = np.zeros(len(texts), bool)
        for added in self._added:
            found |= np.asarray(pc.match_substring(texts, added))
        return np.flatnonzero(found)

    def whole(self, text: str) -> bytes:
        return b"".join(self._added.get(part) or super(ByteTokenizer, self).whole(part)
                        for part in self._at_added.split(text) if part)

    def is_irregular(self, word: str) -> bool:
        return word[:1] in _WHITE_SPACE  # so is an empty word: white space behind a space is one run

    def split(self, text: str) -> tuple[str, list[str]]:
        start, *words = _BORDER.split(text)
        return start, [w[1:] for w in words]

    def encode_start(self, text: str) -> bytes:
        known, out = self._pieces, []
        for piece in _SPLIT.findall(text):
            ids = known.get(piece)
            if ids is None:
                ids = self._encode_piece(piece)
                if len(piece) <= LONG_WORD:
                    known[piece] = ids
            out.append(ids)
        return b"".join(out)

    def encode_words(self, words: list[str]) -> list[bytes]:
        if len(self._pieces) > self._max_words:
            self._pieces = {}
        known, pieces, tokenize, out = self._words, self._pieces, self._model.tokenize, []
        for word in words:
            letters = word.rstrip(_MARKS)
            if not letters.isalpha():
                out.append(self.encode_start(" " + word))
                continue
            ids = known.get(letters)
            if ids is None:
                shown = letters if letters.isascii() else letters.translate(self._letters)
                ids = array("I", [t.id for t in tokenize("Ġ" + shown)]).tobytes()
                if len(letters) <= LONG_WORD:
                    known[letters] = ids
            if len(letters) < len(word):
                marks = word[len(letters):]
                ids += pieces.get(marks) or self.encode_start(marks)
            out.append(ids)
        return out

    def _encode_piece(self, piece: str) -> bytes:
        """Ids of what one match of the split pattern holds."""
        if piece.isascii() and piece[0] == " " and piece[1:].isalpha():
            shown = "Ġ" + piece[1:]
        else:
            shown = piece.translate(self._letters)
        return array("I", [t.id for t in self._model.tokenize(shown)]).tobytes()


@lru_cache(maxsize=2)
def byte_tokenizer(path: str) -> ByteTokenizer:
    """The worker process's tokenizer for ``path``."""
    return ByteTokenizer(path)
