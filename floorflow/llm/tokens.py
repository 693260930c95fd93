"""Fast encoding of whole text columns with a vocabulary that drops white space.

Such a tokenizer encodes each blank-separated word by itself, and apart from the
punctuation around it, so a word needs encoding only once.  Words are recognised by
their hashes; new ones go to the tokenizers library together, and a bounded memory of
earlier ones is kept for as long as a Python worker lives.

This holds for vocabularies that lower-case texts, drop white space and split letters
from punctuation except in endings such as ``'s``; ``word_bpe_49k.json`` is one.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from floorflow.llm import words

MAX_KNOWN_WORDS = 1_500_000
PIECE_BYTES = 1 << 20

_LETTER = np.zeros(256, bool)
_LETTER[[*range(0x30, 0x3A), *range(0x41, 0x5B), *range(0x61, 0x7B)]] = True
_MARK = words.WORDS_AND_MARKS == 2
_MARK[:0x21] = _MARK[0x7F] = False
_MARK_BEFORE_LETTER = _MARK.copy()
_MARK_BEFORE_LETTER[ord("'")] = False

_encoders: dict[int, WordEncoder] = {}


def default_vocabulary() -> str:
    """The word vocabulary in the folder named by ``TOKENIZER_DIR``."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def share_vocabulary(spark: SparkSession, path: str | None = None) -> Broadcast:
    """Send a vocabulary file to all executors, which need no copy of their own."""
    with open(path or default_vocabulary(), encoding="utf-8") as file:
        return spark.sparkContext.broadcast(file.read())


def _separate_marks(data: np.ndarray) -> np.ndarray:
    """Byte classes that part letters from punctuation wherever the tokenizer always does.

    The apostrophe stays with the letters after it.  Letters are those of ASCII and, in
    front of punctuation, also accented ones of two bytes that begin with 0xC3.
    """
    after_letter = _LETTER[data[:-1]]
    accented = (data[:-2] == 0xC3) & (data[1:-1] != 0x97) & (data[1:-1] != 0xB7)
    after_letter[1:] |= accented
    cut = np.zeros(len(data), np.uint8)
    cut[1:] = (after_letter & _MARK[data[1:]]) | (_MARK_BEFORE_LETTER[data[:-1]] & _LETTER[data[1:]])
    return (1 + (np.cumsum(cut, dtype=np.uint8) & 1)) * words.BLANK_SEPARATED[data]


class WordEncoder:
    """Token ids of texts, word by word."""

    def __init__(self, vocabulary: str):
        self.tokenizer = Tokenizer.from_str(vocabulary)
        special = {t.content: i for i, t in self.tokenizer.get_added_tokens_decoder().items()}
        self.special = [t.encode() for t in special]
        self.between, self.between_id = next(iter(special.items()))
        self._forget()

    def _forget(self) -> None:
        self.known = np.zeros(0, np.uint64)
        self.starts = np.zeros(0, np.int64)
        self.sizes = np.zeros(0, np.int64)
        self.ids = np.zeros(0, np.uint32)

    def _encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of single words and how many each has, encoded in one call where possible."""
        if not any(self.between in t for t in texts):
            found = self.tokenizer.encode_batch_fast([self.between.join(texts)], add_special_tokens=False)[0]
            ids = np.array(found.ids, np.uint32)
            cuts = np.flatnonzero(ids == self.between_id)
            return np.delete(ids, cuts), np.diff(np.concatenate([[-1], cuts, [len(ids)]])) - 1
        each = [e.ids for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
        return np.array([i for ids in each for i in ids], np.uint32), np.array([len(ids) for ids in each])

    def _learn(self, piece: words.Piece, hashes: np.ndarray, at: np.ndarray) -> None:
        texts = [piece.bytes[a:b].tobytes().decode() for a, b in zip(piece.starts[at], piece.ends[at])]
        ids, sizes = self._encode(texts)
        where = np.searchsorted(self.known, hashes)
        self.known = np.insert(self.known, where, hashes)
        self.starts = np.insert(self.starts, where, len(self.ids) + np.cumsum(sizes) - sizes)
        self.sizes = np.insert(self.sizes, where, sizes)
        self.ids = np.concatenate([self.ids, ids])

    def _pieces(self, column: pa.Array) -> Iterator[words.Piece]:
        for piece in words.pieces(column, _separate_marks, size=PIECE_BYTES):
            text = piece.bytes.tobytes()
            if any(t in text for t in self.special):  # these must stay whole and in their case
                found = words.hash_words(piece.bytes, piece.row_bytes, words.BLANK_SEPARATED, words.EXACT)
                piece = words.Piece(*piece[:3], *found)
            yield piece

    def encode(self, column: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """For each piece of a text column: its first row, all ids, and the rows' offsets in them."""
        for piece in self._pieces(column):
            hashes, first, back = np.unique(piece.hashes, return_index=True, return_inverse=True)
            at = np.searchsorted(self.known, hashes)
            inside = at < len(self.known)
            new = ~inside
            new[inside] = self.known[at[inside]] != hashes[inside]
            if len(self.known) + new.sum() > MAX_KNOWN_WORDS:
                self._forget()
                new[:] = True
            if new.any():
                self._learn(piece, hashes[new], first[new])
            at = np.searchsorted(self.known, hashes)[back]
            sizes = self.sizes[at]
            ends = np.concatenate([[0], np.cumsum(sizes)])
            ids = self.ids[np.repeat(self.starts[at] - ends[:-1], sizes) + np.arange(ends[-1])]
            yield piece.first_row, ids, ends[piece.row_words]


def encoder(vocabulary: Broadcast) -> WordEncoder:
    """This Python worker's encoder of a shared vocabulary."""
    text = vocabulary.value
    key = hash(text)
    if key not in _encoders:
        _encoders.clear()
        _encoders[key] = WordEncoder(text)
    return _encoders[key]
