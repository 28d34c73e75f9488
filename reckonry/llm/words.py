"""Word splitting for batches of texts, and rolling hashes of word n-grams."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash

from reckonry.llm.arrays import (
    lengths_to_offsets,
    lengths_to_indices,
    to_binary_array,
    to_utf8_buffer,
)

# The multipliers are odd, so they are invertible modulo 2**64.
HASH_BASE = 0x9E3779B97F4A7C15
SECONDARY_HASH_BASE = 0xD1342543DE82EF95


class WordRule(NamedTuple):
    """Defines a word as a run of non-separator bytes. Case folding applies to A-Z only."""

    separators: bytes
    fold_case: bool


WHITESPACE_DELIMITED = WordRule(b" \t\n\v\f\r", fold_case=False)
ALPHANUMERIC = WordRule(
    bytes(b for b in range(128) if not chr(b).isalnum()), fold_case=True
)


class Words:
    """The words in a batch of texts, indexed consecutively across the batch.

    Word ``w`` is ``data[starts[w]:stops[w]]``. Text ``t`` has ``counts[t]`` words, starting at
    index ``first[t]``.
    """

    def __init__(self, texts: pa.Array, rule: WordRule):
        self._rule = rule
        self.data, self.text_borders = to_utf8_buffer(texts)
        word_byte_table = bytes(b not in rule.separators for b in range(256))
        in_word = np.frombuffer(self.data.translate(word_byte_table), bool)
        continues_word = np.zeros(len(in_word) + 1, bool)
        continues_word[1:-1] = in_word[1:] & in_word[:-1]
        continues_word[self.text_borders] = False
        self.starts = np.flatnonzero(in_word & ~continues_word[:-1])
        self.stops = np.flatnonzero(in_word & ~continues_word[1:]) + 1
        self.first = np.searchsorted(self.starts, self.text_borders)
        self.counts = np.diff(self.first)

    def spellings(self) -> pa.DictionaryArray:
        """Return all words in the batch as a dictionary-encoded array."""
        word_bytes = self.data.translate(None, self._rule.separators)
        word_bytes = word_bytes.lower() if self._rule.fold_case else word_bytes
        return to_binary_array(
            word_bytes, lengths_to_offsets(self.stops - self.starts)
        ).dictionary_encode()

    def text_of(self, word_indices: np.ndarray) -> np.ndarray:
        """Return the index of the text containing each word."""
        return np.searchsorted(self.first, word_indices, "right") - 1

    def windows(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the text index and first word index of each ``length``-word window in a text."""
        text_indices, positions = lengths_to_indices(
            np.maximum(self.counts - length + 1, 0)
        )
        return text_indices, self.first[text_indices] + positions


def hash_words(words: pa.DictionaryArray) -> np.ndarray:
    """Return a 64-bit hash of each word, deterministic across tasks."""
    distinct = words.dictionary.to_numpy(zero_copy_only=False)
    hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, distinct), np.uint64, len(distinct)
    )
    return hashes[words.indices.to_numpy()]


class RollingHash:
    """Rabin-Karp rolling hash: each word n-gram is a polynomial in ``base``, modulo 2**64.

    Prefix sums give the hash of any n-gram in constant time, independent of its position.
    """

    def __init__(self, hashes: np.ndarray, base: int = HASH_BASE):
        self._sums = np.zeros(len(hashes) + 1, np.uint64)
        np.cumsum(hashes * _powers(base, len(hashes)), out=self._sums[1:])
        self._unshift = _powers(pow(base, -1, 2**64), len(hashes) + 1)

    def of(self, starts: np.ndarray, lengths: np.ndarray | int) -> np.ndarray:
        return (self._sums[starts + lengths] - self._sums[starts]) * self._unshift[
            starts
        ]


def _powers(base: int, count: int) -> np.ndarray:
    return np.cumprod(np.full(count, base, np.uint64))
