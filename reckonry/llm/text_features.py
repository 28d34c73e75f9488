"""Surface text features that need no vocabulary and work for any space-delimited language."""

import string

import numpy as np
import pyarrow as pa

from reckonry.llm.arrays import lengths_to_offsets
from reckonry.llm.words import WHITESPACE_DELIMITED, RollingHash, Words, hash_words

_CHAR_CLASSES = _LOWER, _UPPER, _DIGIT, _SPACE, _BREAK, _PAUSE, _SHOUT, _SYMBOL = range(
    8
)
_ASCII_CHAR_CLASSES = {
    _LOWER: string.ascii_lowercase,
    _UPPER: string.ascii_uppercase,
    _DIGIT: string.digits,
    _SPACE: " \t\r",
    _BREAK: "\n",
    _PAUSE: ".,;:'\"()-",
    _SHOUT: "!?",
}
# Pseudocounts added to each ratio's denominator, so very short texts do not get extreme values.
_PRIOR_WORDS = 10
_PRIOR_BYTES = 60


def extract_text_features(texts: pa.Array) -> np.ndarray:
    """Return one row of features in [0, 1] for each full text. An empty text yields all zeros."""
    words = Words(texts, WHITESPACE_DELIMITED)
    char_classes = np.frombuffer(
        words.data.translate(_build_char_class_table()), np.uint8
    )
    n_bytes = np.diff(words.text_borders)
    bin_indices = (
        np.repeat(np.arange(len(texts)) * len(_CHAR_CLASSES), n_bytes) + char_classes
    )
    byte_counts = np.bincount(
        bin_indices, minlength=len(texts) * len(_CHAR_CLASSES)
    ).reshape(len(texts), -1)

    hashes = hash_words(words.spellings())
    lengths = words.stops - words.starts
    first_class = char_classes[words.starts]
    last_class = char_classes[words.stops - 1]
    second_class = char_classes[np.minimum(words.starts + 1, words.stops - 1)]
    repeats_previous = np.zeros(len(hashes) + 1, bool)
    repeats_previous[1:-1] = hashes[1:] == hashes[:-1]
    repeats_previous[words.first] = False
    starts_with_letter = (first_class == _LOWER) | (first_class == _UPPER)
    word_masks = [
        first_class == _UPPER,
        (first_class == _UPPER) & (second_class == _UPPER),
        first_class == _DIGIT,
        first_class == _SYMBOL,
        last_class == _SYMBOL,
        last_class == _SHOUT,
        last_class == _PAUSE,
        starts_with_letter & (lengths <= 3),
        lengths > 20,
        repeats_previous[:-1],
    ]
    rolling_hash = RollingHash(hashes)
    word_counts = [
        np.diff(lengths_to_offsets(mask)[words.first]) for mask in word_masks
    ]
    word_counts += [_count_repeated_ngrams(words, rolling_hash, n) for n in (1, 4)]
    return np.column_stack(
        [
            byte_counts / (n_bytes + _PRIOR_BYTES)[:, None],
            np.column_stack(word_counts) / (words.counts + _PRIOR_WORDS)[:, None],
            words.counts / (words.counts + _PRIOR_WORDS),
        ]
    )


def _build_char_class_table() -> bytes:
    """Map bytes to classes. Unlisted ASCII bytes are symbols; non-ASCII bytes are lowercase."""
    table = bytearray([_SYMBOL] * 128 + [_LOWER] * 128)
    for char_class, characters in _ASCII_CHAR_CLASSES.items():
        for character in characters:
            table[ord(character)] = char_class
    return bytes(table)


def _count_repeated_ngrams(
    words: Words, rolling_hash: RollingHash, n: int
) -> np.ndarray:
    """Count the n-grams in each text that also occur earlier in the same text."""
    text_indices, window_starts = words.windows(n)
    ngram_keys = np.sort(
        text_indices.astype(np.uint64) << 40 | rolling_hash.of(window_starts, n) >> 24
    )
    duplicates = ngram_keys[1:][ngram_keys[1:] == ngram_keys[:-1]]
    return np.bincount((duplicates >> 40).astype(np.int64), minlength=len(words.counts))
