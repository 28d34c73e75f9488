"""Tokenization of Arrow batches that matches a public tokenizer's output on full texts.

Texts are split into segments where whitespace follows non-whitespace, since no token crosses such
a boundary. This bounds the input size of each tokenizer call, and lets a task cache segments and
encode each distinct one only once.
"""

import os
import random
from collections.abc import Callable
from itertools import chain
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import tokenizers

from reckonry.llm.arrays import (
    lengths_to_offsets,
    to_list_array,
    slice_by_bytes,
    to_binary_array,
    to_utf8_buffer,
)

_BYTES_PER_CALL = 32 * 1024
_SEGMENTS_PER_STRING = 128
_MEMORY_BYTES = 32 * 1024 * 1024
# Treated as whitespace by some tokenizers but not by Python: the Mongolian vowel separator
# and the SentencePiece space marker.
_SPACE_LIKE = "\u180e\u2581"
_PROBE_TEXT = (
    "It's  a test,\n\nof 12 345 cuts .\tÉté\u00a0 Σ \u0301x <|endoftext|> 世界! \n end "
)
_PRIVATE_USE_CODE_POINTS = range(0xF0000, 0x110000)

_TOKEN_IDS_TYPE = pa.list_(pa.uint32())
_EncodeFn = Callable[[list[str]], pa.Array]


class Vocabulary(NamedTuple):
    """The contents of a tokenizer file: ``.json`` for Hugging Face, ``.model`` for SentencePiece."""

    suffix: str
    content: bytes


def read_vocabulary(path: str) -> Vocabulary:
    """Read a tokenizer file, resolving a relative path against ``TOKENIZER_DIR`` if it is set."""
    file = Path(os.environ.get("TOKENIZER_DIR", ""), path)
    if file.suffix not in (".json", ".model"):
        raise ValueError(f"{file} is neither a .json nor a .model tokenizer")
    return Vocabulary(file.suffix, file.read_bytes())


class Encoder:
    """Encodes texts without special tokens, truncation or padding. Create one instance per task.

    If segmentation changes how a probe text is tokenized, the encoder falls back to encoding full
    texts and sets ``cuts`` to False.
    """

    def __init__(self, vocabulary: Vocabulary):
        load_encoders = (
            _load_sentencepiece_encoders
            if vocabulary.suffix == ".model"
            else _load_huggingface_encoders
        )
        encode_texts, self._encode, self._lead = load_encoders(vocabulary.content)
        self._ends_space = _build_whitespace_suffix_table()
        self.cuts = True
        self._forget()
        if (
            self.ids(pa.array([_PROBE_TEXT]))[0].tolist()
            != encode_texts([_PROBE_TEXT])[0].as_py()
        ):
            self._encode = encode_texts
            self._lead = ""
            self.cuts = False
            self._forget()

    def lengths(self, texts: pa.Array) -> np.ndarray:
        """Return the token count of each text."""
        return np.diff(self._borders(*self._segments(texts)))

    def ids(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts, and the texts' offsets into them."""
        cache_indices, text_offsets = self._segments(texts)
        return self._ids.take(cache_indices).flatten().to_numpy(), self._borders(
            cache_indices, text_offsets
        )

    def _borders(
        self, cache_indices: np.ndarray, text_offsets: np.ndarray
    ) -> np.ndarray:
        return lengths_to_offsets(self._ids.value_lengths().to_numpy()[cache_indices])[
            text_offsets
        ]

    def _segments(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each segment's cache index, and the texts' offsets into the segments."""
        if self._lead:
            prefixed = pc.binary_replace_slice(texts, 0, 0, self._lead)
            texts = pc.if_else(pc.equal(pc.binary_length(texts), 0), texts, prefixed)
        data, text_boundaries = to_utf8_buffer(texts)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[text_boundaries] = True
        if self.cuts:
            is_boundary[self._safe_cuts(np.frombuffer(data, np.uint8))] = True
        boundaries = np.flatnonzero(is_boundary)
        segments = to_binary_array(data, boundaries).dictionary_encode()
        cache_indices = self._remember(segments.dictionary)[segments.indices.to_numpy()]
        return cache_indices, np.searchsorted(boundaries, text_boundaries)

    def _safe_cuts(self, data: np.ndarray) -> np.ndarray:
        space_offsets = (
            np.flatnonzero((data[2:] == ord(" ")) | (data[2:] == ord("\n"))) + 2
        )
        return space_offsets[
            ~self._ends_space[data[space_offsets - 2], data[space_offsets - 1]]
        ]

    def _remember(self, segments: pa.Array) -> np.ndarray:
        """Return cache indices for distinct segments, encoding cache misses in batches by size."""
        if self._known.nbytes + self._ids.nbytes > _MEMORY_BYTES:
            self._forget()
        # Arrow builds a hash table of the value set, so use the batch for it, not the entire cache.
        positions = pc.index_in(self._known, segments)
        cache_indices = np.full(len(segments), -1)
        cache_indices[positions.drop_null().to_numpy()] = np.flatnonzero(
            positions.is_valid()
        )
        is_miss = cache_indices < 0
        misses = segments.filter(is_miss)
        cache_indices[is_miss] = len(self._known) + np.arange(len(misses))
        strings = misses.cast(pa.large_string()).to_numpy(zero_copy_only=False)
        batches = (
            strings[chunk].tolist() for chunk in slice_by_bytes(misses, _BYTES_PER_CALL)
        )
        self._known = pa.concat_arrays([self._known, misses])
        self._ids = pa.concat_arrays([self._ids, *map(self._encode, batches)])
        return cache_indices

    def _forget(self) -> None:
        self._known = pa.array([], pa.large_binary())
        self._ids = pa.array([], _TOKEN_IDS_TYPE)


def _build_whitespace_suffix_table() -> np.ndarray:
    """Build a lookup table of the byte pairs that can end a UTF-8 whitespace character."""
    table = np.zeros((256, 256), bool)
    for character in chain(filter(str.isspace, map(chr, range(0x3001))), _SPACE_LIKE):
        *leading_bytes, last_byte = character.encode()
        table[leading_bytes[-1] if leading_bytes else slice(None), last_byte] = True
    return table


def _load_huggingface_encoders(content: bytes) -> tuple[_EncodeFn, _EncodeFn, str]:
    """Return the full-text encoder, the segment encoder, and the prefix added before splitting."""
    tokenizer = tokenizers.Tokenizer.from_buffer(content)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    # Spark already runs a task on every core.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    # Join segments to amortize the per-string overhead. The separator token keeps them
    # independent, and is generated randomly to avoid collisions with the input text.
    separator = "".join(
        map(chr, random.SystemRandom().choices(_PRIVATE_USE_CODE_POINTS, k=3))
    )
    tokenizer.add_special_tokens([separator])

    def encode_texts(texts: list[str]) -> pa.Array:
        encodings = tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return pa.array([encoding.ids for encoding in encodings], _TOKEN_IDS_TYPE)

    def encode_segments(segments: list[str]) -> pa.Array:
        starts = range(0, len(segments), _SEGMENTS_PER_STRING)
        strings = [
            separator.join([*segments[start : start + starts.step], ""])
            for start in starts
        ]
        ids = encode_texts(strings).flatten().to_numpy()
        segment_ends = np.flatnonzero(ids == tokenizer.token_to_id(separator))
        if len(segment_ends) != len(segments):
            raise ValueError(
                "a text holds the separator; another attempt will draw a new one"
            )
        return to_list_array(
            np.delete(ids, segment_ends), np.diff(segment_ends, prepend=-1) - 1
        )

    return encode_texts, encode_segments, ""


def _load_sentencepiece_encoders(content: bytes) -> tuple[_EncodeFn, _EncodeFn, str]:
    """Return the SentencePiece encoders and prefix, as in ``_load_huggingface_encoders``.

    The model prepends a space to every input. To apply it only once per text, the text is prefixed
    with a space and each segment is encoded after a dummy word that absorbs the model's own.
    """
    encode = sentencepiece.SentencePieceProcessor(
        model_proto=content, num_threads=1
    ).encode

    def encode_texts(texts: list[str]) -> pa.Array:
        return pa.array(encode(texts), _TOKEN_IDS_TYPE)

    def encode_segments(segments: list[str]) -> pa.Array:
        return pc.list_slice(
            encode_texts([f"a{segment}" for segment in segments]), len(encode("a"))
        )

    return encode_texts, encode_segments, " "
