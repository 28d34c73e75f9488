"""Substring deduplication using Rabin-Karp hashes of sliding word windows.

One hash assigns a window to a bucket, and a second identifies it within that bucket. The bucket
count scales with the corpus while bucket size stays bounded, so the false-match probability per
window stays near 1 in 10**13 at any scale. Both shuffles move windows as packed binary blocks
rather than one row per window.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import octet_length

from reckonry.llm import spans
from reckonry.llm.arrays import rebatch_by_bytes, to_list_array
from reckonry.llm.corpus import Corpus, unpack_with_new_text
from reckonry.llm.words import (
    HASH_BASE,
    WHITESPACE_DELIMITED,
    SECONDARY_HASH_BASE,
    RollingHash,
    Words,
    hash_words,
)
from reckonry.llm.workspace import persist_lookup_for_application

_TEXT_BYTES_PER_BUCKET = 4 * 1024 * 1024
_WINDOW_DTYPE = np.dtype([("hash", "<u8"), ("key", "<i8"), ("start", "<i4")])
_BLOCK_SCHEMA = "bucket long, are_repeats boolean, block binary"


def remove_repeated_passages(docs: DataFrame, window: int = 20) -> DataFrame:
    """Remove every word covered by a word window that also occurs earlier in the corpus.

    Words are split on ASCII whitespace and compared without normalization. An earlier occurrence
    starts in a previous document or earlier in the same one, based on the original input. Returns
    the documents with deduplicated ``text``, and adds ``n_words``, ``n_removed`` and
    ``removed_spans``, the maximal intervals of removed word indices.

    Texts shorter than one window, including empty and null texts, are unchanged. Of two identical
    rows, one keeps its text. Task memory grows only with the task's longest text. See ``corpus``
    for other edge cases.
    """
    if window < 1:
        raise ValueError("a window needs at least one word")
    corpus = Corpus(docs)
    removal_spans = persist_lookup_for_application(
        _find_removal_spans(corpus.texts, window)
    )
    return unpack_with_new_text(
        spans.remove_spans(corpus.beside(removal_spans), WHITESPACE_DELIMITED),
        n_words="n_words",
        n_removed=spans.COVERED_WORDS_EXPR,
        removed_spans=spans.SPANS_EXPR,
    )


def _find_removal_spans(texts: DataFrame, window: int) -> DataFrame:
    n_bytes = texts.agg(F.sum(octet_length("text"))).first()[0] or 0
    n_partitions = int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    n_buckets = max(n_partitions, n_bytes // _TEXT_BYTES_PER_BUCKET)
    return (
        texts.mapInArrow(
            partial(_partition_windows, window=window, n_buckets=n_buckets),
            _BLOCK_SCHEMA,
        )
        .groupBy("bucket")
        .applyInArrow(
            lambda blocks: _find_bucket_duplicates(blocks, n_buckets), _BLOCK_SCHEMA
        )
        .groupBy("bucket")
        .applyInArrow(
            lambda blocks: _merge_duplicate_spans(_deserialize_blocks(blocks), window),
            "key long, starts array<int>, stops array<int>",
        )
    )


def _partition_windows(
    batches: Iterator[pa.RecordBatch], window: int, n_buckets: int
) -> Iterator[pa.RecordBatch]:
    """Yield a block of windows per bucket, plus the duplicates found within each batch.

    Only a window's first occurrence in a batch goes to its hash bucket. This limits skew: a passage
    that makes up a third of the corpus adds just one window per batch to its bucket.
    """
    for batch in rebatch_by_bytes(batches, _TEXT_BYTES_PER_BUCKET):
        words = Words(batch["text"], WHITESPACE_DELIMITED)
        hashes = hash_words(words.spellings())
        text_indices, window_starts = words.windows(window)
        windows = np.empty(len(text_indices), _WINDOW_DTYPE)
        windows["hash"] = RollingHash(hashes).of(window_starts, window)
        windows["key"] = batch["key"].to_numpy()[text_indices]
        windows["start"] = window_starts - words.first[text_indices]
        partition_hashes = RollingHash(hashes, SECONDARY_HASH_BASE).of(
            window_starts, window
        )
        is_first = ~_duplicate_mask(windows)
        yield from _serialize_blocks(
            windows[is_first], partition_hashes[is_first], n_buckets
        ).to_batches()
        yield from _partition_by_document(windows[~is_first], n_buckets).to_batches()


def _find_bucket_duplicates(blocks: pa.Table, n_buckets: int) -> pa.Table:
    are_repeats = blocks["are_repeats"].to_numpy()
    duplicates = _deserialize_blocks(blocks.filter(are_repeats))
    windows = _deserialize_blocks(blocks.filter(~are_repeats))
    return _partition_by_document(
        np.concatenate([duplicates, windows[_duplicate_mask(windows)]]), n_buckets
    )


def _duplicate_mask(windows: np.ndarray) -> np.ndarray:
    """Return a mask of the windows whose hash also occurs at an earlier position."""
    _, group_ids, counts = np.unique(
        windows["hash"], return_inverse=True, return_counts=True
    )
    matches = np.flatnonzero(counts[group_ids] > 1)
    matches = matches[
        np.lexsort(
            (windows["start"][matches], windows["key"][matches], group_ids[matches])
        )
    ]
    is_duplicate = np.zeros(len(windows), bool)
    is_duplicate[matches[1:]] = np.diff(group_ids[matches]) == 0
    return is_duplicate


def _merge_duplicate_spans(duplicates: np.ndarray, window: int) -> pa.Table:
    """Merge each document's overlapping or adjacent duplicate windows into spans."""
    order = np.lexsort((duplicates["start"], duplicates["key"]))
    keys = duplicates["key"][order]
    starts = duplicates["start"][order]
    boundaries = np.flatnonzero((keys[1:] != keys[:-1]) | (np.diff(starts) > window))
    first_indices = np.append(0, boundaries + 1)
    last_indices = np.append(boundaries, len(keys) - 1)
    doc_keys, counts = np.unique(keys[first_indices], return_counts=True)
    span_starts = to_list_array(starts[first_indices], counts)
    span_stops = to_list_array(starts[last_indices] + window, counts)
    return pa.table({"key": doc_keys, "starts": span_starts, "stops": span_stops})


def _serialize_blocks(
    windows: np.ndarray,
    partition_hashes: np.ndarray,
    n_buckets: int,
    are_repeats: bool = False,
) -> pa.Table:
    """Serialize each bucket's windows to one block, in byte planes so positions compress well."""
    buckets = ((partition_hashes >> 24) % n_buckets).astype(
        np.min_scalar_type(n_buckets)
    )
    order = np.argsort(buckets, kind="stable")
    bucket_ids, offsets = np.unique(buckets[order], return_index=True)
    rows = (
        windows.view(np.uint8).reshape(-1, _WINDOW_DTYPE.itemsize).take(order, axis=0)
    )
    blocks = [block.T.tobytes() for block in np.split(rows, offsets)[1:]]
    return pa.table(
        {
            "bucket": bucket_ids.astype(np.int64),
            "are_repeats": np.full(len(bucket_ids), are_repeats),
            "block": pa.array(blocks, pa.binary()),
        }
    )


def _partition_by_document(duplicates: np.ndarray, n_buckets: int) -> pa.Table:
    """Partition duplicates by document key, zeroing their hashes, which are no longer needed."""
    duplicates["hash"] = 0
    partition_hashes = duplicates["key"].astype(np.uint64) * np.uint64(HASH_BASE)
    return _serialize_blocks(duplicates, partition_hashes, n_buckets, are_repeats=True)


def _deserialize_blocks(blocks: pa.Table) -> np.ndarray:
    byte_planes = [
        np.frombuffer(block, np.uint8).reshape(_WINDOW_DTYPE.itemsize, -1)
        for block in [b"", *blocks["block"].to_pylist()]
    ]
    return np.frombuffer(np.hstack(byte_planes).T.tobytes(), _WINDOW_DTYPE)
