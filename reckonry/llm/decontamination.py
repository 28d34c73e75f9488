"""Detect and remove benchmark contamination using a broadcast hash set of benchmark n-grams.

The corpus is scanned once without a shuffle. A benchmark too large for one broadcast is sharded;
each extra shard costs another scan, and their matches are joined to the documents once.
"""

from collections.abc import Iterator
from fractions import Fraction
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_union,
    arrow_udf,
    col,
    collect_list,
    count,
    expr,
    flatten,
    sort_array,
)

from reckonry.llm import spans
from reckonry.llm.arrays import to_list_array, lengths_to_indices, slice_by_bytes
from reckonry.llm.corpus import Corpus, text_or_empty, unpack_rows, unpack_with_new_text
from reckonry.llm.words import ALPHANUMERIC, RollingHash, Words, hash_words
from reckonry.llm.workspace import Workspace, persist_lookup_for_application
from reckonry.operators.groups import union_by_name
from reckonry.sources.schemas import to_ddl

_HIT_COLUMN_TYPES = {
    "starts": "array<int>",
    "stops": "array<int>",
    "item_ids": "array<string>",
}
_NULL_HIT_COLUMNS = [
    f"CAST(NULL AS {dtype}) AS {name}" for name, dtype in _HIT_COLUMN_TYPES.items()
]
_RESULT_COLUMN_TYPES = {"n_words": "bigint", **_HIT_COLUMN_TYPES, "new_text": "string"}
_PREFILTER_BITS = 23


class ContaminationRule(NamedTuple):
    """Contamination thresholds and the maximum benchmark size per broadcast.

    An n-gram is ``window`` consecutive words of an item, or all words of a shorter item. A document
    is contaminated if matching n-grams cover at least one word and at least ``share`` of its words.
    """

    window: int = 13
    share: Fraction = Fraction(1, 20)
    part_bytes: int = 4 * 1024 * 1024


def find_contamination(
    docs_df: DataFrame,
    benchmark_df: DataFrame,
    rule: ContaminationRule = ContaminationRule(),
) -> DataFrame:
    """Find n-gram overlap between documents and benchmark items (``item_id``, ``text``).

    Words are runs of letters, digits and non-ASCII characters, with A to Z lowercased. Adds
    ``n_words``, ``n_hit`` (words covered by any matching n-gram), their ``hit_spans``, the sorted,
    distinct ``item_ids`` of those n-grams as strings, and ``contaminated``.

    Documents and items with no words, including null text, never match. Items with a null id can
    match but are not listed. Duplicate rows get identical results. Task memory grows only with the
    task's longest text. See ``corpus`` for other edge cases.
    """
    return unpack_rows(
        _annotate_contamination(docs_df, benchmark_df, rule),
        n_words="n_words",
        n_hit="n_hit",
        hit_spans=spans.SPANS_EXPR,
        item_ids="item_ids",
        contaminated="contaminated",
    )


def decontaminate(
    docs_df: DataFrame,
    benchmark_df: DataFrame,
    rule: ContaminationRule = ContaminationRule(),
) -> DataFrame:
    """Drop contaminated documents and remove the matched words from the rest.

    The output has the same columns as the input. See ``find_contamination`` for edge cases.
    """
    return unpack_with_new_text(
        _annotate_contamination(docs_df, benchmark_df, rule, cut=True).filter(
            "NOT contaminated"
        )
    )


def _annotate_contamination(
    docs_df: DataFrame,
    benchmark_df: DataFrame,
    rule: ContaminationRule,
    cut: bool = False,
) -> DataFrame:
    """Annotate every document with its matches. If ``cut`` is set, also populate ``new_text``."""
    *other_shards, last_shard = _split_benchmark(benchmark_df, rule.part_bytes)
    if other_shards:
        corpus = Corpus(docs_df)
        packed_df = corpus.beside(_find_hits(corpus.texts, other_shards, rule.window))
    else:
        packed_df = docs_df.selectExpr("struct(*) AS row", *_NULL_HIT_COLUMNS)
        packed_df = packed_df.withColumn("text", text_or_empty("row.text"))
    meets_threshold = (
        f"{rule.share.denominator} * n_hit >= {rule.share.numerator} * n_words"
    )
    return (
        packed_df.withColumn(
            "found", _scan(_broadcast_index(last_shard, rule.window), cut)
        )
        .selectExpr("row", "coalesce(item_ids, array()) AS other_ids", "found.*")
        .withColumn("item_ids", sort_array(array_union("item_ids", "other_ids")))
        .withColumn("n_hit", expr(spans.COVERED_WORDS_EXPR))
        .withColumn("contaminated", expr(f"n_hit > 0 AND {meets_threshold}"))
    )


def _find_hits(texts_df: DataFrame, shards: list[DataFrame], window: int) -> DataFrame:
    """Return the matched spans and item ids for each document that matches any shard."""
    with Workspace(texts_df.sparkSession) as workspace:
        match_dfs = []
        for shard_df in shards:
            index_broadcast = _broadcast_index(shard_df, window)
            scanned_df = texts_df.selectExpr("*", *_NULL_HIT_COLUMNS).withColumn(
                "found", _scan(index_broadcast)
            )
            match_dfs.append(
                workspace.store(
                    scanned_df.select("key", "found.*").filter("size(starts) > 0")
                )
            )
            index_broadcast.unpersist()
        aggregations = (
            flatten(collect_list(name)).alias(name) for name in _HIT_COLUMN_TYPES
        )
        return persist_lookup_for_application(
            union_by_name(*match_dfs).groupBy("key").agg(*aggregations)
        )


def _split_benchmark(benchmark_df: DataFrame, max_bytes: int) -> Iterator[DataFrame]:
    """Hash-partition the items until each shard is at most ``max_bytes`` or has a single item."""
    items_df = benchmark_df.select(
        col("item_id").cast("string"), text_or_empty().alias("text")
    )
    items_df = items_df.distinct()
    size_expr = expr("sum(8 + octet_length(text) + coalesce(octet_length(item_id), 0))")
    pending = [(0, 1)]
    while pending:
        remainder, divisor = pending.pop()
        shard_df = items_df.filter(
            f"pmod(xxhash64(item_id, text), {divisor}) = {remainder}"
        )
        n_items, n_bytes = shard_df.agg(count("*"), size_expr).first()
        if n_items <= 1 or n_bytes <= max_bytes:
            yield shard_df
        else:
            pending += [(remainder, 2 * divisor), (remainder + divisor, 2 * divisor)]


class _BenchmarkIndex(NamedTuple):
    """Inverted index from distinct benchmark n-grams, sorted by hash, to their items."""

    vocabulary: pa.Array
    hashes: np.ndarray
    lengths: np.ndarray
    word_numbers: np.ndarray
    items: pa.Array
    item_ids: pa.Array


def _broadcast_index(shard_df: DataFrame, window: int) -> Broadcast:
    return shard_df.sparkSession.sparkContext.broadcast(
        tuple(_index(shard_df.toArrow(), window))
    )


def _index(items: pa.Table, window: int) -> _BenchmarkIndex:
    words = Words(items["text"].combine_chunks(), ALPHANUMERIC)
    encoded_words = words.spellings()
    item_ngram_lengths = np.minimum(words.counts, window)
    item_indices, positions = lengths_to_indices(
        np.where(words.counts > 0, words.counts - item_ngram_lengths + 1, 0)
    )
    ngram_starts = words.first[item_indices] + positions
    lengths = item_ngram_lengths[item_indices]
    unique_ngrams, first_indices, ngram_ids = np.unique(
        _to_padded_matrix(
            encoded_words.indices.to_numpy(), ngram_starts, lengths, window
        ),
        axis=0,
        return_index=True,
        return_inverse=True,
    )
    hashes = RollingHash(hash_words(encoded_words)).of(
        ngram_starts[first_indices], lengths[first_indices]
    )
    postings = np.unique(np.column_stack([ngram_ids, item_indices]), axis=0)
    order = np.argsort(hashes)
    return _BenchmarkIndex(
        encoded_words.dictionary,
        hashes[order],
        lengths[first_indices][order],
        unique_ngrams[order],
        to_list_array(postings[:, 1], np.bincount(postings[:, 0])).take(order),
        items["item_id"].combine_chunks(),
    )


def _to_padded_matrix(
    word_ids: np.ndarray, starts: np.ndarray, lengths: np.ndarray, width: int
) -> np.ndarray:
    """Build a matrix with one sequence of word ids per row, right-padded with -1."""
    matrix = np.full((len(starts), width), -1, np.int32)
    for column in range(width):
        in_bounds = lengths > column
        matrix[in_bounds, column] = word_ids[starts[in_bounds] + column]
    return matrix


def _scan(index_broadcast: Broadcast, cut: bool = False) -> Column:
    """Scan ``text`` for matches, merging their spans with the existing ``starts`` and ``stops``."""

    @arrow_udf(to_ddl(_RESULT_COLUMN_TYPES))
    def scan(
        batches: Iterator[tuple[pa.Array, pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        scanner = _ContaminationScanner(_BenchmarkIndex(*index_broadcast.value), cut)
        for texts, starts, stops in batches:
            yield pa.concat_arrays(
                scanner.findings(texts[row_slice], starts[row_slice], stops[row_slice])
                for row_slice in slice_by_bytes(texts)
            )

    # Mark the UDF nondeterministic so Spark does not re-evaluate it when filtering on its result.
    return scan.asNondeterministic()("text", "starts", "stops")


class _ContaminationScanner:
    """Per-task scanner that matches texts against an index. A prefilter rejects most n-grams."""

    def __init__(self, index: _BenchmarkIndex, cut: bool):
        self._index = index
        self._cut = cut
        self._lengths = np.unique(index.lengths)
        self._sieve = np.zeros(2**_PREFILTER_BITS, bool)
        self._sieve[index.hashes >> (64 - _PREFILTER_BITS)] = True

    def findings(self, texts: pa.Array, starts: pa.Array, stops: pa.Array) -> pa.Array:
        words = Words(texts, ALPHANUMERIC)
        match_starts, ngram_ids = self._occurrences(words)
        match_stops = match_starts + self._index.lengths[ngram_ids]
        starts, stops = spans.merge_spans(
            words,
            np.append(spans.to_global_word_indices(words, starts), match_starts),
            np.append(spans.to_global_word_indices(words, stops), match_stops),
        )
        item_ids = self._item_ids(words.text_of(match_starts), ngram_ids, len(texts))
        null_texts = pa.nulls(len(texts), pa.string())
        new_text = (
            spans.remove_spans_from_texts(words, starts, stops)
            if self._cut
            else null_texts
        )
        columns = [words.counts, starts, stops, item_ids, new_text]
        return pa.StructArray.from_arrays(columns, list(_RESULT_COLUMN_TYPES))

    def _occurrences(self, words: Words) -> np.ndarray:
        """Return two rows: each match's starting word index, ascending, and its n-gram id."""
        encoded_words = words.spellings()
        rolling_hash = RollingHash(hash_words(encoded_words))
        vocabulary_ids = pc.index_in(
            encoded_words.dictionary, self._index.vocabulary
        ).fill_null(-2)
        word_ids = vocabulary_ids.to_numpy()[encoded_words.indices.to_numpy()]
        matches = [np.zeros((2, 0), np.int64)]
        for length in self._lengths:
            _, ngram_starts = words.windows(length)
            hashes = rolling_hash.of(ngram_starts, length)
            is_candidate = self._sieve[hashes >> (64 - _PREFILTER_BITS)]
            ngram_starts = ngram_starts[is_candidate]
            hashes = hashes[is_candidate]
            matches.append(
                _verified(self._index, word_ids, ngram_starts, hashes, length)
            )
        occurrences = np.hstack(matches)
        return occurrences[:, np.argsort(occurrences[0])]

    def _item_ids(
        self, text_indices: np.ndarray, ngram_ids: np.ndarray, n_texts: int
    ) -> pa.Array:
        item_ids = [[] for _ in range(n_texts)]
        matched_texts, first_indices = np.unique(text_indices, return_index=True)
        for text_index, text_ngram_ids in zip(
            matched_texts, np.split(ngram_ids, first_indices[1:])
        ):
            item_indices = (
                self._index.items.take(np.unique(text_ngram_ids)).flatten().unique()
            )
            item_ids[text_index] = (
                self._index.item_ids.take(item_indices).drop_null().to_pylist()
            )
        return pa.array(item_ids, pa.list_(pa.string()))


def _verified(
    index: _BenchmarkIndex,
    word_ids: np.ndarray,
    ngram_starts: np.ndarray,
    hashes: np.ndarray,
    length: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the starts and n-gram ids of exact word matches, discarding hash collisions."""
    lower_bounds = np.searchsorted(index.hashes, hashes, "left")
    probe_indices, offsets = lengths_to_indices(
        np.searchsorted(index.hashes, hashes, "right") - lower_bounds
    )
    ngram_starts = ngram_starts[probe_indices]
    ngram_ids = lower_bounds[probe_indices] + offsets
    width = index.word_numbers.shape[1]
    candidates = _to_padded_matrix(
        word_ids, ngram_starts, np.full(len(ngram_ids), length), width
    )
    is_match = (candidates == index.word_numbers[ngram_ids]).all(axis=1)
    return ngram_starts[is_match], ngram_ids[is_match]
