"""Word spans, stored as parallel arrays of ``starts`` (inclusive) and ``stops`` (exclusive)."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf

from reckonry.llm.arrays import to_list_array, lengths_to_indices, slice_by_bytes
from reckonry.llm.words import WordRule, Words

SPANS_EXPR = "coalesce(zip_with(starts, stops, (a, b) -> named_struct('start', a, 'stop', b)), array())"
COVERED_WORDS_EXPR = (
    f"aggregate({SPANS_EXPR}, 0L, (words, span) -> words + span.stop - span.start)"
)


def to_global_word_indices(words: Words, local_indices: pa.ListArray) -> np.ndarray:
    """Convert per-text lists of word indices, which may be null, to batch-wide word indices."""
    text_indices, _ = lengths_to_indices(
        local_indices.value_lengths().fill_null(0).to_numpy()
    )
    return words.first[text_indices] + local_indices.flatten().to_numpy()


def merge_spans(
    words: Words, starts: np.ndarray, stops: np.ndarray
) -> tuple[pa.Array, pa.Array]:
    """Convert batch-wide spans to per-text spans, merging overlapping or adjacent ones.

    With starts and stops sorted independently, a start greater than the previous stop marks a gap.
    """
    starts, stops = np.sort(starts), np.sort(stops)
    text_indices = words.text_of(starts)
    is_boundary = np.ones(len(starts) + 1, bool)
    is_boundary[1:-1] = (starts[1:] > stops[:-1]) | (
        text_indices[1:] != text_indices[:-1]
    )
    is_start = is_boundary[:-1]
    is_stop = is_boundary[1:]
    counts = np.bincount(text_indices[is_start], minlength=len(words.counts))
    starts, stops = (
        (bounds - words.first[text_indices]).astype(np.int32)
        for bounds in (starts, stops)
    )
    return to_list_array(starts[is_start], counts), to_list_array(
        stops[is_stop], counts
    )


def remove_spans_from_texts(
    words: Words, starts: pa.Array, stops: pa.Array
) -> pa.Array:
    """Return each text with its merged spans removed, or null if it has no spans.

    Each span is removed along with its trailing separators. All other bytes are preserved.
    """
    new_texts = [
        (
            b"".join(
                _iter_retained_segments(words, text_index, text_starts, text_stops)
            )
            if text_starts
            else None
        )
        for text_index, (text_starts, text_stops) in enumerate(
            zip(starts.to_pylist(), stops.to_pylist())
        )
    ]
    return pa.array(new_texts, pa.string())


def remove_spans(df: DataFrame, rule: WordRule) -> DataFrame:
    """Add ``n_words`` (word count of ``text``) and ``new_text`` (see ``remove_spans_from_texts``)."""

    @arrow_udf("n_words long, new_text string")
    def remove_spans_udf(
        texts: pa.Array, starts: pa.Array, stops: pa.Array
    ) -> pa.Array:
        def process_chunk(chunk: slice) -> pa.Array:
            words = Words(texts[chunk], rule)
            columns = [
                words.counts,
                remove_spans_from_texts(words, starts[chunk], stops[chunk]),
            ]
            return pa.StructArray.from_arrays(columns, ["n_words", "new_text"])

        return pa.concat_arrays(map(process_chunk, slice_by_bytes(texts)))

    # Mark the UDF nondeterministic so Spark does not re-evaluate it for a filter on its result.
    nondeterministic_udf = remove_spans_udf.asNondeterministic()
    return (
        df.withColumn("cut", nondeterministic_udf("text", "starts", "stops"))
        .select("*", "cut.*")
        .drop("cut")
    )


def _iter_retained_segments(
    words: Words, text_index: int, starts: list[int], stops: list[int]
) -> Iterator[bytes]:
    first_word = words.first[text_index]
    text_end = words.text_borders[text_index + 1]
    offset = words.text_borders[text_index]
    for start, stop in zip(starts, stops):
        yield words.data[offset : words.starts[first_word + start]]
        offset = (
            words.starts[first_word + stop]
            if stop < words.counts[text_index]
            else text_end
        )
    yield words.data[offset:text_end]
