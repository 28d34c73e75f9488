"""Pack documents into training sequences using bulk-synchronous best-fit bin packing.

Each pass sorts the unassigned chunks and the gaps (free space in sequences) together by descending
size and scans them with a stack: a gap is pushed, and a chunk pops the nearest preceding free gap,
which is the smallest that fits. The stack height is a prefix sum, so each row's level follows from
its rank, and a chunk's gap is the previous row on the same level. Chunks competing for the same gap
have different ranks, so they are assigned consecutive gaps.
"""

from collections import Counter
from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    collect_list,
    desc,
    expr,
    lag,
    lead,
    monotonically_increasing_id,
    shiftright,
    sort_array,
    struct,
)

from reckonry.functions.expressions import named_columns
from reckonry.llm.arrays import (
    rebatch_by_bytes,
    lengths_to_offsets,
    lengths_to_indices,
    to_binary_array,
)
from reckonry.llm.corpus import text_or_empty
from reckonry.llm.tokenizing import Encoder, Vocabulary, read_vocabulary
from reckonry.llm.workspace import (
    Workspace,
    persist_for_application,
    persist_lookup_for_application,
)
from reckonry.operators.groups import union_by_name

# A sequence started by a long chunk reuses that chunk's ID. IDs for empty sequences start here.
_FIRST_EMPTY_SEQUENCE_ID = 2**62
# monotonically_increasing_id stores the partition ID above this many low bits.
_RANK_BITS = 33


class _SizeRun(NamedTuple):
    """A run of consecutive same-size chunks or gaps within one sorted partition."""

    first_place: int
    part: int
    is_piece: bool
    size: int
    n_rows: int


def tokenize_and_chunk(
    docs: DataFrame, tokenizer_path: str, end_id: int, capacity: int
) -> DataFrame:
    """Tokenize documents, append ``end_id``, and split into chunks of at most ``capacity`` tokens.

    Only a document's first chunk can be shorter than ``capacity``. Returns ``doc_id``, ``piece``
    (the zero-based chunk index), ``start`` (the token offset in the document), ``length`` and
    ``ids`` (token IDs as little-endian unsigned 32-bit integers).

    A null or empty text yields one chunk containing only ``end_id``. Each row is chunked
    independently, even if its doc_id is null or duplicated. Other columns are ignored, and empty
    input yields no chunks.
    """
    if capacity < 1:
        raise ValueError("a sequence needs room for at least one token")
    texts = docs.select("doc_id", text_or_empty().alias("text"))
    schema = (
        f"doc_id {texts.dtypes[0][1]}, piece int, start long, length long, ids binary"
    )
    vocabulary = read_vocabulary(tokenizer_path)
    chunk_batches = partial(
        _cut, vocabulary=vocabulary, end_id=end_id, capacity=capacity
    )
    return texts.mapInArrow(chunk_batches, schema)


def pack_chunks(chunks: DataFrame, capacity: int) -> DataFrame:
    """Bin-pack chunks by ``length`` into sequences of at most ``capacity`` tokens.

    Adds ``sequence_id`` and ``offset``. The chunks in a sequence are contiguous from offset 0.

    Chunks of equal length are assigned in read order, and duplicate rows are packed separately.
    A length that is null or outside 1 to ``capacity`` raises an error. Existing ``sequence_id`` and
    ``offset`` columns are replaced; other columns pass through. Empty input yields an empty result.
    """
    chunks = chunks.drop("sequence_id", "offset")
    indexed = persist_for_application(
        chunks.selectExpr("monotonically_increasing_id() AS id", "struct(*) AS row")
    )
    is_valid_length = f"row.length BETWEEN 1 AND {capacity}"
    size_expr = f"if({is_valid_length}, CAST(row.length AS long), raise_error('a length is not 1 to {capacity}'))"
    assignments = _place(indexed.selectExpr("id", f"{size_expr} AS size"), capacity)
    return indexed.join(assignments, "id", "left").selectExpr(
        "row.*",
        "coalesce(sequence_id, id) AS sequence_id",
        "coalesce(offset, 0L) AS offset",
    )


def assemble_sequences(packed_chunks: DataFrame) -> DataFrame:
    """Return one row per sequence with concatenated ``ids`` and chunk ``doc_ids`` and ``offsets``."""
    sorted_chunks = sort_array(collect_list(struct("offset", "doc_id", "ids"))).alias(
        "pieces"
    )
    return (
        packed_chunks.groupBy("sequence_id")
        .agg(sorted_chunks)
        .selectExpr(
            "sequence_id",
            "aggregate(pieces.ids, X'', (ids, more) -> concat(ids, more)) AS ids",
            "pieces.doc_id AS doc_ids",
            "pieces.offset AS offsets",
        )
    )


def _cut(
    batches: Iterator[pa.RecordBatch],
    vocabulary: Vocabulary,
    end_id: int,
    capacity: int,
) -> Iterator[pa.RecordBatch]:
    encoder = None
    for batch in rebatch_by_bytes(batches):
        encoder = encoder or Encoder(vocabulary)
        ids, offsets = encoder.ids(batch["text"])
        ids = np.insert(ids, offsets[1:], end_id).astype("<u4", copy=False)
        n_full_chunks, remainder = np.divmod(np.diff(offsets), capacity)
        text_idx, chunk_idx = lengths_to_indices(n_full_chunks + 1)
        stop = remainder[text_idx] + 1 + chunk_idx * capacity
        length = np.minimum(stop, capacity)
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"].take(text_idx),
                "piece": chunk_idx.astype(np.int32),
                "start": stop - length,
                "length": length,
                "ids": to_binary_array(
                    ids, ids.itemsize * lengths_to_offsets(length)
                ).cast(pa.binary()),
            }
        )


def _place(chunks: DataFrame, capacity: int) -> DataFrame:
    """Assign a sequence and offset to every chunk no longer than half of ``capacity``.

    Longer chunks start their own sequences and are omitted from the result. Each pass adds enough
    sequences to assign all of the longest pending chunks. Only counts per size and partition are
    collected to the driver, never the chunks themselves.
    """
    spark = chunks.sparkSession
    is_short = f"2 * size <= {capacity}"
    entries = chunks.selectExpr(
        "id",
        f"{is_short} AS is_piece",
        f"if({is_short}, size, {capacity} - size) AS size",
    )
    assignments = [spark.range(0).selectExpr("id", "id AS sequence_id", "id AS offset")]
    next_sequence_id = _FIRST_EMPTY_SEQUENCE_ID
    min_chunk_size = 1
    with Workspace(spark) as work:
        while True:
            ranked, runs = _range_sort(
                entries.filter(f"size >= {min_chunk_size}"), work
            )
            if not any(run.is_piece for run in runs):
                return persist_lookup_for_application(union_by_name(*assignments))
            min_chunk_size = min(run.size for run in runs if run.is_piece)
            n_new_sequences = _min_additional_sequences(runs, capacity)
            new_sequences = spark.range(n_new_sequences).selectExpr(
                f"id + {next_sequence_id} AS id",
                "false AS is_piece",
                f"{capacity}L AS size",
                "id AS place",
                "-1L AS part",
            )
            next_sequence_id += n_new_sequences
            runs = [_SizeRun(0, -1, False, capacity, n_new_sequences), *runs]
            packed = work.store(
                _assign_offsets(
                    _match_chunks_to_gaps(
                        _assign_stack_levels(union_by_name(new_sequences, ranked), runs)
                    )
                )
            )
            assignments.append(
                packed.filter("is_piece AND left_over IS NOT NULL").selectExpr(
                    "id", "sequence_id", f"{capacity} - left_over - size AS offset"
                )
            )
            entries = packed.filter("is_last").selectExpr(
                "sequence_id AS id",
                "left_over IS NULL AS is_piece",
                "coalesce(left_over, size) AS size",
            )


def _range_sort(
    entries: DataFrame, work: Workspace
) -> tuple[DataFrame, list[_SizeRun]]:
    """Sort chunks and gaps, returning the rows with their sort positions and the size runs.

    Including the ID in the sort key lets a common size be split across partitions.
    """
    sort_keys = [desc("size"), "is_piece", "id"]
    sorted_entries = entries.repartitionByRange(*sort_keys).sortWithinPartitions(
        *sort_keys
    )
    ranked = work.store(
        sorted_entries.withColumn("place", monotonically_increasing_id())
    )
    ranked = ranked.withColumn("part", shiftright("place", _RANK_BITS))
    runs = ranked.groupBy("part", "is_piece", "size").agg(
        *named_columns(first_place="min(place)", n_rows="count(*)")
    )
    return ranked, sorted(_SizeRun(**run.asDict()) for run in runs.collect())


def _min_additional_sequences(runs: list[_SizeRun], capacity: int) -> int:
    """Return a lower bound on new sequences needed, from the count and volume of larger chunks."""
    chunks, gaps = Counter(), Counter()
    for run in runs:
        (chunks if run.is_piece else gaps)[run.size] += run.n_rows
    gap_sizes = np.array(list(gaps), np.int64)
    n_gaps = np.array(list(gaps.values()), np.int64)
    lower_bound = n_chunks = volume = 0
    for size in sorted(chunks, reverse=True):
        n_chunks += chunks[size]
        volume += chunks[size] * size
        spare_slots = int(n_gaps @ (gap_sizes // size)) - n_chunks
        spare_volume = int(n_gaps @ np.where(gap_sizes >= size, gap_sizes, 0)) - volume
        lower_bound = max(
            lower_bound,
            -(spare_slots // (capacity // size)),
            -(spare_volume // capacity),
        )
    return lower_bound


def _assign_stack_levels(ranked: DataFrame, runs: list[_SizeRun]) -> DataFrame:
    """Assign each row its stack level.

    A gap that fits several of the longest chunks occupies one level for each, which reduces the
    passes needed for short chunks. Levels below the lowest one any chunk reaches are pruned.
    """
    max_chunk_size = max(run.size for run in runs if run.is_piece)
    height, bottom_levels, top_levels = 0, [], []
    for run in runs:
        slots = max(1, run.size // max_chunk_size)
        top = height if run.is_piece else height + slots * run.n_rows
        top_levels.append({**run._asdict(), "top": top, "slots": slots})
        height = top - run.n_rows if run.is_piece else top
        if run.is_piece:
            bottom_levels.append(height + 1)
    top_levels = broadcast(
        ranked.sparkSession.createDataFrame(pa.Table.from_pylist(top_levels))
    )
    lowest_level = (
        f"greatest(highest - slots + 1, least(highest, {min(bottom_levels)}))"
    )
    return (
        ranked.join(top_levels, ["part", "is_piece", "size"])
        .withColumn("highest", expr("top - slots * (place - first_place)"))
        .selectExpr(
            "id",
            "is_piece",
            "size",
            f"explode(sequence({lowest_level}, highest)) AS level",
        )
    )


def _match_chunks_to_gaps(stack_entries: DataFrame) -> DataFrame:
    """Add each row's ``sequence_id`` and that sequence's free capacity (``room``).

    An unmatched chunk gets a null ``room`` and its own ID as ``sequence_id``. Each level holds at
    most one gap and one chunk of each size.
    """
    gap = expr("if(is_piece, NULL, struct(id, size))")
    level_window = Window.partitionBy("level").orderBy(desc("size"), "is_piece")
    return stack_entries.withColumn(
        "gap", coalesce(gap, lag(gap).over(level_window))
    ).selectExpr(
        "id",
        "is_piece",
        "size",
        "coalesce(gap.id, id) AS sequence_id",
        "gap.size AS room",
    )


def _assign_offsets(matched: DataFrame) -> DataFrame:
    """Place each sequence's new chunks contiguously; ``left_over`` is the free space after each."""
    sequence_window = Window.partitionBy("sequence_id").orderBy(
        "is_piece", desc("size"), "id"
    )
    cumulative_window = sequence_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    used_capacity = expr("sum(if(is_piece, size, 0))").over(cumulative_window)
    return matched.withColumns(
        {
            "left_over": col("room") - used_capacity,
            "is_last": lead("id").over(sequence_window).isNull(),
        }
    ).filter("is_piece OR is_last")
