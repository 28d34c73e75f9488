import random
import zlib
from bisect import bisect_left, insort
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.errors import PySparkException

from reckonry.llm import queries
from reckonry.llm.packing import assemble_sequences, tokenize_and_chunk, pack_chunks
from tests.llm.test_token_counts import load_reference_encoder
from tests.llm.texts import documents


def best_fit_decreasing(lengths: list[int], capacity: int) -> int:
    free_space = []
    for length in sorted(lengths, reverse=True):
        idx = bisect_left(free_space, length)
        insort(
            free_space,
            (free_space.pop(idx) if idx < len(free_space) else capacity) - length,
        )
    return len(free_space)


def count_gapless_sequences(chunks: list, capacity: int) -> int:
    sequence_lengths = defaultdict(int)
    for chunk in sorted(chunks, key=lambda chunk: chunk.offset):
        assert chunk.offset == sequence_lengths[chunk.sequence_id]
        sequence_lengths[chunk.sequence_id] += chunk.length
    assert max(sequence_lengths.values()) <= capacity
    return len(sequence_lengths)


def test_sample_chunks_match_reference_tokenizer(spark, sample_dir, sample_texts):
    encode = load_reference_encoder("byte_bpe_50k.json")
    expected = []
    for doc_id, text in sample_texts.items():
        ids = np.array([*encode(text), 2], "<u4")
        for chunk_idx, stop in enumerate(
            range((len(ids) - 1) % 1024 + 1, len(ids) + 1, 1024)
        ):
            start = max(0, stop - 1024)
            expected.append(
                (doc_id, chunk_idx, start, stop - start, zlib.crc32(ids[start:stop]))
            )
    chunks = queries.packed_pieces(spark, sample_dir).collect()
    assert sorted(tuple(chunk)[:5] for chunk in chunks) == expected
    baseline_count = best_fit_decreasing([chunk.length for chunk in chunks], 1024)
    assert count_gapless_sequences(chunks, 1024) <= 1.01 * baseline_count


@pytest.mark.parametrize(
    "lengths",
    [
        [1] * 3000 + [60] * 10,
        [34] * 99 + [100, 51],
        [random.Random(n).randint(1, 50) for n in range(2000)],
    ],
    ids=["crowded size", "ties", "mixed"],
)
def test_packing_efficiency_is_close_to_best_fit_decreasing(spark, lengths):
    chunks = pack_chunks(
        spark.createDataFrame(pa.table({"length": lengths})), 100
    ).collect()
    assert sorted(chunk.length for chunk in chunks) == sorted(lengths)
    assert count_gapless_sequences(chunks, 100) <= 1.02 * best_fit_decreasing(
        lengths, 100
    )


def test_assigns_chunk_to_best_fit_sequence(spark):
    chunks = pack_chunks(
        spark.createDataFrame(pa.table({"length": [55, 62, 70, 30, 29]})), 100
    ).collect()
    assert sorted((c.length, c.offset) for c in chunks if c.offset) == [
        (29, 62),
        (30, 70),
    ]


def test_sequences_contain_chunk_token_ids(spark):
    docs_df = documents(spark, [None, "a b c d e", ""], [None, 4, 4])
    sequences_df = assemble_sequences(
        pack_chunks(tokenize_and_chunk(docs_df, "byte_bpe_50k.json", 2, 4), 4)
    )
    ids = load_reference_encoder("byte_bpe_50k.json")("a b c d e")
    actual = sorted(
        np.frombuffer(row.ids, "<u4").tolist() for row in sequences_df.collect()
    )
    assert actual == [[*ids[:2], 2, 2], [*ids[2:], 2]]


@pytest.mark.parametrize("length", [None, 0, 11])
def test_rejects_invalid_chunk_length(spark, length):
    with pytest.raises(PySparkException, match="length"):
        pack_chunks(spark.createDataFrame(pa.table({"length": [3, length]})), 10)
