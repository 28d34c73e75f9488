"""Synthetic documents for tests."""

import random
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession


def generate_text(seed: int, n_words: int, vocabulary: int = 100_000) -> str:
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(n_words))


def replace_random_words(text: str, seed: int, n_edits: int) -> str:
    """Return the text with `n_edits` randomly chosen words replaced by new ones."""
    rng, words = random.Random(seed), text.split(" ")
    for index in rng.sample(range(len(words)), n_edits):
        words[index] = f"edit{seed}x{index}"
    return " ".join(words)


def documents(
    spark: SparkSession,
    texts: Iterable[str | None],
    ids: Iterable[int | None] | None = None,
) -> DataFrame:
    """Build an unordered (doc_id, text) DataFrame. IDs default to a sequence starting at 0."""
    texts = pa.array(list(texts), pa.string())
    ids = pa.array(range(len(texts)) if ids is None else ids, pa.int64())
    return spark.createDataFrame(pa.table({"doc_id": ids, "text": texts})).repartition(
        3
    )


def collect_by_doc_id(df: DataFrame, *columns: str) -> list:
    """Collect values in ascending doc_id order: scalars for one column, tuples for several."""
    rows = sorted(df.collect(), key=lambda row: row.doc_id)
    selected = [tuple(row[column] for column in columns) for row in rows]
    return selected if len(columns) > 1 else [value for (value,) in selected]
