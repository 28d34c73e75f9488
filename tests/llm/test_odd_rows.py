"""Test all operators and stages on nulls, duplicates, extreme texts, name conflicts and empty input."""

from collections import Counter
from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql.functions import length, lit

from corpus_pipeline import STAGES
from reckonry.llm.exact_dedup import find_exact_duplicates
from reckonry.llm.sharding import assign_shards
from reckonry.llm.substring_dedup import remove_repeated_passages
from reckonry.llm.token_counts import count_tokens
from tests.llm.texts import documents, generate_text

DUPLICATE_TEXT = generate_text(1, 40)
ROWS = [
    (1, DUPLICATE_TEXT),
    (1, DUPLICATE_TEXT),
    (1, "other"),
    (None, None),
    (2, ""),
    (3, generate_text(2, 120_000)),
]
CONFLICTING_COLUMNS = [
    "key",
    "row",
    "new_text",
    "starts",
    "lines",
    "score",
    "cell",
    "a.b",
]
ANNOTATORS = {
    "exact_dedup": lambda spark, docs_df, data_dir: find_exact_duplicates(docs_df),
    "sharding": lambda spark, docs_df, data_dir: assign_shards(docs_df, 1000),
    "substring_dedup": lambda spark, docs_df, data_dir: remove_repeated_passages(
        docs_df
    ),
    "token_counts": lambda spark, docs_df, data_dir: count_tokens(
        docs_df, "word_bpe_49k.json"
    ),
}
STEPS = ANNOTATORS | dict(STAGES)


@pytest.fixture(scope="module")
def odd(spark):
    ids, texts = zip(*ROWS)
    extra_cols = [lit("mine").alias(name) for name in CONFLICTING_COLUMNS]
    return documents(spark, texts, ids).select(
        "*", length("text").alias("n_chars"), *extra_cols
    )


@pytest.fixture(scope="module")
def results(spark, odd, sample_dir):
    def run_step(step, docs_df):
        result_df = step(spark, docs_df, sample_dir)
        return result_df.dtypes, result_df.collect()

    with ThreadPoolExecutor(6) as pool:
        yield {
            (name, is_empty): pool.submit(run_step, step, odd.filter(lit(not is_empty)))
            for name, step in STEPS.items()
            for is_empty in (False, True)
        }


@pytest.mark.parametrize("name", STEPS)
def test_empty_input_returns_no_rows_with_same_schema(results, name):
    assert results[name, True].result() == (results[name, False].result()[0], [])


@pytest.mark.parametrize(
    "name", [*ANNOTATORS, "line_dedup", "benchmark_decontamination"]
)
def test_returns_each_input_row_exactly_once(results, name):
    _, rows = results[name, False].result()
    assert Counter(row.doc_id for row in rows) == Counter(doc_id for doc_id, _ in ROWS)
    assert all(
        row.n_chars == (row.text and len(row.text) or 0) for row in rows if row.doc_id
    )
    assert [row.text for row in rows if row.doc_id is None] == [None]
    assert {row[column] for row in rows for column in CONFLICTING_COLUMNS} == {"mine"}


@pytest.mark.parametrize("name", list(dict(STAGES))[:-1])
def test_stage_preserves_input_columns(results, odd, name):
    dtypes, rows = results[name, False].result()
    assert dtypes == odd.dtypes
    assert {row[column] for row in rows for column in CONFLICTING_COLUMNS} == {"mine"}


@pytest.mark.parametrize(
    "name", ["substring_dedup", "line_dedup", "ngram_jaccard_join"]
)
def test_deduplicates_text_of_identical_rows(results, name):
    assert [row.text for row in results[name, False].result()[1]].count(
        DUPLICATE_TEXT
    ) == 1
