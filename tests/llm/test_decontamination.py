import random
import re
from fractions import Fraction

import pytest

from reckonry.llm.decontamination import (
    ContaminationRule,
    decontaminate,
    find_contamination,
)
from reckonry.storage.scratch import BROADCAST_LIMIT_SETTING
from tests.llm.texts import documents, collect_by_doc_id, generate_text


def make_benchmark(spark, texts, ids=None):
    return documents(spark, texts, ids).withColumnRenamed("doc_id", "item_id")


def words_of(text: str | None) -> list[bytes]:
    return re.findall(rb"[0-9a-z\x80-\xff]+", (text or "").encode().lower())


def brute_force_contamination(
    text: str | None, items: list[str | None], window: int
) -> tuple:
    words = words_of(text)
    hits = set()
    matched_ids = set()
    for item_id, item_words in enumerate(map(words_of, items)):
        n = min(window, len(item_words))
        ngrams = [item_words[i : i + n] for i in range(len(item_words) - n + 1) if n]
        for start in range(len(words)):
            if words[start : start + n] in ngrams:
                hits.update(range(start, start + n))
                matched_ids.add(str(item_id))
    return (
        len(words),
        len(hits),
        sorted(matched_ids),
        bool(hits) and 20 * len(hits) >= len(words),
    )


@pytest.mark.parametrize("part_bytes", [150, 10_000], ids=["in parts", "at once"])
def test_contamination_matches_brute_force(spark, part_bytes):
    rng = random.Random(3)
    parts = ["a ", "A-", "b_", "É ", "é,\n", "7 ", "c", "x y "]
    items = [
        None,
        "?!",
        *("".join(rng.choices(parts, k=rng.randrange(3, 9))) for _ in range(12)),
    ]
    texts = [
        None,
        "",
        *("".join(rng.choices(parts, k=rng.randrange(150))) for _ in range(100)),
    ]
    rule = ContaminationRule(window=4, part_bytes=part_bytes)
    result_df = find_contamination(
        documents(spark, texts), make_benchmark(spark, items), rule
    )
    expected = [brute_force_contamination(text, items, 4) for text in texts]
    assert (
        collect_by_doc_id(result_df, "n_words", "n_hit", "item_ids", "contaminated")
        == expected
    )
    assert {row[-1] for row in expected if row[1]} == {True, False}


def test_drops_document_at_five_percent_overlap_and_removes_only_passage_below(spark):
    item = generate_text(1, 13)
    texts = [
        f"{item.upper()} {generate_text(2, 247)}",
        f"{item}! {generate_text(3, 248)}",
        generate_text(4, 9),
        None,
    ]
    clean_df = decontaminate(
        documents(spark, texts), make_benchmark(spark, [item, item], [None, 5])
    )
    assert collect_by_doc_id(clean_df, "doc_id", "text") == [
        (1, generate_text(3, 248)),
        (2, texts[2]),
        (3, None),
    ]


def test_empty_benchmark_produces_no_hits(spark):
    result_df = find_contamination(documents(spark, ["a b"]), make_benchmark(spark, []))
    assert collect_by_doc_id(result_df, "n_words", "n_hit", "item_ids") == [(2, 0, [])]


@pytest.mark.parametrize("part_bytes", [1, 10_000], ids=["in parts", "at once"])
def test_merges_adjacent_spans_within_but_not_across_documents(spark, part_bytes):
    benchmark_df = make_benchmark(spark, ["a b", "c", "b c d"])
    docs_df = documents(spark, ["a b c d, x y c", "c x y z a b"]).coalesce(1)
    rule = ContaminationRule(share=Fraction(1), part_bytes=part_bytes)
    actual = collect_by_doc_id(
        find_contamination(docs_df, benchmark_df, rule), "hit_spans", "item_ids"
    )
    assert actual == [
        ([(0, 4), (6, 7)], ["0", "1", "2"]),
        ([(0, 1), (4, 6)], ["0", "1"]),
    ]
    assert collect_by_doc_id(decontaminate(docs_df, benchmark_df, rule), "text") == [
        "x y ",
        "x y z ",
    ]


def test_scans_corpus_once_without_shuffle(spark, setting):
    setting(BROADCAST_LIMIT_SETTING, 0)
    docs_df = spark.range(50).selectExpr("id AS doc_id", "string(id % 2) AS text")
    clean_df = decontaminate(docs_df, make_benchmark(spark, ["1"]))
    plan = clean_df._jdf.queryExecution().executedPlan().toString()
    assert plan.count("ArrowEvalPython") == 1 and "Exchange" not in plan
    assert collect_by_doc_id(clean_df, "doc_id") == list(range(0, 50, 2))
