import random
import re

import pytest

from reckonry.llm.substring_dedup import remove_repeated_passages
from tests.llm.texts import documents, collect_by_doc_id, generate_text


def words_of(text: str | None) -> list[str]:
    return re.findall(r"[^ \t-\r]+", text or "")


def brute_force_substring_dedup(
    texts: list[str | None], window: int
) -> list[list[str]]:
    seen, deduplicated = set(), []
    for words in map(words_of, texts):
        duplicate_indices = set()
        for start in range(len(words) - window + 1):
            ngram = tuple(words[start : start + window])
            if ngram in seen:
                duplicate_indices.update(range(start, start + window))
            seen.add(ngram)
        deduplicated.append(
            [word for i, word in enumerate(words) if i not in duplicate_indices]
        )
    return deduplicated


@pytest.mark.parametrize("window", [1, 5])
def test_dedup_matches_brute_force(spark, window):
    rng = random.Random(window)
    parts = ["a ", "A ", "b\t", "é\r\n", "c ", "\f", "世 "]
    texts = [
        None,
        "",
        *("".join(rng.choices(parts, k=rng.randrange(60))) for _ in range(150)),
    ]
    actual = collect_by_doc_id(
        remove_repeated_passages(documents(spark, texts), window), "text", "n_removed"
    )
    expected = brute_force_substring_dedup(texts, window)
    assert [words_of(text) for text, _ in actual] == expected
    assert [n for _, n in actual] == [
        len(words_of(t)) - len(e) for t, e in zip(texts, expected)
    ]


def test_merges_adjacent_spans_and_preserves_remaining_bytes(spark):
    first = generate_text(1, 25)
    second = generate_text(2, 20)
    texts = [
        f"{first} gap {second}",
        f"new\n\n{first} {second} end\t{first}",
        "loop " * 100,
    ]
    actual = collect_by_doc_id(
        remove_repeated_passages(documents(spark, texts)), "text", "removed_spans"
    )
    assert actual == [
        (texts[0], []),
        ("new\n\nend\t", [(1, 46), (47, 72)]),
        ("loop ", [(1, 100)]),
    ]


def test_only_one_duplicate_row_retains_its_text(spark):
    docs = documents(spark, [generate_text(1, 30)] * 3, [-7, -7, None])
    actual = [
        (row.doc_id, row.n_removed) for row in remove_repeated_passages(docs).collect()
    ]
    assert sorted(actual, key=str) == [(-7, 0), (-7, 30), (None, 30)]
