import random
from fractions import Fraction

import pytest

from reckonry.llm.line_dedup import find_repeated_lines
from reckonry.storage.scratch import BROADCAST_LIMIT_SETTING
from tests.llm.texts import (
    documents,
    replace_random_words,
    collect_by_doc_id,
    generate_text,
)


def brute_force_line_dedup(
    texts: list[str], threshold: str
) -> list[tuple[list[int], str]]:
    p, q = Fraction(threshold).as_integer_ratio()
    seen_sets, results = [], []
    for text in texts:
        lines, removed_indices = text.split("\n"), []
        for index, line in enumerate(lines):
            words = set(line.encode().split())
            if words and any(
                q * len(words & seen) >= p * len(words | seen) for seen in seen_sets
            ):
                removed_indices.append(index)
            seen_sets.append(words)
        retained_lines = (
            line for index, line in enumerate(lines) if index not in removed_indices
        )
        results.append((removed_indices, "\n".join(retained_lines)))
    return results


@pytest.mark.parametrize("threshold, broadcast_limit", [("0.8", 2**20), ("0.5", 0)])
def test_removed_lines_match_brute_force(
    spark, setting, sample_texts, threshold, broadcast_limit
):
    setting(BROADCAST_LIMIT_SETTING, broadcast_limit)
    rng = random.Random(7)
    lines = [
        generate_text(seed, rng.randrange(14), vocabulary=16) for seed in range(500)
    ]
    lines += [
        replace_random_words(generate_text(1, 30), seed, seed % 6)
        for seed in range(200)
    ]
    lines += [
        replace_random_words(generate_text(2, 900), seed, 25 * seed)
        for seed in range(8)
    ]
    lines += ["", " \t", "é É", "É\té\r", "é é"] * 2
    rng.shuffle(lines)
    texts = ["\n".join(lines[start : start + 6]) for start in range(0, len(lines), 6)]
    texts += list(sample_texts.values())[:60]
    result_df = find_repeated_lines(documents(spark, texts), float(threshold))
    assert collect_by_doc_id(
        result_df, "removed_lines", "text"
    ) == brute_force_line_dedup(texts, threshold)


def test_removes_near_duplicates_of_already_removed_lines(spark):
    texts = ["a b c d", "a b c d e\n\nkept", "a b c d e f\na b c x", None]
    actual = collect_by_doc_id(
        find_repeated_lines(documents(spark, texts)), "text", "n_lines"
    )
    assert actual == [("a b c d", 1), ("\nkept", 3), ("a b c x", 2), (None, 0)]
