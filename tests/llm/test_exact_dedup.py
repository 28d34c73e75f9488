from reckonry.llm.exact_dedup import drop_exact_duplicates, find_exact_duplicates
from reckonry.storage.scratch import BROADCAST_LIMIT_SETTING
from tests.llm.texts import documents, collect_by_doc_id


def test_distinguishes_texts_with_common_prefix_of_any_length(spark, setting):
    setting(BROADCAST_LIMIT_SETTING, 0)
    boundary_lengths = [0, 1, 255, 256, 257, 2303, 2304, 2305, 20_000]
    texts = [
        "x" * n + suffix
        for n in boundary_lengths
        for suffix in ("", "", "é", "è", "\0", " ")
    ]
    actual = collect_by_doc_id(
        find_exact_duplicates(documents(spark, texts)), "keep_id", "group_size", "kept"
    )
    last_ids = {text: doc_id for doc_id, text in enumerate(texts)}
    assert actual == [
        (last_ids[t], texts.count(t), last_ids[t] == n) for n, t in enumerate(texts)
    ]


def test_treats_null_as_empty_and_deduplicates_identical_rows(spark):
    docs_df = documents(spark, [None, "", "a", "a", "A", "b"], [1, 2, 3, 3, 3, None])
    actual = sorted(
        map(tuple, drop_exact_duplicates(docs_df).collect()), key=lambda row: row[1]
    )
    assert actual == [(2, ""), (3, "A"), (3, "a"), (None, "b")]
