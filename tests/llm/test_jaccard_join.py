from itertools import combinations

import pytest

from reckonry.llm import jaccard_join, queries
from reckonry.llm.components import connected_components
from reckonry.llm.jaccard_join import (
    SimilarityConfig,
    drop_near_duplicates,
    find_near_duplicates,
    find_similar_pairs,
)
from reckonry.llm.workspace import Workspace
from reckonry.storage.scratch import BROADCAST_LIMIT_SETTING
from tests.llm.texts import (
    documents,
    replace_random_words,
    collect_by_doc_id,
    generate_text,
)


def all_links(texts: list[str | None]) -> dict[tuple[int, int], float]:
    shingle_sets = [
        {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))}
        for words in ((text or "").lower().encode().split() for text in texts)
    ]
    candidate_pairs = (
        (i, j, a, b)
        for (i, a), (j, b) in combinations(enumerate(shingle_sets), 2)
        if 5 * min(len(a), len(b)) >= 4 * max(len(a), len(b)) and not a.isdisjoint(b)
    )
    similarities = {(i, j): len(a & b) / len(a | b) for i, j, a, b in candidate_pairs}
    return {pair: jaccard for pair, jaccard in similarities.items() if jaccard >= 0.8}


def brute_force_jaccard_join(texts: list[str | None]) -> list[tuple[int, int]]:
    class_ids, n_links = list(range(len(texts))), [0] * len(texts)
    for i, j in all_links(texts):
        low, high = sorted((class_ids[i], class_ids[j]))
        class_ids = [low if c == high else c for c in class_ids]
        n_links[i] += 1
        n_links[j] += 1
    return list(zip(class_ids, n_links))


@pytest.fixture(scope="module")
def families() -> list[str | None]:
    base = generate_text(0, 150)
    chain = [generate_text(1, 150)]
    for step in range(12):
        chain.append(replace_random_words(chain[-1], 500 + step, 2))
    variants = [replace_random_words(base, seed, seed % 5) for seed in range(90)]
    return [
        *chain[::2],
        *variants,
        *chain[1::2],
        base.upper(),
        None,
        "",
        " \n",
        "a b",
        "A  b",
        "a",
    ]


def test_sample_clusters_match_brute_force(spark, sample_dir, sample_texts):
    actual = collect_by_doc_id(
        queries.near_duplicate_classes(spark, sample_dir), "class_id", "n_links"
    )
    doc_ids = list(sample_texts)
    assert actual == [
        (doc_ids[c], n)
        for c, n in brute_force_jaccard_join(list(sample_texts.values()))
    ]


def test_counts_each_pair_once_when_cluster_spans_many_tiles(spark, families, setting):
    setting(BROADCAST_LIMIT_SETTING, 0)
    result_df = find_near_duplicates(
        documents(spark, families), SimilarityConfig(block_documents=8)
    )
    assert collect_by_doc_id(
        result_df, "class_id", "n_links"
    ) == brute_force_jaccard_join(families)


def test_keeps_first_document_per_cluster(spark, families):
    deduped_df = drop_near_duplicates(
        documents(spark, families), SimilarityConfig(block_documents=8)
    )
    assert collect_by_doc_id(deduped_df, "doc_id") == sorted(
        {class_id for class_id, _ in brute_force_jaccard_join(families)}
    )


def test_deduplicating_large_cluster_bounds_text_replication(spark, monkeypatch):
    def spy_on_tiles(*args):
        tiles = original_tiles(*args)
        shuffled_row_counts.append(
            sum(tile["count"] for tile in tiles.count().collect())
        )
        return tiles

    original_tiles = jaccard_join._tiles
    shuffled_row_counts = []
    monkeypatch.setattr(jaccard_join, "_tiles", spy_on_tiles)
    cluster_df = documents(
        spark,
        [replace_random_words(generate_text(0, 300), seed, 1) for seed in range(600)],
    )
    assert collect_by_doc_id(
        drop_near_duplicates(cluster_df, SimilarityConfig(block_documents=8)), "doc_id"
    ) == [0]
    assert sum(shuffled_row_counts) < 5 * 600


def test_similarity_threshold_is_inclusive(spark):
    words = generate_text(5, 14).split()
    texts = [" ".join(words[:n]) for n in (14, 12, 9, 14)]
    pairs = find_similar_pairs(documents(spark, texts, [3, 4, 4, None])).collect()
    assert sorted(map(tuple, pairs), key=str) == [
        (3, 4, 0.8, False),
        (3, None, 1.0, True),
    ]


@pytest.mark.parametrize(
    "threshold, recall", [(0.8, 0.9999), (0.5, 0.99), (0.95, 0.999)]
)
def test_banding_meets_target_recall_within_hash_budget(threshold, recall):
    bands, rows = SimilarityConfig(threshold=threshold, recall=recall).banding()
    assert bands * rows <= 128 and 1 - (1 - threshold**rows) ** bands >= recall


def test_rejects_unreachable_recall():
    with pytest.raises(ValueError):
        SimilarityConfig(threshold=0.1, max_hashes=4).banding()


def test_long_permuted_chain_forms_one_connected_component(spark):
    edges_df = spark.range(30).selectExpr(
        "id * 7 % 31 AS node", "(id + 1) * 7 % 31 AS root"
    )
    with Workspace(spark) as workspace:
        actual = sorted(map(tuple, connected_components(edges_df, workspace).collect()))
    assert actual == [(node, 0) for node in range(1, 31)]
