import numpy as np
import pyarrow as pa
import pytest

from reckonry.llm import queries
from reckonry.llm.quality import (
    QualityRule,
    fit_ranker,
    preferences_from_labels,
    score_quality,
)
from reckonry.llm.tables import HOLDOUT_PREDICATE, read_training_labels
from reckonry.llm.text_features import extract_text_features
from tests.llm.texts import documents, collect_by_doc_id, generate_text


@pytest.fixture(scope="module")
def scores(spark, sample_dir):
    return queries.quality_scores(spark, sample_dir)


def test_holdout_recall_is_high_for_both_classes(spark, sample_dir, scores):
    labels = spark.read.parquet(f"{sample_dir}/labels.parquet")
    held_out = scores.filter("held_out").join(labels, "doc_id").collect()
    for quality in (0, 1):
        assert (
            np.mean([r.predicted == quality for r in held_out if r.quality == quality])
            > 0.9
        )
    assert all(
        0 <= r.score <= 1 and r.predicted == (r.score >= 0.3) for r in scores.collect()
    )


def test_holdout_labels_do_not_affect_scores(spark, sample_dir, scores, tmp_path):
    labels = spark.read.parquet(f"{sample_dir}/labels.parquet")
    flipped = labels.selectExpr(
        "doc_id", f"if({HOLDOUT_PREDICATE}, 1 - quality, quality) AS quality"
    )
    flipped.write.parquet(str(tmp_path / "labels.parquet"))
    (tmp_path / "documents.parquet").symlink_to(f"{sample_dir}/documents.parquet")
    rescored = queries.quality_scores(spark, str(tmp_path))
    assert collect_by_doc_id(rescored, "score") == pytest.approx(
        collect_by_doc_id(scores, "score")
    )


def test_rejects_configured_share_of_documents(spark, sample_dir):
    docs = spark.read.parquet(f"{sample_dir}/documents.parquet")
    scored = score_quality(
        docs, read_training_labels(spark, sample_dir), QualityRule(reject_share=0.4)
    )
    assert np.mean(collect_by_doc_id(scored, "accepted")) == pytest.approx(
        0.6, abs=0.01
    )


def test_ranker_learns_order_from_pairwise_preferences(spark):
    # Synthetic low-quality data: the same text with increasing amounts of symbol noise.
    texts = [
        generate_text(1, 100).replace(" ", "### ", 20 * level) for level in range(5)
    ]
    preferences = spark.createDataFrame(
        [(0, 1), (1, 2), (3, 4), (0, 99)], "winner int, loser int"
    )
    strengths = fit_ranker(documents(spark, texts), preferences).strengths(
        pa.array(texts)
    )
    assert (np.diff(strengths) < 0).all()


def test_preference_pairs_scale_with_labels_and_prefer_positive_class(spark):
    labels = spark.range(1000).selectExpr("id AS doc_id", "int(id % 10 > 0) AS label")
    pairs = preferences_from_labels(labels, deals=2).collect()
    assert 1900 < len(pairs) < 2000
    assert all(winner % 10 and not loser % 10 for winner, loser in pairs)


def test_single_class_labels_accept_all_documents(spark):
    labels = spark.createDataFrame(
        [(0, 0), (1, None), (None, 1)], "doc_id long, label int"
    )
    assert (
        collect_by_doc_id(
            score_quality(documents(spark, ["a", None]), labels), "accepted"
        )
        == [True] * 2
    )


def test_features_are_independent_of_other_texts_in_batch():
    texts = ["a a", "", "a B!! 7", " ", "a"]
    unbatched = np.vstack([extract_text_features(pa.array([text])) for text in texts])
    assert (
        extract_text_features(pa.array(texts)) == unbatched
    ).all() and not unbatched[1].any()
