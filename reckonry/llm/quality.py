"""Document quality scoring with a Bradley-Terry model and a quantile threshold.

A document's strength is a linear function of its text features. The probability that one document
is preferred over another is the logistic function of the difference between their strengths.
"""

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, exp, floor, last, pmod, when, xxhash64

from reckonry.functions.expressions import named_columns
from reckonry.llm.arrays import rebatch_by_bytes, to_list_array
from reckonry.llm.corpus import Corpus, text_or_empty, unpack_rows
from reckonry.llm.text_features import extract_text_features
from reckonry.llm.workspace import (
    persist_for_application,
    persist_lookup_for_application,
)

MAX_PAIRS = 40_000
_LABELS_PER_BUCKET = 4096
# Knots of the hinge basis, which makes each feature's effect piecewise linear.
_KNOTS = (0.0, 0.05, 0.15, 0.3, 0.6)
_RIDGE_PENALTY = 0.01
_NEWTON_STEPS = 50
# Resolution and range of the strength histogram used to estimate quantiles.
_BINS_PER_UNIT = 64
_MAX_STRENGTH = 256


class Ranker(NamedTuple):
    """A fitted Bradley-Terry model. If ``weights`` is None, every document has strength 0."""

    weights: np.ndarray | None

    def strengths(self, texts: pa.Array) -> np.ndarray:
        if self.weights is None:
            return np.zeros(len(texts))
        strengths = (
            _expand_hinge_features(extract_text_features(texts)) * self.weights
        ).sum(axis=1)
        return strengths.clip(-_MAX_STRENGTH, _MAX_STRENGTH)


class QualityRule(NamedTuple):
    """Threshold and training settings for quality scoring.

    ``reject_share`` is the fraction of lowest-ranked documents to reject; None selects the quantile
    that best separates the labelled documents. A document at the threshold scores ``pass_score``.
    The model is fitted on at most ``max_pairs`` preference pairs, sampled by hash.
    """

    reject_share: float | None = None
    pass_score: float = 0.3
    max_pairs: int = MAX_PAIRS


def score_quality(
    docs: DataFrame, labels: DataFrame, rule: QualityRule = QualityRule()
) -> DataFrame:
    """Train on labels (``doc_id``, ``label``: 1 good, 0 bad) and score each document's full text.

    Adds ``strength``, ``score`` (0 to 1, increasing with strength) and ``accepted``. Features come
    from the text only, and the quantile is computed over all documents.

    Null text is scored as empty, and identical texts get the same result. Labels that are null or
    match no document are ignored. Unless both classes have an example, no model is fitted and all
    documents are accepted. See ``corpus`` for other edge cases.
    """
    corpus = Corpus(docs)
    scored = corpus.beside(_compute_scores(docs, corpus, labels, rule))
    return unpack_rows(scored, strength="strength", score="score", accepted="accepted")


def drop_low_quality(
    docs: DataFrame, labels: DataFrame, rule: QualityRule = QualityRule()
) -> DataFrame:
    """Return the documents accepted by ``score_quality``, with the input schema."""
    corpus = Corpus(docs)
    rejected = (
        _compute_scores(docs, corpus, labels, rule).filter("NOT accepted").select("key")
    )
    return unpack_rows(
        corpus.rows.join(persist_lookup_for_application(rejected), "key", "left_anti")
    )


def preferences_from_labels(labels: DataFrame, deals: int = 8) -> DataFrame:
    """Sample (``winner``, ``loser``) pairs of a good and a bad doc_id, about ``deals`` per label.

    Each sampling round hashes the labels into small buckets and pairs each row with the nearest
    preceding row of the opposite class, so the pair count grows linearly, not quadratically.
    """
    n_buckets = labels.count() // _LABELS_PER_BUCKET + 1
    replicated = labels.selectExpr(
        "doc_id", "label", f"explode(sequence(1, {deals})) AS deal"
    )
    sample_hash = xxhash64("deal", "doc_id")
    window = Window.partitionBy("deal", pmod(sample_hash, n_buckets)).orderBy(
        sample_hash, "label"
    )
    pair_columns = [
        last(when(col("label") == label, col("doc_id")), True).over(window).alias(name)
        for label, name in ((1, "winner"), (0, "loser"))
    ]
    return replicated.select(*pair_columns).dropna()


def fit_ranker(
    docs: DataFrame, preferences: DataFrame, max_pairs: int = MAX_PAIRS
) -> Ranker:
    """Fit the model on at most ``max_pairs`` (``winner``, ``loser``) pairs of doc_ids.

    The limit bounds the data that is broadcast and collected. Pairs with an unknown doc_id are
    ignored. If several rows share a doc_id, only one of them is used.
    """
    pairs = preferences.select("winner", "loser")
    pairs = persist_for_application(
        pairs.orderBy(xxhash64("winner", "loser"), *pairs.columns).limit(max_pairs)
    )
    paired_ids = broadcast(pairs.selectExpr("explode(array(winner, loser)) AS doc_id"))
    texts = docs.select("doc_id", text_or_empty().alias("text")).join(
        paired_ids, "doc_id", "left_semi"
    )
    features_df = texts.mapInArrow(
        _extract_features, f"doc_id {texts.dtypes[0][1]}, features array<double>"
    )
    examples = (
        features_df.groupBy("doc_id").agg(F.max("features").alias("features")).toArrow()
    )

    index_by_id = {doc_id: i for i, doc_id in enumerate(examples["doc_id"].to_pylist())}
    id_pairs = zip(*(column.to_pylist() for column in pairs.toArrow().columns))
    valid_pairs = sorted(
        pair for pair in id_pairs if all(doc_id in index_by_id for doc_id in pair)
    )
    if not valid_pairs:
        return Ranker(None)
    features = _expand_hinge_features(np.stack(examples["features"].to_numpy()))
    winners, losers = (
        [index_by_id[doc_id] for doc_id in doc_ids] for doc_ids in zip(*valid_pairs)
    )
    return Ranker(_fit_logistic_weights(features[winners] - features[losers]))


def _extract_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_bytes(batches):
        features = extract_text_features(batch["text"])
        vectors = to_list_array(
            features.ravel(), np.full(len(batch), features.shape[1])
        )
        yield pa.record_batch({"doc_id": batch["doc_id"], "features": vectors})


def _expand_hinge_features(features: np.ndarray) -> np.ndarray:
    return np.hstack([np.maximum(features - knot, 0) for knot in _KNOTS])


def _fit_logistic_weights(differences: np.ndarray) -> np.ndarray:
    """Return the weights minimising the ridge-penalised logistic loss, using damped Newton steps."""

    def loss(weights: np.ndarray) -> float:
        return (
            np.logaddexp(0, -(differences @ weights)).sum()
            + _RIDGE_PENALTY * weights @ weights / 2
        )

    weights = np.zeros(differences.shape[1])
    for _ in range(_NEWTON_STEPS):
        error_prob = np.exp(-np.logaddexp(0, differences @ weights))
        gradient = _RIDGE_PENALTY * weights - error_prob @ differences
        hessian = (differences.T * (error_prob * (1 - error_prob))) @ differences
        step = np.linalg.solve(
            hessian + _RIDGE_PENALTY * np.eye(len(weights)), gradient
        )
        if gradient @ step < 1e-9:
            break
        while loss(weights - step) > loss(weights):
            step /= 2
        weights = weights - step
    return weights


def _compute_scores(
    docs: DataFrame, corpus: Corpus, labels: DataFrame, rule: QualityRule
) -> DataFrame:
    labels = (
        labels.filter("label IN (0, 1)")
        .groupBy("doc_id")
        .agg(F.min("label").alias("label"))
    )
    labels = persist_for_application(
        labels.join(docs.select("doc_id"), "doc_id", "left_semi")
    )
    ranker = fit_ranker(docs, preferences_from_labels(labels), rule.max_pairs)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_bytes(batches):
            strengths = pa.array(ranker.strengths(batch["text"]))
            yield batch.select(["key", "doc_id"]).append_column("strength", strengths)

    texts = corpus.rows.select("key", "row.doc_id", "text")
    predictions = persist_for_application(
        texts.mapInArrow(predict, texts.drop("text").schema.add("strength", "double"))
    )
    histogram = _build_histogram(predictions.join(labels, "doc_id", "left"))
    reject_share = rule.reject_share
    if ranker.weights is None:
        reject_share = 0.0
    elif reject_share is None:
        reject_share = histogram.best_share(rule.pass_score)
    intercept = math.log(rule.pass_score / (1 - rule.pass_score)) - histogram.quantile(
        reject_share
    )
    score = 1 / (1 + exp(-(col("strength") + intercept)))
    return predictions.select(
        "key",
        "strength",
        score.alias("score"),
        (score >= rule.pass_score).alias("accepted"),
    )


class _Histogram(NamedTuple):
    """Candidate thresholds between non-empty bins, with cumulative document and label counts."""

    cuts: np.ndarray
    n_below: np.ndarray
    good_below: np.ndarray
    bad_below: np.ndarray

    def quantile(self, fraction: float) -> float:
        """Return the threshold whose cumulative share of documents is closest to ``fraction``."""
        return float(
            self.cuts[np.abs(self.n_below - fraction * self.n_below[-1]).argmin()]
        )

    def best_share(self, pass_score: float) -> float:
        """Return the reject share with the lowest misclassification cost on the labels.

        Ties go to the threshold nearest the midpoint of the tied strengths. As with a calibrated
        score, a low ``pass_score`` raises the cost of rejecting a good document.
        """
        cost = (1 - pass_score) * self.good_below - pass_score * self.bad_below
        minima = np.flatnonzero(cost == cost.min())
        midpoint = (self.cuts[minima[0]] + self.cuts[minima[-1]]) / 2
        return (
            self.n_below[minima[np.abs(self.cuts[minima] - midpoint).argmin()]]
            / self.n_below[-1]
        )


def _build_histogram(predictions: DataFrame) -> _Histogram:
    bins = predictions.groupBy(floor(col("strength") * _BINS_PER_UNIT)).agg(
        *named_columns(
            n="count(*)", good="count_if(label = 1)", bad="count_if(label = 0)"
        )
    )
    table = np.array(sorted(map(tuple, bins.collect())) or [(0, 0, 0, 0)])
    centres = (table[:, 0] + 0.5) / _BINS_PER_UNIT
    thresholds = np.concatenate(
        [[centres[0] - 1], (centres[1:] + centres[:-1]) / 2, [centres[-1] + 1]]
    )
    cumulative_counts = np.vstack([np.zeros(3, np.int64), table[:, 1:].cumsum(axis=0)])
    return _Histogram(thresholds, *cumulative_counts.T)
