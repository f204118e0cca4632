"""Tests for model accuracy on held-out data and convergence to the exact optimum."""

import numpy as np
import pandas as pd
import pytest

from fraudlens.models.classifier import compare_scorers
from fraudlens.models.peer_groups import FEATURES
from fraudlens.models.rule_weights import INTERCEPT, RuleWeights
from fraudlens.operators.scoring import RULE_NAMES
from fraudlens.plans import learning, streams
from fraudlens.plans.inputs import MID_PERIOD, Inputs
from tests.samples import make_dataframe

LABELLED_SCHEMA = dict.fromkeys([*RULE_NAMES, "is_fraud"], "boolean")


@pytest.fixture(scope="module")
def folder(data_root) -> str:
    return str(data_root / "sf0.1")


@pytest.fixture(scope="module")
def labelled(spark, folder) -> pd.DataFrame:
    labelled_df = (
        Inputs(spark, folder)
        .labelled()
        .select("record_id", "transaction_timestamp", *LABELLED_SCHEMA)
    )
    return (
        labelled_df.toArrow()
        .to_pandas()
        .assign(training=lambda pdf: pdf.transaction_timestamp < MID_PERIOD)
    )


def compute_roc_auc(scores: pd.Series, is_fraud: pd.Series) -> float:
    fraud_count = is_fraud.sum()
    return (
        (scores.rank()[is_fraud].sum() - fraud_count * (fraud_count + 1) / 2)
        / fraud_count
        / (~is_fraud).sum()
    )


def test_classifier_meets_auc_and_brier_score_targets_on_holdout(
    spark, folder, labelled
):
    holdout = (
        learning.fraud_classifier(spark, folder).toArrow().to_pandas().merge(labelled)
    )
    assert not holdout.training.any() and holdout.fraud_probability.between(0, 1).all()
    assert compute_roc_auc(holdout.fraud_probability, holdout.is_fraud) >= 0.85
    base_rate = labelled.is_fraud[labelled.training].mean()
    brier_scores = [
        ((prediction - holdout.is_fraud) ** 2).mean()
        for prediction in (holdout.fraud_probability, base_rate)
    ]
    assert brier_scores[0] < brier_scores[1]


def test_unsupervised_anomaly_scores_detect_fraud_and_are_deterministic(
    spark, folder, labelled
):
    runs = [
        learning.transaction_anomaly_scores(spark, folder).toArrow() for _ in range(2)
    ]
    assert runs[0].sort_by("record_id") == runs[1].sort_by("record_id")
    scored = runs[0].to_pandas().merge(labelled)
    assert np.isfinite(scored.anomaly_score).all()
    assert compute_roc_auc(scored.anomaly_score, scored.is_fraud) >= 0.75


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "sf0.1"])
def test_peer_groups_are_compact(spark, data_root, scale):
    clusters = (
        learning.customer_behaviour_clusters(spark, str(data_root / scale))
        .toArrow()
        .to_pandas()
    )
    features = clusters[list(FEATURES)]
    standardised = (features - features.mean()) / features.std(ddof=0)
    centroids = standardised.groupby(clusters.cluster_id).mean()
    assert list(centroids.index) == list(range(6))
    sq_distances = ((standardised.to_numpy()[:, None] - centroids.to_numpy()) ** 2).sum(
        axis=2
    )
    assigned_sq_distances = sq_distances[np.arange(len(clusters)), clusters.cluster_id]
    assert (assigned_sq_distances <= sq_distances.min(axis=1)).mean() >= 0.95
    assert assigned_sq_distances.sum() <= (standardised**2).to_numpy().sum() / 2


def test_rule_weights_converge_to_zero_gradient(spark, warehouse):
    rng = np.random.default_rng(0)
    rule_flags = rng.random((2000, 8)) < [0.1, 0.0, 0.5, 0.3, 0.02, 0.2, 0.1, 1.0]
    is_fraud = (rng.random(2000) < 0.02 + 0.5 * rule_flags[:, 0]) | rule_flags[:, 4]
    rows = [
        dict(zip(LABELLED_SCHEMA, row))
        for row in np.column_stack([rule_flags, is_fraud]).tolist()
    ]
    RuleWeights.fit(make_dataframe(spark, LABELLED_SCHEMA, rows)).save(warehouse)

    coefficients = RuleWeights.load(warehouse).coefficients
    weights = np.array([coefficients[name] for name in RULE_NAMES])
    residuals = (
        1 / (1 + np.exp(-(rule_flags @ weights + coefficients[INTERCEPT]))) - is_fraud
    )
    assert residuals.mean() == pytest.approx(0, abs=1e-9)
    assert rule_flags.T @ residuals / 2000 + 0.001 * weights == pytest.approx(
        np.zeros(8), abs=1e-9
    )
    assert weights[1] == 0


def test_single_class_training_data_yields_null_weights(spark):
    weights = RuleWeights.fit(
        make_dataframe(spark, LABELLED_SCHEMA, [dict.fromkeys(LABELLED_SCHEMA, False)])
    )
    assert set(weights.coefficients.values()) == {None}


def test_streaming_probabilities_match_batch_model(spark, data_root):
    folder = str(data_root / "sf0.001")
    labelled_df = Inputs(spark, folder).labelled()
    model = RuleWeights.fit(
        labelled_df.where(labelled_df.transaction_timestamp < MID_PERIOD)
    )
    expected_df = labelled_df.where(
        labelled_df.transaction_timestamp >= MID_PERIOD
    ).select("record_id", model.probability())
    streamed_df = streams.stream_model_scores(spark, folder).select(
        "record_id", "fraud_probability"
    )
    assert dict(streamed_df.collect()) == pytest.approx(dict(expected_df.collect()))


def test_auc_ranks_exact_scores_and_counts_ties_as_half(spark, tiny_slices):
    rng = np.random.default_rng(0)
    is_fraud = rng.random(600) < 0.3
    scores = 0.5 + 1e-9 * rng.integers(0, 200 + 100 * is_fraud)
    scored_df = spark.createDataFrame(
        pd.DataFrame({"is_fraud": is_fraud, "score": scores})
    )
    pairwise_signs = np.sign(scores[is_fraud, None] - scores[~is_fraud])
    assert compare_scorers(
        scored_df, {"close": scored_df.score}
    ).first().auc == pytest.approx((pairwise_signs.mean() + 1) / 2, abs=1e-12)
