import numpy as np
import pytest
from pyspark.sql.functions import col

from riskloom.operators import metrics
from riskloom.plans import evaluation, scores
from riskloom.runtime import create_local_df
from tests.support import as_pandas, pairwise_auc, read_report, read_arrow_table

SCHEMA = "score double, is_fraud int"
EXAMPLE_SCORES = [
    (0.9, 1),
    (0.8, 0),
    (0.7, 1),
    (0.7, 0),
    (0.6, 1),
    (0.3, 0),
    (0.2, 0),
    (0.1, 0),
]


def youden_index(score: np.ndarray, labels: np.ndarray, thresholds) -> np.ndarray:
    true_negative_rate, false_negative_rate = (
        np.searchsorted(np.sort(score[labels == c]), thresholds) / (labels == c).sum()
        for c in (0, 1)
    )
    return true_negative_rate - false_negative_rate


def test_ranking_summary_matches_hand_computed_values(spark):
    df = create_local_df(
        spark, [*EXAMPLE_SCORES, (None, 1), (float("nan"), 0), (0.95, None)], SCHEMA
    )
    summary = metrics.ranking_summary(df, "score").first()
    assert summary[:4] == pytest.approx((8, 3, 11.5 / 15, 0.7))
    assert summary.best[1:] == (0.6, 1.0, 0.4, 4, 1)


def test_class_report_matches_hand_computed_values(spark):
    report = metrics.class_report(
        create_local_df(spark, EXAMPLE_SCORES, SCHEMA), col("score") > 0.6
    )
    report_rows = {row.report_row: row[1:] for row in report.collect()}
    assert report_rows["Fraud"] == pytest.approx((0.5, 2 / 3, 4 / 7, 3))
    assert report_rows["Legit"] == pytest.approx((0.75, 0.6, 2 / 3, 5))
    overall_f1 = [
        report_rows[name][2] for name in ("accuracy", "macro avg", "weighted avg")
    ]
    assert overall_f1 == pytest.approx([5 / 8, 13 / 21, 53 / 84])


def test_roc_auc_handles_ties_spanning_multiple_ranges(spark):
    rng = np.random.default_rng(2)
    score = np.where(
        rng.random(3000) < 0.6,
        rng.choice([0.0, -0.0], 3000),
        rng.standard_cauchy(3000) * 500,
    )
    labels = (rng.random(3000) < 0.2).astype(int)
    groups = rng.choice([-1, 0, 2**40], 3000)
    df = create_local_df(
        spark, list(zip(score, labels, groups)), f"{SCHEMA}, week bigint"
    ).repartition(8)
    expected = {
        week: pairwise_auc(score[groups == week], labels[groups == week])
        for week in (-1, 0, 2**40)
    }
    assert dict(metrics.roc_auc(df, "score", "week").collect()) == pytest.approx(
        expected
    )


@pytest.mark.parametrize("shape", ["gateway", "crowded", "reversed", "constant"])
def test_approx_ranking_summary_is_within_error_bounds(spark, data_root, shape):
    payments = (
        read_arrow_table(data_root / "sf0.1", "payments")
        .select(["gateway_score", "is_fraud"])
        .to_pandas()
        .dropna()
    )
    raw = payments.gateway_score.to_numpy()
    labels = payments.is_fraud.to_numpy()
    score = {
        "gateway": raw,
        "crowded": 1 + np.maximum(raw, 0.3) * 1e-9,
        "reversed": -raw,
        "constant": 0 * raw,
    }[shape]
    if shape == "gateway":
        estimate = evaluation.approx_roc_summary(
            spark, str(data_root / "sf0.1")
        ).first()
    else:
        estimate = metrics.estimated_ranking_summary(
            create_local_df(spark, list(zip(score, labels)), SCHEMA), "score"
        ).first()
    assert (estimate.n_scored, estimate.n_fraud) == (len(score), labels.sum())
    assert estimate.roc_auc == pytest.approx(pairwise_auc(score, labels), abs=0.001)
    assert (
        youden_index(score, labels, estimate.threshold)
        >= youden_index(score, labels, score).max() - 0.002
    )


def test_approx_ranking_metrics_are_null_for_single_class(spark):
    df = create_local_df(spark, [(0.3, 0), (0.4, 0)], SCHEMA)
    assert metrics.estimated_ranking_summary(df, "score").first() == (2, 0, None, None)


def test_approx_anomaly_threshold_is_within_rank_error(spark, medium_data):
    errors = as_pandas(scores.autoencoder_scores(spark, medium_data))
    legit, fraud = (errors.recon_error[errors.is_fraud == label] for label in (0, 1))
    n_legit, threshold, *flagged_counts = scores.approx_anomaly_threshold(
        spark, medium_data
    ).first()
    assert n_legit == len(legit) and flagged_counts == [
        (legit > threshold).sum(),
        (fraud > threshold).sum(),
    ]
    assert (legit < threshold).sum() <= 0.951 * n_legit + 1 and flagged_counts[
        0
    ] <= 0.051 * n_legit + 1


def test_ensemble_saves_settings_and_report_and_appends_to_metrics_log(
    spark, small_data, tmp_path
):
    predictions = as_pandas(scores.ensemble_score(spark, small_data, str(tmp_path)))
    settings = scores.BlendSettings.load(spark, str(tmp_path))
    assert (
        settings.threshold == predictions.threshold[0]
        and len(settings.feature_names) == 40
    )
    assert 0 < settings.alarm_threshold < settings.largest_error
    assert read_report(tmp_path)["models"]["sequence"] == pytest.approx(
        {
            "mean_score": predictions.seq_score.mean(),
            "roc_auc": pairwise_auc(predictions.seq_score, predictions.is_fraud),
        }
    )
    log_df = evaluation.run_metrics_log(spark, small_data, str(tmp_path))
    logged_aucs = [
        row.entry_value for row in log_df.where("entry_name = 'ensemble_auc'").collect()
    ]
    assert logged_aucs == pytest.approx(
        [pairwise_auc(predictions.score, predictions.is_fraud)] * 2
    )
