"""Jobs that score payments with the saved models, individually or as an ensemble."""

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if

from riskloom.functions.decisions import (
    exceeds_threshold,
    nullable_double,
    prediction,
    risk_level,
)
from riskloom.models import bundles, scoring
from riskloom.models.ensemble import SCORE_COLUMNS, BlendSettings, Ensemble
from riskloom.models.saved import NETWORKS_TABLE, TREES_TABLE, SavedModels
from riskloom.operators import history, metrics
from riskloom.operators.cards import CardMeans
from riskloom.operators.versions import current_versions
from riskloom.runtime import run_concurrently, materialize, new_temp_path
from riskloom.schema import CARD, FEATURES, ID, LABEL, TIME_ORDER
from riskloom.sources import files
from riskloom.sources.run_log import RunLog
from riskloom.sources.tables import read_parallelized, write_table

DECISION_COLUMNS = (*SCORE_COLUMNS.values(), "threshold", "prediction")


def tree_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every payment with the saved boosted trees, returning margin, probability, prediction and risk level.

    ``margin`` is in log-odds. A probability above 0.5 is flagged and at least 'MEDIUM'; one above 0.8 is 'HIGH'.
    """
    saved = SavedModels.load(spark, data_dir, TREES_TABLE)
    scored_df = scoring.with_tree_scores(saved.payment_vectors(ID), saved.forest)
    probability = col("fraud_probability")
    return scored_df.select(
        "*", prediction(probability), risk_level(probability).alias("risk_level")
    )


def _compute_reconstruction_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    saved = SavedModels.load(spark, data_dir, NETWORKS_TABLE)
    vectors_df = saved.payment_vectors(ID, LABEL)
    return materialize(scoring.with_reconstruction_error(vectors_df, saved.autoencoder))


def with_anomaly_predictions(
    errors_df: DataFrame, threshold: float | None
) -> DataFrame:
    """Add the autoencoder's ``threshold`` and ``prediction`` columns to a DataFrame with ``recon_error``."""
    prediction_col = prediction(col("recon_error"), threshold)
    return errors_df.select(
        "*", nullable_double(threshold).alias("threshold"), prediction_col
    )


def autoencoder_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag payments whose reconstruction error exceeds the 95th percentile for legitimate payments.

    Returns each payment's error and prediction from the saved autoencoder, with the exact threshold. If there are no
    legitimate payments, the threshold is null and nothing is flagged.
    """
    errors_df = _compute_reconstruction_errors(spark, data_dir)
    return with_anomaly_predictions(
        errors_df, metrics.alarm_threshold(errors_df, "recon_error")
    )


def approx_anomaly_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the autoencoder's anomaly threshold with a quantile sketch and count the payments it would flag.

    Returns one row. The threshold is within 0.1% by rank of the 95th percentile of legitimate payments' errors; the
    per-class counts above it are exact.
    """
    errors_df = _compute_reconstruction_errors(spark, data_dir)
    threshold = metrics.estimated_alarm_threshold(errors_df, "recon_error")
    is_legit = col(LABEL) == 0
    is_flagged = exceeds_threshold(col("recon_error"), threshold)
    return errors_df.agg(
        count_if(is_legit).alias("n_legit"),
        nullable_double(threshold).alias("threshold"),
        count_if(is_legit & is_flagged).alias("n_legit_flagged"),
        count_if(~is_legit & is_flagged).alias("n_fraud_flagged"),
    )


def sequence_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each payment from its card's five previous payments with the saved sequence model.

    The payment itself is not an input, so the score reflects the card's risk before the payment. Payments without a
    card or a full history are excluded.
    """
    saved = SavedModels.load(spark, data_dir, NETWORKS_TABLE)
    vectors_df = saved.vectors(saved.payments, CARD, *TIME_ORDER)
    sequences_df = history.build_sequences(
        vectors_df, {scoring.HISTORY_COLUMN: FEATURES}
    ).select(ID, CARD, scoring.HISTORY_COLUMN)
    scored_df = scoring.with_sequence_probability(sequences_df, saved.sequence_model)
    return scored_df.select("*", prediction(col("fraud_probability")))


def score_payments(
    spark: SparkSession, data_dir: str, *columns: str
) -> tuple[Ensemble, DataFrame]:
    """Return the saved ensemble and a materialized DataFrame of each payment's ``columns`` and raw scores."""
    saved = SavedModels.load(spark, data_dir, TREES_TABLE, NETWORKS_TABLE)
    return saved.ensemble, materialize(
        saved.ensemble.with_raw_scores(saved.payment_vectors(*columns))
    )


def build_ensemble_log_entries(
    settings: BlendSettings, auc: float | None
) -> dict[str, float | None]:
    """Return the ensemble's AUC, weights and threshold as run log entries."""
    weights = {
        name.replace("_score", "_weight"): weight
        for name, weight in settings.weights.items()
    }
    return {"ensemble_auc": auc, **weights, "optimal_threshold": settings.threshold}


def calibrate_ensemble(
    ensemble: Ensemble, raw_scores_df: DataFrame
) -> tuple[BlendSettings, dict[str, float | None]]:
    """Calibrate on labelled raw scores, returning the settings with both thresholds and each score column's AUC."""
    scaled_settings = ensemble.scale_errors(raw_scores_df)
    settings, aucs = run_concurrently(
        raw_scores_df.sparkSession,
        lambda: scaled_settings.with_thresholds(raw_scores_df),
        lambda: metrics.column_aucs(
            scaled_settings.blend(raw_scores_df), list(SCORE_COLUMNS.values())
        ),
    )
    return settings, aucs


def report_decisions(
    decisions_df: DataFrame, aucs: dict[str, float | None], out_dir: str
) -> None:
    """Write a report with the mean score and AUC of each model and the ensemble, plus its per-class metrics."""
    spark = decisions_df.sparkSession
    means_df = decisions_df.selectExpr(
        *(f"avg({name}) AS {name}" for name in SCORE_COLUMNS.values())
    )
    means, class_metrics = run_concurrently(
        spark,
        means_df.first,
        lambda: metrics.collect_classification_report(decisions_df),
    )
    model_metrics = {
        model: {"mean_score": means[name], "roc_auc": aucs[name]}
        for model, name in SCORE_COLUMNS.items()
    }
    files.write_report(
        spark, out_dir, {"models": model_metrics, "classes": class_metrics}
    )


def finalize_ensemble(
    ensemble: Ensemble, raw_scores_df: DataFrame, out_dir: str, run_log: RunLog
) -> DataFrame:
    """Calibrate on labelled raw scores, save the settings and report, log the run, and return the decisions."""
    settings, aucs = calibrate_ensemble(ensemble, raw_scores_df)
    settings.save(raw_scores_df.sparkSession, out_dir)
    decisions_df = settings.decide(raw_scores_df)
    report_decisions(decisions_df, aucs, out_dir)
    run_log.append("ensemble_v1", build_ensemble_log_entries(settings, aucs["score"]))
    return decisions_df


def ensemble_score(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Blend the three saved models, classify payments at the optimal threshold, and save the ensemble settings.

    Returns one row per payment. The trees, autoencoder and sequence model are weighted 0.7, 0.2 and 0.1.
    Reconstruction errors are scaled by their maximum, and the sequence model receives the payment's own vector at
    every time step. The threshold maximises recall minus the false positive rate, and only scores strictly above it
    are flagged. If no score separates the classes, the threshold is null and nothing is flagged.
    """
    out_dir = out_dir or new_temp_path(spark, "ensemble")
    ensemble, raw_scores_df = score_payments(spark, data_dir, ID, LABEL)
    decisions_df = finalize_ensemble(
        ensemble, raw_scores_df, out_dir, RunLog(spark, f"{out_dir}/run_log")
    )
    return decisions_df.select(ID, LABEL, *DECISION_COLUMNS)


def _with_card_histories(saved: SavedModels) -> DataFrame:
    vectors_df = saved.vectors(saved.payments, LABEL, CARD, *TIME_ORDER)
    history_df = history.with_card_history(
        vectors_df, {scoring.HISTORY_COLUMN: FEATURES}
    )
    return history_df.select(ID, LABEL, "has_history", FEATURES, scoring.HISTORY_COLUMN)


def ensemble_with_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Blend the saved models using each card's actual history, flagging scores at or above the threshold.

    Scoring otherwise matches ``ensemble_score``. Where ``has_history`` is false, the payment's own vector is repeated
    in place of the five previous payments.
    """
    saved = SavedModels.load(spark, data_dir, TREES_TABLE, NETWORKS_TABLE)
    raw_scores_df = materialize(
        saved.ensemble.with_raw_scores(_with_card_histories(saved))
    )
    decisions_df = saved.ensemble.calibrate(raw_scores_df).decide(
        raw_scores_df, inclusive=True
    )
    return decisions_df.select(ID, "has_history", *DECISION_COLUMNS)


@dataclass(frozen=True)
class Deployment:
    """Saved models with fixed settings and card means, used for inference on unlabelled payments."""

    saved: SavedModels
    settings: BlendSettings

    @classmethod
    def open(
        cls,
        spark: SparkSession,
        data_dir: str,
        settings_dir: str,
        with_history: bool = False,
    ) -> "Deployment":
        """Load the settings from ``settings_dir``. If none exist yet, calibrate on ``payments`` and save them first.

        Settings from a published bundle are reused instead of calibrating, unless ``with_history`` is set. That option
        calibrates for a sequence model that will receive actual card histories.
        """
        is_calibrated = BlendSettings.are_saved(spark, settings_dir)
        card_means = CardMeans.load(spark, settings_dir) if is_calibrated else None
        saved = SavedModels.load(
            spark, data_dir, TREES_TABLE, NETWORKS_TABLE, cards=card_means
        )

        def load_or_calibrate() -> BlendSettings:
            model_dir = bundles.resolve_model_dir(spark, data_dir)
            if BlendSettings.are_saved(spark, model_dir) and not with_history:
                return BlendSettings.load(spark, model_dir)
            vectors_df = (
                _with_card_histories(saved)
                if with_history
                else saved.payment_vectors(LABEL)
            )
            return saved.ensemble.calibrate(
                materialize(saved.ensemble.with_raw_scores(vectors_df))
            )

        if not is_calibrated:
            calibrated_settings, _ = run_concurrently(
                spark, load_or_calibrate, lambda: saved.cards.save(settings_dir)
            )
            calibrated_settings.save(spark, settings_dir)
            saved = replace(saved, cards=CardMeans.load(spark, settings_dir))
        settings = BlendSettings.load(spark, settings_dir)
        settings.check_fits(saved.ensemble)
        return cls(saved, settings)

    def decide(self, vectors_df: DataFrame) -> DataFrame:
        """Score, blend and classify each row independently. Also supports streaming DataFrames."""
        return self.settings.decide(self.saved.ensemble.with_raw_scores(vectors_df))


def score_feed_with_saved_config(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Score each feed payment's latest version with the saved models and settings, without labels or recalibration.

    Returns one row per feed payment, each scored independently. A reconstruction error above the calibration maximum
    gives an ``ae_score`` of 1. The first run in ``out_dir`` calibrates on the stored payments.
    """
    out_dir = out_dir or new_temp_path(spark, "feed-decisions")
    deployment = Deployment.open(spark, data_dir, f"{out_dir}/settings")
    vectors_df = deployment.saved.vectors(
        current_versions(read_parallelized(spark, data_dir, "payment_feed")), ID
    )
    decisions_df = deployment.decide(vectors_df).select(
        ID, *SCORE_COLUMNS.values(), "prediction"
    )
    return write_table(decisions_df, f"{out_dir}/decisions")
