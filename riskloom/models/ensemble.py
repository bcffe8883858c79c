"""Weighted ensemble of the three models: scoring, calibration on labelled payments, and prediction."""

from dataclasses import asdict, dataclass, replace

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_repeat, coalesce, col

from riskloom.functions.decisions import (
    normalized_error,
    nullable_double,
    prediction,
    weighted_blend,
)
from riskloom.models.forest import Forest
from riskloom.models.layers import sigmoid
from riskloom.models.network import Network
from riskloom.models.scoring import HISTORY_COLUMN
from riskloom.operators import metrics
from riskloom.operators.batches import map_vectors
from riskloom.operators.history import HISTORY_LENGTH
from riskloom.runtime import run_concurrently
from riskloom.schema import FEATURES
from riskloom.sources import files

# Weight of each model in the blended score.
DEFAULT_WEIGHTS = {"tree_score": 0.7, "ae_score": 0.2, "seq_score": 0.1}
SCORE_COLUMNS = {
    "trees": "tree_score",
    "autoencoder": "ae_score",
    "sequence": "seq_score",
    "ensemble": "score",
}


@dataclass(frozen=True)
class Ensemble:
    """Three models that share the same feature list."""

    forest: Forest
    autoencoder: Network
    sequence_model: Network

    def with_raw_scores(self, vectors_df: DataFrame) -> DataFrame:
        """Replace ``features`` with ``tree_score``, ``recon_error`` and ``seq_score`` in a single pass.

        The sequence model uses the ``history`` column if it is present and not null. Otherwise
        the payment's own feature vector is repeated at every time step.
        """
        broadcast_models = vectors_df.sparkSession.sparkContext.broadcast(self)

        def score_batch(batch: np.ndarray, history: np.ndarray | None = None) -> tuple:
            models = broadcast_models.value
            return (
                sigmoid(models.forest.margins(batch)),
                models.autoencoder.reconstruction_errors(batch),
                models.sequence_model.probabilities(
                    batch[:, None] if history is None else history, HISTORY_LENGTH
                ),
            )

        output_ddl = "tree_score double, recon_error double, seq_score double"
        if HISTORY_COLUMN not in vectors_df.columns:
            return map_vectors(vectors_df, score_batch, output_ddl)
        filled_df = vectors_df.withColumn(
            HISTORY_COLUMN,
            coalesce(HISTORY_COLUMN, array_repeat(FEATURES, HISTORY_LENGTH)),
        )
        return map_vectors(
            filled_df, score_batch, output_ddl, [FEATURES, HISTORY_COLUMN]
        )

    def scale_errors(
        self, raw_scores: DataFrame, weights: dict[str, float] = DEFAULT_WEIGHTS
    ) -> "BlendSettings":
        """Return settings with the maximum reconstruction error in ``raw_scores`` and the thresholds unset."""
        max_error = raw_scores.agg(F.max("recon_error")).first()[0] or 0.0
        return BlendSettings(dict(weights), self.forest.feature_names, max_error)

    def calibrate(
        self, raw_scores: DataFrame, weights: dict[str, float] = DEFAULT_WEIGHTS
    ) -> "BlendSettings":
        """Fit the error scale and thresholds on labelled ``raw_scores``, which is scanned several times."""
        return self.scale_errors(raw_scores, weights).with_thresholds(raw_scores)


@dataclass(frozen=True)
class BlendSettings:
    """Settings that downstream jobs need alongside the models. ``alarm_threshold`` applies only to the autoencoder."""

    weights: dict[str, float]
    feature_names: list[str]
    largest_error: float
    threshold: float | None = None
    alarm_threshold: float | None = None

    def with_thresholds(self, raw_scores: DataFrame) -> "BlendSettings":
        """Return a copy with both thresholds tuned on labelled ``raw_scores``."""
        best_threshold, alarm_threshold = run_concurrently(
            raw_scores.sparkSession,
            lambda: metrics.best_threshold(self.blend(raw_scores), "score"),
            lambda: metrics.alarm_threshold(raw_scores, "recon_error"),
        )
        return replace(self, threshold=best_threshold, alarm_threshold=alarm_threshold)

    def blend(self, raw_scores: DataFrame) -> DataFrame:
        """Add ``ae_score`` and the blended ``score``."""
        scaled_df = raw_scores.withColumn(
            "ae_score", normalized_error(col("recon_error"), self.largest_error)
        )
        return scaled_df.withColumn("score", weighted_blend(self.weights))

    def decide(self, raw_scores: DataFrame, inclusive: bool = False) -> DataFrame:
        """Blend the scores and add ``threshold`` and ``prediction``.

        If ``inclusive``, a score equal to the threshold is classified as fraud.
        """
        prediction_col = prediction(col("score"), self.threshold, inclusive)
        return self.blend(raw_scores).select(
            "*", nullable_double(self.threshold).alias("threshold"), prediction_col
        )

    def check_fits(self, ensemble: Ensemble) -> None:
        if self.feature_names != ensemble.forest.feature_names:
            raise ValueError(
                "the ensemble settings were calibrated for models with another feature list"
            )

    def save(self, spark: SparkSession, folder: str) -> None:
        files.write_json(spark, f"{folder}/ensemble_settings.json", asdict(self))

    @classmethod
    def are_saved(cls, spark: SparkSession, folder: str) -> bool:
        return files.exists(spark, f"{folder}/ensemble_settings.json")

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "BlendSettings":
        return cls(**files.read_json(spark, f"{folder}/ensemble_settings.json"))
