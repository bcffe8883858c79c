"""Load a deployed model bundle: the saved model tables and the payment history in a data directory."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from functools import cache, partial

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from riskloom.models import bundles
from riskloom.models.ensemble import Ensemble
from riskloom.models.feature_list import FeatureList
from riskloom.models.forest import Forest
from riskloom.models.network import Network
from riskloom.operators.cards import CardMeans
from riskloom.runtime import run_concurrently
from riskloom.schema import FEATURES
from riskloom.sources.tables import collect_model, read_table, ensure_parallelism

FEATURES_TABLE = "model_features"
TREES_TABLE = "tree_nodes"
NETWORKS_TABLE = "network_weights"


def read_model_table(spark: SparkSession, folder: str, name: str) -> pa.Table:
    return collect_model(read_table(spark, folder, name))


def _read_models(spark: SparkSession, folder: str, table_names: Sequence[str]) -> dict:
    readers = (
        partial(read_model_table, spark, folder, name)
        for name in (FEATURES_TABLE, *table_names)
    )
    feature_table, *model_tables = run_concurrently(spark, *readers)
    features = FeatureList.from_table(feature_table)
    tables = dict(zip(table_names, model_tables))
    models = {"features": features}
    if TREES_TABLE in tables:
        models["forest"] = Forest.from_table(tables[TREES_TABLE], features.names)
    if NETWORKS_TABLE in tables:
        models["autoencoder"] = Network.from_table(
            tables[NETWORKS_TABLE], "autoencoder", features.autoencoder_scaler
        )
        models["sequence_model"] = Network.from_table(
            tables[NETWORKS_TABLE], "sequence", features.sequence_scaler
        )
    return models


@dataclass(frozen=True)
class SavedModels:
    """The requested models, plus the feature list and card means needed to build their feature vectors."""

    read_payments: Callable[[], DataFrame]
    cards: CardMeans
    features: FeatureList
    forest: Forest | None = None
    autoencoder: Network | None = None
    sequence_model: Network | None = None

    @classmethod
    def load(
        cls,
        spark: SparkSession,
        data_dir: str,
        *table_names: str,
        cards: CardMeans | None = None
    ) -> "SavedModels":
        """Load the feature list and the models in ``table_names``, from the bundle deployed to ``data_dir`` if any.

        Card means come from ``cards`` if given, then from the bundle if it was published from a run, and are
        otherwise computed from the payment history.
        """
        read_payments = cache(partial(read_table, spark, data_dir, "payments"))
        folder = bundles.resolve_model_dir(spark, data_dir)
        if cards is None and CardMeans.are_saved(spark, folder):
            cards = CardMeans.load(spark, folder)
        card_means, models = run_concurrently(
            spark,
            lambda: cards or CardMeans.fit(read_payments()),
            lambda: _read_models(spark, folder, table_names),
        )
        return cls(read_payments, card_means, **models)

    @property
    def payments(self) -> DataFrame:
        return self.read_payments()

    @property
    def ensemble(self) -> Ensemble:
        return Ensemble(self.forest, self.autoencoder, self.sequence_model)

    def vectors(self, df: DataFrame, *keep_cols: str) -> DataFrame:
        """Return ``keep_cols`` and the feature vector for each payment or message in ``df``."""
        return self.features.with_vectors(df, self.cards, keep_cols).select(
            *keep_cols, FEATURES
        )

    def narrowed_to(self, batch_df: DataFrame) -> "SavedModels":
        """Return a copy for scoring one micro-batch, with card means filtered to its cards where that helps."""
        return replace(self, cards=self.cards.narrowed_to(batch_df))

    def payment_vectors(self, *keep_cols: str) -> DataFrame:
        """Return ``vectors`` for the full payment history, partitioned to use all cores."""
        return self.vectors(ensure_parallelism(self.payments), *keep_cols)
