"""Score and explain DataFrames of feature vectors by mapping a broadcast model over Arrow batches."""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr

from riskloom.functions import fragments
from riskloom.functions.reasons import reason_shares
from riskloom.models.forest import Forest
from riskloom.models.layers import sigmoid
from riskloom.models.network import Network
from riskloom.operators.batches import map_vectors
from riskloom.operators.columns import column_name_sql

HISTORY_COLUMN = "history"
N_REASONS = 5


def with_tree_scores(
    df: DataFrame, forest: Forest, keep_vectors: bool = False
) -> DataFrame:
    """Replace ``features`` with ``margin`` and ``fraud_probability``."""
    bc_forest = df.sparkSession.sparkContext.broadcast(forest)

    def score(batch: np.ndarray) -> tuple:
        margins = bc_forest.value.margins(batch)
        return margins, sigmoid(margins)

    return map_vectors(
        df, score, "margin double, fraud_probability double", keep_inputs=keep_vectors
    )


def with_probabilities(df: DataFrame, forests: dict[str, Forest]) -> DataFrame:
    """Replace ``features`` with one fraud probability column per forest, named after its key in ``forests``."""
    bc_forests = df.sparkSession.sparkContext.broadcast(list(forests.values()))
    output_ddl = ", ".join(f"{name} double" for name in forests)
    return map_vectors(
        df,
        lambda batch: [sigmoid(forest.margins(batch)) for forest in bc_forests.value],
        output_ddl,
    )


def with_staged_margins(
    df: DataFrame, forest: Forest, tree_indices: Sequence[int]
) -> DataFrame:
    """Replace ``features`` with a ``margin_<t>`` column per listed tree: the cumulative margin including that tree."""
    bc_forest = df.sparkSession.sparkContext.broadcast(forest)
    output_ddl = ", ".join(f"margin_{tree_no} double" for tree_no in tree_indices)
    return map_vectors(
        df,
        lambda batch: bc_forest.value.staged_margins(batch, tree_indices).T,
        output_ddl,
    )


def with_attributions(
    df: DataFrame,
    forest: Forest,
    n_reasons: int = N_REASONS,
    keep_vectors: bool = False,
) -> DataFrame:
    """Replace ``features`` with the tree scores, all ``attributions`` and the top ``n_reasons`` attributions.

    ``top_features`` and ``top_attributions`` are sorted by descending absolute attribution, with ties broken by
    feature order. ``reasons`` lists them as (feature, contribution_pct, direction).
    """
    bc_forest = df.sparkSession.sparkContext.broadcast(forest)

    def explain(batch: np.ndarray) -> tuple:
        margins, attributions = bc_forest.value.explain(batch)
        top_indices = np.argsort(-np.abs(attributions), axis=1, kind="stable")[
            :, :n_reasons
        ]
        top_attributions = np.take_along_axis(attributions, top_indices, axis=1)
        return (
            margins,
            sigmoid(margins),
            attributions,
            top_indices.astype(np.int32),
            top_attributions,
        )

    output_ddl = """margin double, fraud_probability double, attributions array<double>,
                 top_features array<int>, top_attributions array<double>"""
    top_names = expr(
        f"transform(top_features, number -> {column_name_sql(forest.feature_names, 'number')})"
    )
    explained_df = map_vectors(
        df, explain, output_ddl, keep_inputs=keep_vectors
    ).withColumn("top_features", top_names)
    return explained_df.withColumn(
        "reasons", reason_shares(col("top_features"), col("top_attributions"))
    )


def mean_abs_attributions(forest: Forest) -> Column:
    """Return the aggregate column ``means``, an array of each feature's mean absolute attribution."""
    means_sql = fragments.typed_array(
        f"avg(abs(attributions[{i}]))" for i in range(len(forest.feature_names))
    )
    return expr(f"{means_sql} AS means")


def rank_features(summary_df: DataFrame, forest: Forest) -> DataFrame:
    """Explode ``means`` into one row per feature, with ``mean_abs_attribution`` and ``importance_rank``."""
    sorted_desc_sql = "sort_array(transform(means, (mean, number) -> struct(-mean AS lead, number, mean)))"
    return summary_df.selectExpr(
        "*", f"posexplode({sorted_desc_sql}) AS (place, entry)"
    ).selectExpr(
        "* EXCEPT (means, place, entry)",
        "place + 1 AS importance_rank",
        f"{column_name_sql(forest.feature_names, 'entry.number')} AS feature",
        "entry.mean AS mean_abs_attribution",
    )


def with_reconstruction_error(df: DataFrame, autoencoder: Network) -> DataFrame:
    """Replace ``features`` with ``recon_error``."""
    bc_autoencoder = df.sparkSession.sparkContext.broadcast(autoencoder)
    return map_vectors(
        df,
        lambda batch: [bc_autoencoder.value.reconstruction_errors(batch)],
        "recon_error double",
    )


def with_top_error_features(
    df: DataFrame, autoencoder: Network, n_reasons: int = N_REASONS
) -> DataFrame:
    """Replace ``features`` with arrays describing the features with the highest reconstruction error.

    The arrays are ``column_no``, ``actual_value``, ``expected_value`` and ``error_share_pct``. Ties are broken by
    feature order.
    """
    bc_autoencoder = df.sparkSession.sparkContext.broadcast(autoencoder)

    def explain(batch: np.ndarray) -> list[np.ndarray]:
        scaler = bc_autoencoder.value.scaler
        output = bc_autoencoder.value.predict(scaler(batch))
        errors = (output - scaler(batch)) ** 2
        top_indices = np.argsort(-errors, axis=1, kind="stable")[:, :n_reasons]
        details = (
            batch,
            scaler.mean + scaler.scale * output,
            100 * errors / errors.sum(axis=1, keepdims=True),
        )
        return [
            top_indices.astype(np.int32),
            *(np.take_along_axis(values, top_indices, axis=1) for values in details),
        ]

    output_ddl = """column_no array<int>, actual_value array<double>, expected_value array<double>,
                 error_share_pct array<double>"""
    return map_vectors(df, explain, output_ddl)


def with_sequence_probability(df: DataFrame, network: Network) -> DataFrame:
    """Replace ``history``, an array of feature vectors ordered oldest first, with ``fraud_probability``."""
    bc_network = df.sparkSession.sparkContext.broadcast(network)
    output_ddl = "fraud_probability double"
    return map_vectors(
        df,
        lambda batch: [bc_network.value.probabilities(batch)],
        output_ddl,
        [HISTORY_COLUMN],
    )
