"""Jobs that build model input from payments: vectors, scalers, samples, splits, synthetic frauds and sequences."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from riskloom.models.saved import SavedModels
from riskloom.models.scoring import HISTORY_COLUMN
from riskloom.operators import history, sampling
from riskloom.operators.columns import column_name_sql
from riskloom.operators.near_neighbours import approximate_neighbours
from riskloom.operators.neighbours import nearest_neighbours
from riskloom.operators.ordering import with_row_index
from riskloom.operators.oversampling import oversample
from riskloom.operators.scaling import Scaler, feature_moments, assemble_features
from riskloom.operators.versions import current_versions
from riskloom.plans.preparing import SAMPLE_ROWS
from riskloom.runtime import new_temp_path
from riskloom.schema import (
    AMOUNT,
    CARD,
    FEATURES,
    ID,
    LABEL,
    NON_FEATURE_COLUMNS,
    TIME,
    TIME_ORDER,
    numeric_columns,
)
from riskloom.sources.tables import read_table, write_table


def model_input_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert raw payments into the ordered feature vectors that the saved models expect.

    Returns each payment's id, label and ``features``. Missing values are imputed with the saved fill values and
    strings are encoded by their saved category index, so no element is null. Raises an error naming any missing
    required column.
    """
    models = SavedModels.load(spark, data_dir)
    return models.vectors(models.payments, ID, LABEL)


def feed_input_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit the feed against the saved feature list for missing values, unseen categories and feature drift.

    Scoring silently accepts bad input, so use this job to detect it. Returns one row per feature, computed over the
    latest version of each feed payment. A ``mean_standardized`` far from 0 means that the feature has drifted since
    training.
    """
    models = SavedModels.load(spark, data_dir)
    return models.features.audit(
        current_versions(read_table(spark, data_dir, "payment_feed")), models.cards
    )


def _load_numeric_vectors(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, list[str]]:
    payments_df = read_table(spark, data_dir, "payments")
    feature_names = numeric_columns(payments_df, NON_FEATURE_COLUMNS)
    return (
        payments_df.select(ID, LABEL, assemble_features(feature_names)),
        feature_names,
    )


def scaler_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit both scalers: on legitimate payments for anomaly detection, and on all payments for sequences.

    Returns one row per population ('legit' or 'all') and numeric feature, with the mean and population standard
    deviation. Missing values are treated as 0, and constant features get a scale of 1 to avoid division by zero.
    """
    vectors_df, feature_names = _load_numeric_vectors(spark, data_dir)
    moments_df = feature_moments(vectors_df, {"legit": f"{LABEL} = 0", "all": "true"})
    return moments_df.selectExpr(
        "population",
        f"{column_name_sql(feature_names)} AS feature",
        "mean_value",
        "scale_value",
    )


def standardize_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardise every payment's numeric features using statistics from legitimate payments.

    Fraud is excluded from the statistics so that it shows up as anomalous. ``standardized`` follows the table's
    column order, and is null if there are no legitimate payments.
    """
    vectors_df, _ = _load_numeric_vectors(spark, data_dir)
    scaler = Scaler.fit(vectors_df.filter(f"{LABEL} = 0"))
    standardized = scaler.column() if scaler else lit(None).cast("array<double>")
    return vectors_df.select(ID, LABEL, standardized.alias("standardized"))


def sample_payments(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write a reproducible random sample of exactly 10,000 payments, or all if there are fewer.

    Intended for exploration on a small machine. Sampling is uniform and depends only on the payment ids and the
    seed. Writes all columns and returns the main ones.
    """
    sample_df = sampling.sample_exact(
        read_table(spark, data_dir, "payments"), SAMPLE_ROWS
    )
    written_df = write_table(
        sample_df.hint("rebalance"),
        f"{out_dir or new_temp_path(spark, 'sampled')}/sample",
    )
    return written_df.select(ID, LABEL, TIME, AMOUNT, CARD)


def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Randomly split payments into 80% training and 20% test rows, preserving class proportions exactly.

    Fraud is so rare that an unstratified split could underrepresent it in the test set. Returns each payment's
    ``data_split``, which does not depend on row order or file layout.
    """
    return sampling.with_stratified_split(
        read_table(spark, data_dir, "payments").select(ID, LABEL)
    )


def ordered_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index payments chronologically and split them into training, validation and test sets.

    Intended for out-of-time evaluation. The last 20% of rows are 'test', and the last 10% of the remainder are
    'validation'. ``row_position`` is 0-based, with timestamp ties broken by id.
    """
    payments_df = read_table(spark, data_dir, "payments").select(*TIME_ORDER)
    indexed_df, n_rows = with_row_index(payments_df, TIME_ORDER, name="row_position")
    data_split = sampling.assign_split(
        sampling.compute_split_sizes(n_rows),
        lambda boundary: col("row_position") < boundary,
    )
    return indexed_df.select(ID, "row_position", data_split.alias("data_split"))


def _load_fraud_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    models = SavedModels.load(spark, data_dir)
    return models.vectors(models.payments.filter(f"{LABEL} = 1"), ID)


def fraud_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each fraud's exact five nearest neighbours among the other frauds.

    Returns one row per fraud and ``neighbour_rank``, with the Euclidean distance between the unscaled feature
    vectors. Ties go to the smaller id, and a duplicate charge is a neighbour at distance 0.
    """
    return nearest_neighbours(_load_fraud_vectors(spark, data_dir))


def approx_fraud_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find five approximate nearest neighbours per fraud, in linear-time passes until sampled recall reaches 90%.

    Returns the same schema as ``fraud_neighbours``. Every fraud, including outliers, gets five rows with exact
    distances, but a returned neighbour may occasionally fall outside its true five nearest.
    """
    return approximate_neighbours(_load_fraud_vectors(spark, data_dir))


def oversample_fraud(spark: SparkSession, data_dir: str) -> DataFrame:
    """Oversample the fraud class by interpolating synthetic frauds between real ones (SMOTE).

    Returns every real payment, plus enough synthetic ones to reach one fraud per ten legitimate payments.
    Synthetic rows have no id; ``base_id``, ``neighbour_id`` and ``gap`` record their lineage.
    """
    return oversample(model_input_vectors(spark, data_dir))


def _build_sequence_examples(
    spark: SparkSession, data_dir: str, out_dir: str | None, by: str | None
) -> DataFrame:
    key_columns = [ID, by, LABEL] if by else [ID, LABEL]
    models = SavedModels.load(spark, data_dir)
    vectors_df = models.vectors(models.payments, *key_columns, TIME, AMOUNT)
    history_columns = {
        "history_ids": ID,
        "history_amounts": AMOUNT,
        HISTORY_COLUMN: FEATURES,
    }
    examples_df = history.build_sequences(vectors_df, history_columns, by).select(
        *key_columns, *history_columns
    )
    return write_table(
        examples_df, f"{out_dir or new_temp_path(spark, 'sequences')}/examples"
    ).drop(HISTORY_COLUMN)


def card_sequences(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write examples that pair each payment's label with the previous five payments on the same card.

    The written examples contain full feature vectors; the result has the history's ids and amounts, oldest first.
    A card's first five payments and payments without a card produce no examples.
    """
    return _build_sequence_examples(spark, data_dir, out_dir, by=CARD)


def global_sequences(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write examples that pair each payment's label with the previous five payments across all cards.

    Captures cross-card patterns, such as a burst of fraud. As in ``card_sequences``, full vectors are written, ids
    and amounts are returned, and a payment is excluded from its own history.
    """
    return _build_sequence_examples(spark, data_dir, out_dir, by=None)


def trailing_feature_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each standardised feature's rolling mean over a payment and the previous five across all cards.

    Returns each payment's ``feature_means`` in the order of the saved feature list. ``n_in_frame`` is 6, except for
    the first five payments.
    """
    models = SavedModels.load(spark, data_dir)
    vectors_df = models.vectors(models.payments, *TIME_ORDER)
    standardized_df = vectors_df.withColumn(
        FEATURES, models.features.sequence_scaler.column()
    )
    return history.with_trailing_means(standardized_df).select(
        ID, "n_in_frame", "feature_means"
    )
