"""Jobs that join, profile and preprocess raw payments."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from riskloom.functions import fragments
from riskloom.functions.payments import DERIVED_FEATURES
from riskloom.operators import columns, profiling
from riskloom.operators.cards import CardMeans
from riskloom.operators.joins import attach_identity, suffix_overlapping_columns
from riskloom.operators.preparation import REQUIRED_COLUMNS, Preparation
from riskloom.operators.sampling import ROW_HASH, row_hash, sample_with_duplicates
from riskloom.operators.versions import current_versions
from riskloom.runtime import (
    run_concurrently,
    create_local_df,
    materialize,
    new_temp_path,
)
from riskloom.schema import (
    AMOUNT,
    CARD,
    ID,
    LABEL,
    NON_FEATURE_COLUMNS,
    numeric_columns,
    require_columns,
    text_columns,
)
from riskloom.sources import files
from riskloom.sources.csv_tables import write_csv
from riskloom.sources.tables import (
    read_parallelized,
    read_table,
    ensure_parallelism,
    write_table,
)

SAMPLE_ROWS = 10_000


def _join_without_sparse_columns(
    payments: DataFrame, identity: DataFrame
) -> tuple[DataFrame, list[str]]:
    """Join payments to identity without the sparse columns; return the result and the retained feature names."""
    require_columns(payments, REQUIRED_COLUMNS, "preparation")
    dense_cols = columns.select_dense_columns(payments, identity)
    selected_cols = {*REQUIRED_COLUMNS, *dense_cols}
    payments, identity = (
        df.drop(*set(df.columns) - selected_cols)
        for df in suffix_overlapping_columns(payments, identity)
    )
    return attach_identity(ensure_parallelism(payments), identity), dense_cols


def fit_preparation(
    payments: DataFrame, identity: DataFrame
) -> tuple[Preparation, DataFrame]:
    """Materialize the join of the dense columns once and fit on it; return the ``Preparation`` and the joined table."""
    joined_df, dense_cols = _join_without_sparse_columns(payments, identity)
    joined_df = write_table(joined_df, new_temp_path(payments.sparkSession, "joined"))
    return Preparation.fit(joined_df, dense_cols), joined_df


def prepare(
    payments: DataFrame, identity: DataFrame, out_dir: str
) -> tuple[Preparation, DataFrame, DataFrame]:
    """Write ``processed`` as Parquet and CSV, a ``sample`` of it, the fitted ``state`` and a report.

    Returns the fitted ``Preparation``, the materialized join and the processed table.
    """
    spark = payments.sparkSession
    joined_df, dense_cols = _join_without_sparse_columns(payments, identity)
    # Store the row hash as a column so that selecting the sample only needs to scan that column.
    hashed_df = write_table(
        joined_df.withColumn(ROW_HASH, row_hash(joined_df)),
        new_temp_path(spark, "joined"),
    )
    joined_df = hashed_df.drop(ROW_HASH)
    preparation, sample_df, class_stats, *input_shapes = run_concurrently(
        spark,
        lambda: Preparation.fit(joined_df, dense_cols),
        lambda: materialize(sample_with_duplicates(hashed_df, SAMPLE_ROWS)),
        lambda: profiling.class_balance(joined_df).collect(),
        lambda: profiling.table_shape(payments),
        lambda: profiling.table_shape(identity),
    )

    def write_processed() -> DataFrame:
        stored_df = write_table(
            preparation.transform(joined_df), f"{out_dir}/processed"
        )
        write_csv(stored_df, f"{out_dir}/processed.csv")
        return stored_df

    # The transform is row-wise, so transforming a sample of the join yields a sample of the processed table.
    processed_df, _, _ = run_concurrently(
        spark,
        write_processed,
        lambda: write_table(preparation.transform(sample_df), f"{out_dir}/sample"),
        lambda: preparation.save(f"{out_dir}/state"),
    )
    n_rows = sum(row.n_payments for row in class_stats)
    column_counts = {
        "joined": len(payments.columns) + len(identity.columns) - 1,
        "without_sparse_columns": len(NON_FEATURE_COLUMNS) + len(preparation.kept),
        "processed": len(processed_df.columns),
    }
    shapes = dict(zip(("payments", "identity"), input_shapes))
    shapes |= {
        stage: {"n_rows": n_rows, "n_columns": n_columns}
        for stage, n_columns in column_counts.items()
    }
    files.write_report(
        spark,
        out_dir,
        {"shapes": shapes, "classes": [row.asDict() for row in class_stats]},
    )
    return preparation, joined_df, processed_df


def _with_feature_array(processed_df: DataFrame, preparation: Preparation) -> DataFrame:
    """Pack the retained columns into one array, so the output schema is fixed whichever columns are retained."""
    feature_array = fragments.typed_array(
        f"double({fragments.quoted(name)})" for name in preparation.kept
    )
    return processed_df.selectExpr(
        *NON_FEATURE_COLUMNS, f"{feature_array} AS kept_values", *DERIVED_FEATURES
    )


def prepare_payments(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Build the processed table: join identity, drop sparse columns, impute, derive features and encode categories.

    All models are trained on this table. A payment appears once per matching identity row, or once if unmatched.
    Columns with more than half their values missing are dropped; numeric columns are imputed with their median and
    string columns with 'unknown'. The stored table has named columns, while the returned DataFrame packs the
    retained ones into ``kept_values``.
    """
    payments = read_table(spark, data_dir, "payments")
    identity = read_table(spark, data_dir, "payment_identity")
    preparation, _, processed_df = prepare(
        payments, identity, out_dir or new_temp_path(spark, "prepared")
    )
    return _with_feature_array(processed_df, preparation)


def prepare_feed_with_saved_state(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Fit and save the preparation state on historical payments, then reload it to transform the current feed.

    New payments must be encoded exactly like the training rows, so nothing is fitted on the feed. Unseen categories
    get the first unused code, and an unseen card falls back to the global mean amount. The output schema matches
    ``prepare_payments``; the label may be null.
    """
    out_dir = out_dir or new_temp_path(spark, "prepared-feed")
    identity = read_table(spark, data_dir, "payment_identity")
    fitted_preparation, _ = fit_preparation(
        read_table(spark, data_dir, "payments"), identity
    )
    fitted_preparation.save(f"{out_dir}/state")

    preparation = Preparation.load(spark, f"{out_dir}/state")
    feed_df = attach_identity(
        current_versions(read_parallelized(spark, data_dir, "payment_feed")), identity
    )
    return _with_feature_array(
        write_table(preparation.transform(feed_df), f"{out_dir}/prepared_feed"),
        preparation,
    )


def join_identity(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Left join payments to their device and identity attributes, write the result and return the main columns.

    Every payment is kept, and one with several identity rows appears once per match. ``has_identity`` distinguishes
    an unmatched payment from one whose matching row is empty. Column names present on both sides get the suffix
    ``_x`` for payments and ``_y`` for identity.
    """
    payments = read_parallelized(spark, data_dir, "payments")
    identity = read_table(spark, data_dir, "payment_identity")
    joined_df = attach_identity(payments, identity, indicator="has_identity")
    stored_df = write_table(
        joined_df, f"{out_dir or new_temp_path(spark, 'identity')}/joined"
    )
    identity_cols = "device", "device_info", "region_code_y", "id_score", "user_agent"
    return stored_df.select(
        ID, LABEL, AMOUNT, "region_code_x", "has_identity", *identity_cols
    )


def identity_join_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit the identity join for unmatched payments, fan-out, conflicting rows and orphans.

    Duplicate join keys in identity silently give a payment extra weight in training, so run this first. Returns
    counts per ``match_kind``: 'none', 'single', 'repeated' (exact duplicates), 'conflicting' (differing rows) and
    'orphan' (no matching payment).
    """
    payments = read_table(spark, data_dir, "payments")
    identity = read_table(spark, data_dir, "payment_identity")
    return profiling.identity_matches(payments, identity)


def sparse_column_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each joined column's type, its completeness, and whether preparation retains it.

    Completeness is measured after the identity join, where all identity columns are null for an unmatched payment.
    Only null and NaN count as missing, and a column that is exactly 50% complete is retained.
    """
    payments = read_table(spark, data_dir, "payments")
    identity = read_table(spark, data_dir, "payment_identity")
    return columns.joined_completeness(payments, identity)


def column_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each numeric column's missing value count and the exact median used for imputation.

    Returns one row per column, excluding the id and the label. For an even count the two middle values are
    averaged, and a column with no values has a null median.
    """
    payments = read_table(spark, data_dir, "payments")
    numeric_cols = numeric_columns(payments, (ID, LABEL))
    medians, n_rows = run_concurrently(
        spark, lambda: columns.exact_medians(payments, numeric_cols), payments.count
    )
    rows = [
        (name, n_rows - n_present, median)
        for name, (n_present, median) in medians.items()
    ]
    return create_local_df(
        spark, rows, "column_name string, n_missing bigint, median_value double"
    )


def approx_column_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate each numeric column's median in a single scan, with a rank error of at most 0.1%.

    Use this when the multiple scans of ``column_medians`` are too expensive. ``n_present`` is still exact.
    """
    payments = read_table(spark, data_dir, "payments")
    return columns.estimated_medians(payments, numeric_columns(payments, (ID, LABEL)))


def category_dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the label encoding dictionaries that map each string column's values to integer codes.

    Returns one row per column and value, with its frequency. Codes start at 0 and follow code point order. Values
    are not trimmed or case-folded, and null maps to the same entry as 'unknown'.
    """
    payments = read_table(spark, data_dir, "payments")
    return columns.category_codes(payments, text_columns(payments))


def amount_vs_card_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each payment's deviation from its card's mean amount, or null if the card is missing.

    An amount that is unusual for its card is a stronger signal than the amount alone. The mean covers all of the
    card's payments, including the current one and later ones.
    """
    payments = read_table(spark, data_dir, "payments").select(ID, CARD, AMOUNT)
    deviation = col(AMOUNT) - col("card_mean")
    return (
        CardMeans.fit(payments)
        .attach(payments)
        .select(ID, CARD, "card_mean", deviation.alias("amt_vs_mean"))
    )
