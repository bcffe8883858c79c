"""CSV ingestion and export jobs for payments."""

from pyspark.sql import DataFrame, SparkSession

from riskloom.functions.fragments import quoted
from riskloom.runtime import run_concurrently, new_temp_path
from riskloom.schema import AMOUNT, CARD, ID, NON_FEATURE_COLUMNS
from riskloom.sources import csv_records, csv_tables
from riskloom.sources.tables import read_parallelized, read_table, write_table

EXPORT_COLUMNS = [field.name for field in csv_records.PAYMENT_EXPORT]


def ingest_folder(spark: SparkSession, landing_dir: str, out_dir: str) -> DataFrame:
    """Load a directory of CSV exports into the ``accepted`` and ``quarantine`` tables, overwriting both."""
    ingest_result = csv_records.ingest_lines(
        csv_records.read_lines(spark.read, landing_dir)
    )
    accepted_df, _ = run_concurrently(
        spark,
        lambda: write_table(ingest_result.accepted, f"{out_dir}/accepted"),
        lambda: write_table(ingest_result.rejected, f"{out_dir}/quarantine"),
    )
    return accepted_df


def csv_ingest(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Ingest the archived CSV exports into a typed table using the declared schema, quarantining invalid lines.

    The archived lines are written out as files and read as a landing directory. Returns the accepted records with
    their file name, including duplicates. Rejected lines go to a quarantine table, so an invalid line never affects
    other records. The job fails if a header does not match the declared schema.
    """
    landing_dir = new_temp_path(spark, "landing")
    csv_records.land_exports(read_table(spark, data_dir, "payment_csv"), landing_dir)
    return ingest_folder(spark, landing_dir, out_dir or new_temp_path(spark, "ingest"))


def csv_quarantine(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """List every rejected line with its location and first validation error, so that the sender can fix it.

    ``reason`` is 'malformed' for invalid quoting or a wrong field count, 'absent' for a missing required value, and
    'bad_value' for a value of the wrong type. For the last two, ``column_name`` is the leftmost field that failed
    validation.
    """
    validated_df = csv_records.validate(
        csv_records.filter_data_lines(read_parallelized(spark, data_dir, "payment_csv"))
    )
    rejected_df = validated_df.filter("reason IS NOT NULL")
    quarantine_df = rejected_df.select(
        "line_id", "file_name", "line_no", "reason", "column_name", "line_text"
    )
    return write_table(
        quarantine_df, f"{out_dir or new_temp_path(spark, 'validation')}/quarantine"
    )


def _load_well_formed_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    records_df = csv_records.filter_data_lines(
        read_parallelized(spark, data_dir, "payment_csv")
    )
    return csv_records.split_fields(records_df, EXPORT_COLUMNS).filter("well_formed")


def csv_infer_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each export column's type (bigint, double or string) from all well-formed records.

    Useful for drafting or checking a declared schema. Returns one row per header column with its counts of missing,
    numeric and non-numeric values. Integer columns with missing values are inferred as double, and any non-numeric
    value makes a column a string.
    """
    return csv_tables.infer_types(
        _load_well_formed_fields(spark, data_dir), EXPORT_COLUMNS
    )


def csv_coerce_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Coerce the feature fields of well-formed records to numbers, using 0 for missing or unparseable values.

    This is the lenient alternative to quarantine: every well-formed record is kept, keyed by ``line_id``.
    ``n_coerced`` counts the record's features that defaulted to 0.
    """
    feature_cols = [name for name in EXPORT_COLUMNS if name not in NON_FEATURE_COLUMNS]
    return csv_tables.coerce_numeric(
        _load_well_formed_fields(spark, data_dir).select("line_id", *feature_cols),
        feature_cols,
    )


def csv_export_roundtrip(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Export all payments to CSV and read them back to check the round trip.

    Returns the columns most sensitive to CSV serialization, plus ``n_null``, each row's null count over all columns.
    CSV has a single representation for missing values, so NaN and empty strings are read back as null.
    """
    payments = read_parallelized(spark, data_dir, "payments")
    path = f"{out_dir or new_temp_path(spark, 'export')}/payments_export.csv"
    csv_tables.write_csv(payments, path)
    null_checks = ", ".join(f"{quoted(name)} IS NULL" for name in payments.columns)
    return csv_tables.read_export(spark, path, payments.schema).selectExpr(
        ID,
        AMOUNT,
        CARD,
        "channel",
        "payer_domain",
        "gateway_score",
        "memo",
        f"size(array_remove(array({null_checks}), false)) AS n_null",
    )
