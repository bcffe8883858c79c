"""Read named tables from a data directory and write job output tables."""

from urllib.parse import unquote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from riskloom.runtime import new_temp_path
from riskloom.schema import AMOUNT, ID, LABEL, TIME, MissingInputError
from riskloom.sources import files
from riskloom.sources.csv_raw import read_csv

# Common aliases for the core columns in raw CSV exports.
CSV_COLUMN_ALIASES = {
    "TransactionID": ID,
    "isFraud": LABEL,
    "TransactionDT": TIME,
    "TransactionAmt": AMOUNT,
}

FORMATS = (".parquet", ".csv")
MAX_MODEL_ROWS = 1_000_000
MIN_SPLIT_BYTES = 4 << 20


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``<name>.parquet``, falling back to ``<name>.csv``; either may be a file or a directory.

    A name that already has one of these extensions is used as is, and may be a full path. CSV schemas are inferred
    from all rows, and the data is converted to Parquet once so that later scans benefit from column pruning.
    """
    base_path = name if name.startswith("/") or "://" in name else f"{folder}/{name}"
    paths = (
        [base_path]
        if base_path.endswith(FORMATS)
        else [base_path + extension for extension in FORMATS]
    )
    path = next((path for path in paths if files.exists(spark, path)), None)
    if path is None:
        raise MissingInputError(f"found no table at {' or '.join(paths)}")
    if path.endswith(".parquet"):
        return spark.read.parquet(path)
    return write_table(
        read_csv(spark, path).withColumnsRenamed(CSV_COLUMN_ALIASES),
        new_temp_path(spark, "typed"),
    )


def ensure_parallelism(df: DataFrame) -> DataFrame:
    """Repartition a freshly read table for expensive per-row work, but only if it is too small to use all cores."""
    spark = df.sparkSession
    input_files = df.inputFiles()
    cores = spark.sparkContext.defaultParallelism
    if (
        len(input_files) >= cores
        or sum(files.size(spark, unquote(uri)) for uri in input_files)
        >= cores * MIN_SPLIT_BYTES
    ):
        return df
    return df.repartition(cores, ID) if ID in df.columns else df.repartition(cores)


def read_parallelized(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a table with ``read_table`` and apply ``ensure_parallelism``."""
    return ensure_parallelism(read_table(spark, folder, name))


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Overwrite the Parquet table at ``path`` and return a DataFrame that reads it back."""
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def collect_model(params_df: DataFrame) -> pa.Table:
    """Collect model parameters to the driver, raising an error if the table is too large to send to every task."""
    table = params_df.coalesce(1).limit(MAX_MODEL_ROWS + 1).toArrow()
    if table.num_rows > MAX_MODEL_ROWS:
        raise ValueError(f"a model table may have at most {MAX_MODEL_ROWS:,} rows")
    return table
