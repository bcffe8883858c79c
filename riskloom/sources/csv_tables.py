"""Lossless export and import of tables as CSV with a header, plus type inference and coercion for string columns."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, expr
from pyspark.sql.types import StructType

from riskloom.functions import fragments
from riskloom.functions.fragments import parse_bigint, parse_double, quoted

# Strings that represent a missing value in raw exports.
NULL_TOKENS = ("", "NA", "N/A", "NaN", "nan", "null", "NULL", "None")

# RFC 4180: embedded quotes are doubled, backslashes are literal, and whitespace is preserved.
CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Multiline CSV files are not splittable, so limit each file to a size that one task can read.
ROWS_PER_FILE = 500_000


def write_csv(df: DataFrame, path: str) -> None:
    """Overwrite the CSV directory at ``path``. Nulls, NaNs and empty strings are all written as empty fields."""
    select_exprs = [
        (
            f"nanvl({quoted(name)}, NULL) AS {quoted(name)}"
            if dtype in ("float", "double")
            else quoted(name)
        )
        for name, dtype in df.dtypes
    ]
    writer = df.selectExpr(*select_exprs).write.mode("overwrite")
    writer.options(
        **CSV_OPTIONS, emptyValue="", lineSep="\n", maxRecordsPerFile=ROWS_PER_FILE
    ).csv(path)


def read_export(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read the output of ``write_csv``. Only empty fields are null, and headers must match the schema."""
    strict_options = {
        "multiLine": True,
        "lineSep": "\n",
        "enforceSchema": False,
        "mode": "FAILFAST",
    }
    return spark.read.schema(schema).options(**CSV_OPTIONS, **strict_options).csv(path)


def null_if_missing_sql(value_sql: str) -> str:
    """Return SQL that replaces ``NULL_TOKENS`` in a string expression with null."""
    return f"IF({value_sql} IN ({', '.join(map(fragments.text, NULL_TOKENS))}), NULL, {value_sql})"


def infer_types(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count the null, numeric and non-numeric values in each string column, and infer its type.

    A single non-numeric value makes a column ``string``. Only integer columns with no nulls are ``bigint``.
    """
    values = df.selectExpr(
        f"posexplode({fragments.typed_array(map(quoted, columns), 'STRING')}) AS (column_no, field)"
    )
    counts = values.groupBy("column_no").agg(
        count("*").alias("n_rows"),
        count("field").alias("n_present"),
        count(expr(parse_double("field"))).alias("n_numeric"),
        count(expr(parse_bigint("field"))).alias("n_whole"),
    )
    header = df.sparkSession.sql(
        f"SELECT posexplode({fragments.typed_array(map(fragments.text, columns), 'STRING')}) AS (column_no, column_name)"
    )
    column_stats = header.join(counts, "column_no", "left").fillna(0)
    return column_stats.selectExpr(
        "column_name",
        "column_no",
        "n_rows - n_present AS n_absent",
        "n_numeric",
        "n_present - n_numeric AS n_text",
        """CASE WHEN n_present > n_numeric THEN 'string'
                WHEN n_rows > 0 AND n_whole = n_rows THEN 'bigint'
                ELSE 'double' END AS inferred_type""",
    )


def coerce_numeric(
    df: DataFrame, columns: Sequence[str], fill_value: float = 0.0
) -> DataFrame:
    """Cast string columns to double. Null or unparseable values become ``fill_value`` and count toward ``n_coerced``."""
    parsed_df = df.withColumns(
        {name: expr(parse_double(quoted(name))) for name in columns}
    )
    n_coerced = expr(" + ".join(f"int({quoted(name)} IS NULL)" for name in columns))
    return parsed_df.withColumns(
        {"n_coerced": n_coerced}
        | {name: expr(fragments.number(name, fill_value)) for name in columns}
    )
