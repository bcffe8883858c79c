"""Strict, parallel reader for CSV files of unknown schema, with support for multiline quoted fields.

Spark's built-in reader can either split files or parse multiline fields, but not both, and it handles malformed
quoting by merging rows. This reader splits files into lines instead. A line with an odd number of quotes opens or
closes a multiline field, so pairing those lines in order identifies the few records that must be reassembled.
"""

import csv

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    concat_ws,
    count,
    count_if,
    expr,
    octet_length,
    row_number,
    sort_array,
    struct,
    when,
    xxhash64,
)

from riskloom.operators.joins import lookup_join
from riskloom.runtime import materialize
from riskloom.sources.csv_records import HeaderError, split_fields
from riskloom.sources.csv_tables import infer_types

MAX_RECORD_LINES = 100_000
BYTES_PER_ENTRY = 64


class MalformedCsvError(ValueError):
    """Raised when a record has an unclosed or stray quote, or the wrong number of fields."""


def _read_numbered_lines(spark: SparkSession, path: str) -> tuple[DataFrame, DataFrame]:
    """Return all lines as (path, line_no, line_text), and those with an odd quote count, zero-indexed by ``odd_no``."""
    lines_df = spark.read.text(path, lineSep="\n").selectExpr(
        "_metadata.file_path AS path",
        "_metadata.file_block_start AS start",
        "monotonically_increasing_id() AS serial",
        "value AS line_text",
        """(length(value) - length(replace(value, '"'))) % 2 = 1 AS is_odd""",
    )
    lines_df = materialize(lines_df).withColumn("split", xxhash64("path", "start"))
    split_counts_df = lines_df.groupBy("split", "path", "start").agg(
        count("*").alias("n_lines"),
        count_if("is_odd").alias("n_odd"),
        F.min("serial").alias("first"),
    )
    cumulative_window = Window.partitionBy("path").orderBy("start")
    offsets_df = split_counts_df.select(
        "split",
        (
            F.sum("n_lines").over(cumulative_window) - col("n_lines") - col("first") + 1
        ).alias("shift"),
        (F.sum("n_odd").over(cumulative_window) - col("n_odd")).alias("odd_before"),
    )
    offsets_df = materialize(offsets_df)
    joined_df = lookup_join(
        lines_df, offsets_df, "split", offsets_df.count() * BYTES_PER_ENTRY
    )
    numbered_df = joined_df.withColumn("line_no", col("serial") + col("shift"))
    odd_no = (
        col("odd_before")
        + row_number().over(Window.partitionBy("split").orderBy("serial"))
        - 1
    )
    odd_quote_lines_df = numbered_df.filter("is_odd").select(
        "path", "line_no", odd_no.alias("odd_no")
    )
    return numbered_df.select("path", "line_no", "line_text"), odd_quote_lines_df


def _raise_if_malformed(malformed_df: DataFrame, reason: str) -> None:
    if (
        first_row := malformed_df.select("path", "line_no")
        .orderBy("path", "line_no")
        .first()
    ):
        raise MalformedCsvError(
            f"line {first_row.line_no} of {first_row.path} {reason}"
        )


def _read_records(spark: SparkSession, path: str) -> DataFrame:
    """Return each non-empty record with its file path and starting line number."""
    lines_df, odd_quote_lines_df = _read_numbered_lines(spark, path)
    quote_pairs = odd_quote_lines_df.groupBy("path", expr("odd_no DIV 2 AS pair_no"))
    spans_df = materialize(
        quote_pairs.agg(
            F.min("line_no").alias("line_no"), F.max("line_no").alias("last")
        )
    )
    n_extra_lines = col("last") - col("line_no")
    _raise_if_malformed(
        spans_df.filter(~n_extra_lines.between(1, MAX_RECORD_LINES)),
        "has a stray quote, or one that is never closed",
    )

    span_lines_df = spans_df.selectExpr(
        "path", "line_no AS first", "explode(sequence(line_no, last)) AS line_no"
    )
    join_key = concat_ws(":", "line_no", "path").alias("place")
    n_bytes = (
        span_lines_df.agg(F.sum(octet_length("path") + BYTES_PER_ENTRY)).first()[0] or 0
    )
    joined_df = lookup_join(
        lines_df.select("*", join_key),
        span_lines_df.select(join_key, "first"),
        "place",
        n_bytes,
    )
    sorted_lines = sort_array(collect_list(struct("line_no", "line_text")))["line_text"]
    multiline_df = (
        joined_df.filter("first IS NOT NULL")
        .groupBy("path", "first")
        .agg(array_join(sorted_lines, "\n"))
    )
    records_df = (
        joined_df.filter("first IS NULL").select(*lines_df.columns).union(multiline_df)
    )
    return records_df.withColumn(
        "line_text", expr(r"trim(TRAILING '\r' FROM line_text)")
    ).filter("line_text != ''")


def read_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read a CSV file, or a directory of files with the same header, inferring column types from all rows.

    Rows are never dropped or repaired: a malformed record raises an error with its file path and line number.
    """
    records_df = materialize(_read_records(spark, path))
    headers_df = records_df.groupBy("path").agg(
        F.max(when(col("line_no") == 1, col("line_text"))).alias("header")
    )
    headers = [row.header for row in headers_df.select("header").distinct().take(2)]
    if len(headers) != 1 or not headers[0] or "\r" in headers[0]:
        raise HeaderError(
            f"every file of {path} must begin with the same header, and end its lines with a line feed"
        )
    column_names = next(csv.reader(headers))
    if len({name.lower() for name in column_names}) < len(column_names):
        raise HeaderError(f"the header of {path} names a column twice")

    temp_columns = [f"field_{index}" for index in range(len(column_names))]
    fields_df = split_fields(records_df.filter("line_no > 1"), temp_columns)
    _raise_if_malformed(
        fields_df.filter("NOT well_formed"),
        f"has a stray quote, or not the {len(column_names)} fields of the header",
    )
    column_types = {
        row.column_name: row.inferred_type
        for row in infer_types(fields_df, temp_columns).collect()
    }
    return fields_df.selectExpr(
        *(f"CAST({name} AS {column_types[name]})" for name in temp_columns)
    ).toDF(*column_names)
