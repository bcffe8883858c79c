"""Compute statistics for every column of a wide table in a single scan.

Columns are unpivoted into (column_no, value) rows, so the plan has one small aggregate regardless of table
width, and repeated values are combined map-side before the shuffle.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, count

from riskloom.functions import fragments
from riskloom.functions.fragments import quoted
from riskloom.operators.joins import attach_identity, suffix_overlapping_columns
from riskloom.operators.ordering import with_row_index
from riskloom.operators.selection import quantiles
from riskloom.runtime import create_local_df
from riskloom.schema import ID, NON_FEATURE_COLUMNS, UNKNOWN, text_columns

# Minimum fraction of non-null values for a column to be kept as a feature.
MIN_NON_NULL_RATIO = 0.5
# An 8-bit bitmask word has at most 256 distinct values to count, regardless of the number of rows.
BITS_PER_WORD = 8
# A KLL sketch of this size (Karnin et al. 2016) has a rank error of about 0.04%.
SKETCH_SIZE = 8192


def unpivot_numeric(
    df: DataFrame, columns: Sequence[str], keep_cols: Sequence[str] = ()
) -> DataFrame:
    """Unpivot numeric columns into (keep_cols..., column_no, value) rows, dropping nulls and NaNs."""
    values_sql = fragments.typed_array(
        f"CAST({quoted(name)} AS DOUBLE)" for name in columns
    )
    unpivoted_df = df.selectExpr(
        *keep_cols, f"posexplode({values_sql}) AS (column_no, value)"
    )
    return unpivoted_df.filter("value IS NOT NULL AND NOT isnan(value)")


def unpivot_categorical(
    df: DataFrame, columns: Sequence[str], keep_cols: Sequence[str] = ()
) -> DataFrame:
    """Unpivot string columns into (keep_cols..., column_no, category) rows, replacing nulls with 'unknown'."""
    values_sql = fragments.typed_array(
        (f"coalesce({quoted(name)}, '{UNKNOWN}')" for name in columns), "STRING"
    )
    return df.selectExpr(
        *keep_cols, f"posexplode({values_sql}) AS (column_no, category)"
    )


def column_name_sql(columns: Sequence[str], index_sql: str = "column_no") -> str:
    """Return a SQL expression that looks up the column name at the 0-based index ``index_sql``."""
    return (
        f"{fragments.typed_array(map(fragments.text, columns), 'STRING')}[{index_sql}]"
    )


def reindex_by_column_name(stats_df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Replace ``column_no`` with ``column_name``, adding a row of nulls for each column without statistics."""
    names_sql = fragments.typed_array(map(fragments.text, columns), "STRING")
    columns_df = stats_df.sparkSession.sql(
        f"SELECT posexplode({names_sql}) AS (column_no, column_name)"
    )
    return columns_df.join(stats_df, "column_no", "left").drop("column_no")


class ColumnCompleteness(NamedTuple):
    column_name: str
    column_kind: str
    n_rows: int
    n_present: int
    kept: bool


def _non_null_bitmask(
    df: DataFrame, output_col: str
) -> tuple[DataFrame, list[list[str]]]:
    """Return a DataFrame of the ID and a non-null bitmask (an array of words), and the columns each word covers."""
    exprs = {
        c: fragments.number(c) if dtype in ("float", "double") else quoted(c)
        for c, dtype in df.dtypes
    }
    chunks = [
        list(exprs)[start : start + BITS_PER_WORD]
        for start in range(0, len(exprs), BITS_PER_WORD)
    ]
    words = (
        " | ".join(
            f"IF({exprs[c]} IS NULL, 0, {1 << bit})" for bit, c in enumerate(chunk)
        )
        for chunk in chunks
    )
    return df.selectExpr(ID, f"{fragments.wide_array(words)} AS {output_col}"), chunks


def _compute_completeness(
    payments: DataFrame, identity: DataFrame, min_non_null_ratio: float
) -> list[ColumnCompleteness]:
    payments, identity = suffix_overlapping_columns(payments, identity)
    (left_df, left_chunks), (right_df, right_chunks) = _non_null_bitmask(
        payments, "own"
    ), _non_null_bitmask(identity, "joined")
    words_df = attach_identity(left_df, right_df).selectExpr(
        "posexplode(concat(own, nvl(joined, array()))) AS (word_no, word)"
    )
    chunks = left_chunks + right_chunks
    non_null_counts = dict.fromkeys(payments.columns + identity.columns, 0)
    for word_no, word, n_rows in words_df.groupBy("word_no", "word").count().collect():
        for bit, name in enumerate(chunks[word_no]):
            if word >> bit & 1 and (word_no < len(left_chunks) or name != ID):
                non_null_counts[name] += n_rows
    text_cols = {*text_columns(payments), *text_columns(identity)}
    return [
        ColumnCompleteness(
            name,
            "text" if name in text_cols else "numeric",
            non_null_counts[ID],
            n,
            n >= non_null_counts[ID] * min_non_null_ratio,
        )
        for name, n in non_null_counts.items()
    ]


def joined_completeness(
    payments: DataFrame,
    identity: DataFrame,
    min_non_null_ratio: float = MIN_NON_NULL_RATIO,
) -> DataFrame:
    """Return the ``ColumnCompleteness`` of each column of the identity join, joining only one bit per value."""
    schema = "column_name string, column_kind string, n_rows bigint, n_present bigint, kept boolean"
    return create_local_df(
        payments.sparkSession,
        _compute_completeness(payments, identity, min_non_null_ratio),
        schema,
    )


def select_dense_columns(
    payments: DataFrame,
    identity: DataFrame,
    min_non_null_ratio: float = MIN_NON_NULL_RATIO,
) -> list[str]:
    """Return the feature columns of the identity join that meet ``min_non_null_ratio``, in schema order."""
    completeness = _compute_completeness(payments, identity, min_non_null_ratio)
    return [
        column.column_name
        for column in completeness
        if column.kept and column.column_name not in NON_FEATURE_COLUMNS
    ]


def exact_medians(
    df: DataFrame, columns: Sequence[str]
) -> dict[str, tuple[int, float | None]]:
    """Return each column's non-null count and exact median. The median is None for a column with no values."""
    return dict(zip(columns, quantiles(df, [quoted(name) for name in columns], 0.5)))


def estimated_medians(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return (column_name, n_present, median_estimate) from a single scan, shuffling only mergeable sketches."""
    sketch_exprs = (
        f"kll_sketch_agg_double({fragments.number(name)}, {SKETCH_SIZE})"
        for name in columns
    )
    sketches_df = df.selectExpr(
        f"{fragments.typed_array(sketch_exprs, 'BINARY')} AS sketches"
    )
    return sketches_df.selectExpr(
        "posexplode(sketches) AS (column_no, sketch)"
    ).selectExpr(
        f"{column_name_sql(columns)} AS column_name",
        "kll_sketch_get_n_double(sketch) AS n_present",
        "IF(n_present > 0, kll_sketch_get_quantile_double(sketch, 0.5D), NULL) AS median_estimate",
    )


def category_codes(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Label-encode string columns as (column_name, category, code, n_rows) rows.

    ``code`` is the category's 0-based rank within its column, in code point order.
    """
    counts_df = (
        unpivot_categorical(df, columns)
        .groupBy("column_no", "category")
        .agg(count("*").alias("n_rows"))
    )
    ranked_df, _ = with_row_index(counts_df, ["column_no", "category"])
    offsets_df = broadcast(
        ranked_df.groupBy("column_no").agg(F.min("position").alias("first"))
    )
    return ranked_df.join(offsets_df, "column_no").selectExpr(
        f"{column_name_sql(columns)} AS column_name",
        "category",
        "int(position - first) AS code",
        "n_rows",
    )
