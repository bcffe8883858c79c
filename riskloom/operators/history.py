"""Bounded lookback windows, per card or across all payments.

A regular card is a single window partition. To avoid skew, a hot card or an unpartitioned window is indexed
by row and split into blocks, and each block gets a copy of the rows immediately before it.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql.functions import (
    array,
    array_compact,
    array_size,
    coalesce,
    col,
    expr,
    lag,
    lit,
    row_number,
    when,
)

from riskloom.operators.joins import find_hot_keys
from riskloom.operators.ordering import with_row_index
from riskloom.schema import CARD, FEATURES, TIME_ORDER

HISTORY_LENGTH = 5
BLOCK_ROWS = 2048


def with_lookback_columns(
    df: DataFrame,
    build_columns: Callable[[WindowSpec], dict[str, Column]],
    partition_by: str | None,
    order_by: Sequence[str],
    lookback: int,
) -> DataFrame:
    """Add window columns that read at most ``lookback`` preceding rows. Null keys form their own partition."""
    partition_cols = [partition_by] if partition_by else []
    if partition_by is None:
        blocks_df = _build_overlapping_blocks(df, order_by, lookback)
    elif hot_keys := find_hot_keys(df, partition_by):
        is_hot = coalesce(
            col(partition_by).isin([key for key in hot_keys if key is not None]),
            lit(False),
        )
        if None in hot_keys:
            is_hot |= col(partition_by).isNull()
        regular_df = df.filter(~is_hot).selectExpr(
            "*", "0L AS block_no", "false AS is_overlap"
        )
        blocks_df = regular_df.unionByName(
            _build_overlapping_blocks(
                df.filter(is_hot), [partition_by, *order_by], lookback
            )
        )
    else:
        return df.withColumns(
            build_columns(Window.partitionBy(partition_by).orderBy(*order_by))
        )
    window = Window.partitionBy(*partition_cols, "block_no").orderBy(*order_by)
    return (
        blocks_df.withColumns(build_columns(window))
        .filter("NOT is_overlap")
        .drop("block_no", "is_overlap")
    )


def _build_overlapping_blocks(
    df: DataFrame, order_by: Sequence[str], lookback: int
) -> DataFrame:
    first_block = f"flow_place DIV {BLOCK_ROWS}"
    last_block = f"(flow_place + {lookback}) DIV {BLOCK_ROWS}"
    indexed_df, _ = with_row_index(df, order_by, name="flow_place")
    exploded_df = indexed_df.selectExpr(
        "*", f"explode(sequence({first_block}, {last_block})) AS block_no"
    )
    return exploded_df.withColumn(
        "is_overlap", expr(f"block_no != {first_block}")
    ).drop("flow_place")


def with_history(
    df: DataFrame,
    columns: Mapping[str, str],
    partition_by: str | None = CARD,
    order_by: Sequence[str] = TIME_ORDER,
    length: int = HISTORY_LENGTH,
) -> DataFrame:
    """Add ``has_history`` and, per ``output: source`` pair in ``columns``, an array of lagged values, oldest first.

    The current row is excluded from its history. The arrays are null if fewer than ``length`` rows precede it.
    """

    def build_history_columns(window: WindowSpec) -> dict[str, Column]:
        has_history = row_number().over(window) > length
        return {"has_history": has_history} | {
            name: when(
                has_history,
                array(
                    *(
                        lag(source, offset).over(window)
                        for offset in range(length, 0, -1)
                    )
                ),
            )
            for name, source in columns.items()
        }

    return with_lookback_columns(
        df, build_history_columns, partition_by, order_by, length
    )


def with_card_history(
    df: DataFrame,
    columns: Mapping[str, str],
    order_by: Sequence[str] = TIME_ORDER,
    length: int = HISTORY_LENGTH,
) -> DataFrame:
    """Apply ``with_history`` per card. Payments with a null card are kept, but neither have nor appear in a history."""
    null_card_df = df.filter(col(CARD).isNull()).withColumn("has_history", lit(False))
    history_df = with_history(
        df.filter(col(CARD).isNotNull()), columns, CARD, order_by, length
    )
    return history_df.unionByName(null_card_df, allowMissingColumns=True)


def build_sequences(
    df: DataFrame,
    columns: Mapping[str, str],
    partition_by: str | None = CARD,
    order_by: Sequence[str] = TIME_ORDER,
    length: int = HISTORY_LENGTH,
) -> DataFrame:
    """Add history arrays and keep only rows with a full history. Rows with a null partition key are excluded."""
    non_null_df = df.filter(col(partition_by).isNotNull()) if partition_by else df
    return (
        with_history(non_null_df, columns, partition_by, order_by, length)
        .filter("has_history")
        .drop("has_history")
    )


def with_trailing_means(
    df: DataFrame,
    partition_by: str | None = None,
    order_by: Sequence[str] = TIME_ORDER,
    lookback: int = HISTORY_LENGTH,
) -> DataFrame:
    """Add ``feature_means`` over the current and up to ``lookback`` preceding vectors, and the count ``n_in_frame``."""
    offsets = range(lookback + 1)

    def build_frame_column(window: WindowSpec) -> dict[str, Column]:
        return {
            "frame": array_compact(
                array(*(lag(FEATURES, offset).over(window) for offset in offsets))
            )
        }

    sum_sql = " + ".join(f"coalesce(get(frame, {offset})[i], 0)" for offset in offsets)
    windowed_df = with_lookback_columns(
        df, build_frame_column, partition_by, order_by, lookback
    ).withColumn("n_in_frame", array_size("frame"))
    means = expr(f"transform({FEATURES}, (x, i) -> ({sum_sql}) / n_in_frame)")
    return windowed_df.withColumn("feature_means", means).drop("frame")
