"""Global row indices and running totals, computed without a window over a whole table or group.

Rows are range-partitioned and sorted. Each partition is indexed or summed independently, then offset by the totals
of the preceding partitions, which come from a table with one row per partition and group.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, expr, row_number, struct

from riskloom.runtime import create_local_df, materialize

SortOrder = Sequence[str | Column]


def _range_partition_and_sort(df: DataFrame, order_by: SortOrder) -> DataFrame:
    """Range-partition and sort ``df``. Boundaries are sampled, so the result is materialized to keep rereads stable."""
    sorted_df = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    return materialize(
        sorted_df.selectExpr(
            "*",
            "spark_partition_id() AS range_no",
            "monotonically_increasing_id() AS range_place",
        )
    )


def with_row_index(
    df: DataFrame, order_by: SortOrder, name: str = "position"
) -> tuple[DataFrame, int]:
    """Return ``df`` with a 0-based index in ``order_by`` order, and the row count. The result is cheap to reread."""
    sorted_df = _range_partition_and_sort(df, order_by)
    offsets, n_rows = [], 0
    for partition_id, min_id, size in sorted(
        sorted_df.groupBy("range_no").agg(F.min("range_place"), count("*")).collect()
    ):
        offsets.append((partition_id, n_rows - min_id))
        n_rows += size
    offsets_df = broadcast(
        create_local_df(df.sparkSession, offsets, "range_no int, range_shift bigint")
    )
    indexed = sorted_df.join(offsets_df, "range_no").withColumn(
        name, expr("range_place + range_shift")
    )
    return indexed.drop("range_no", "range_place", "range_shift"), n_rows


def with_running_totals(
    df: DataFrame, order_by: SortOrder, measures: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Add ``running_<m>`` (including the current row) and ``total_<m>`` for each measure, per group.

    ``order_by`` must be unique within a group, as it is for counts per distinct value.
    """
    sorted_df = _range_partition_and_sort(df, [*by, *order_by])
    # A struct join key makes the join null-safe for null group values.
    group_window = Window.partitionBy(*by)
    range_key = struct("range_no", *by) if by else col("range_no")
    partition_sums = sorted_df.groupBy(*by, "range_no").agg(
        *(F.sum(m).alias(m) for m in measures)
    )
    offsets = partition_sums.select(
        range_key.alias("range_key"),
        *(
            (F.sum(m).over(group_window.orderBy("range_no")) - col(m)).alias(
                f"before_{m}"
            )
            for m in measures
        ),
        *(F.sum(m).over(group_window).alias(f"total_{m}") for m in measures),
    )
    running_window = (
        Window.partitionBy("range_key")
        .orderBy("range_place")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        sorted_df.withColumn("range_key", range_key)
        .withColumns({f"running_{m}": F.sum(m).over(running_window) for m in measures})
        .join(offsets, "range_key")
        .withColumns(
            {f"running_{m}": expr(f"running_{m} + before_{m}") for m in measures}
        )
        .drop(
            "range_key", "range_no", "range_place", *(f"before_{m}" for m in measures)
        )
    )


def top_n_per_group(
    df: DataFrame,
    by: SortOrder,
    order_by: SortOrder,
    n: int,
    rank_col: str | None = None,
) -> DataFrame:
    """Return the first ``n`` rows of each group, with a 1-based rank in ``rank_col`` if given.

    Spark applies the limit per partition before the shuffle, so no single task receives all of a large group.
    """
    ranked = df.withColumn(
        "group_rank", row_number().over(Window.partitionBy(*by).orderBy(*order_by))
    )
    top_n = ranked.filter(f"group_rank <= {n}")
    return (
        top_n.withColumnRenamed("group_rank", rank_col)
        if rank_col
        else top_n.drop("group_rank")
    )
