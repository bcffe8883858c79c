"""Deterministic, exact-size sampling and splitting, independent of row order and partitioning.

Each operator computes a cutoff from the key columns alone, then compares every row against that cutoff.
The full rows are never sorted or shuffled.
"""

import math
from collections.abc import Callable, Mapping, Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, col, count, expr, lit, struct, when

from riskloom.functions.fragments import quoted
from riskloom.operators.joins import BYTES_PER_KEY, fits_broadcast
from riskloom.operators.ordering import top_n_per_group, with_row_index
from riskloom.operators.selection import order_statistics
from riskloom.runtime import get_parallelism
from riskloom.schema import ID, LABEL, TIME_ORDER

SEED = 42
COPIES_PER_LOT = 1 << 20
ROW_HASH = "_row_hash"

SplitSizes = Mapping[str, int]


def draw(seed: int, salt: str, key: str) -> str:
    """Return SQL for a pseudorandom 64-bit hash of ``key``. Distinct values of an integer key never collide."""
    return f"xxhash64('{salt}:{seed}', {key})"


def uniform(seed: int, salt: str, key: str) -> str:
    """Return SQL for a pseudorandom double in [0, 1) per key."""
    return f"shiftrightunsigned({draw(seed, salt, key)}, 11) / {1 << 53}"


def sample_exact(
    df: DataFrame, n: int, key: str | None = ID, seed: int = SEED
) -> DataFrame:
    """Sample exactly ``n`` rows without replacement, or return all rows if there are fewer.

    ``key`` must be a unique integer column. For tables without one, pass ``key=None``; each duplicate of a row
    is then a separate candidate for the sample.
    """
    if key is None:
        return sample_with_duplicates(df.withColumn(ROW_HASH, row_hash(df)), n, seed)
    hash_sql = draw(seed, "sample", key)
    _, (cutoff,) = order_statistics(
        df, [hash_sql], lambda sizes: [[n - 1] if 0 < n < sizes[0] else []]
    )
    if not cutoff:
        return df if n else df.limit(0)
    return df.filter(f"{hash_sql} <= {cutoff[0]}L")


def row_hash(df: DataFrame) -> Column:
    """Return a 64-bit hash of all columns. Includes a null mask because ``xxhash64`` skips nulls."""
    columns = list(map(quoted, df.columns))
    null_flags = ", ".join(f"{name} IS NULL" for name in columns)
    return expr(f"xxhash64({', '.join(columns)}, array({null_flags}))")


def sample_with_duplicates(hashed_df: DataFrame, n: int, seed: int = SEED) -> DataFrame:
    """Sample exactly ``n`` rows, or all if there are fewer, from a DataFrame that may contain duplicates.

    Expects ``row_hash`` in the ``ROW_HASH`` column, which is dropped from the result. Samples (hash, copy number)
    pairs, then fetches each selected row once and repeats it for every sampled copy.
    """
    batches_df = (
        hashed_df.groupBy(ROW_HASH)
        .count()
        .selectExpr("*", f"explode(sequence(1, count, {COPIES_PER_LOT})) AS first")
    )
    copy_numbers_sql = f"sequence(first, least(count, first + {COPIES_PER_LOT - 1}))"
    copies_df = batches_df.repartition(
        get_parallelism(hashed_df.sparkSession)
    ).selectExpr(ROW_HASH, f"explode({copy_numbers_sql}) AS copy_no")
    sampled_df = copies_df.orderBy(
        expr(draw(seed, "sample", f"{ROW_HASH}, copy_no"))
    ).limit(n)
    counts_df = sampled_df.groupBy(ROW_HASH).agg(count("*").alias("_n_wins"))
    matched_df = hashed_df.join(
        broadcast(counts_df) if fits_broadcast(2 * n * BYTES_PER_KEY) else counts_df,
        ROW_HASH,
    )
    deduplicated_df = top_n_per_group(matched_df, [ROW_HASH], ["_n_wins"], 1)
    return deduplicated_df.withColumn(
        "_n_wins", expr("explode(sequence(1, _n_wins))")
    ).drop(ROW_HASH, "_n_wins")


def allocate_class_quotas(class_sizes: Sequence[int], fraction: float) -> list[int]:
    """Allocate ``ceil(fraction * total)`` rows proportionally across classes by the largest remainder method."""
    total = sum(class_sizes)
    sample_size = math.ceil(Fraction(str(fraction)) * total)
    quotas, remainders = zip(
        *(divmod(sample_size * size, total or 1) for size in class_sizes)
    )
    round_up_indices = sorted(range(len(class_sizes)), key=lambda i: -remainders[i])[
        : sample_size - sum(quotas)
    ]
    return [quota + (i in round_up_indices) for i, quota in enumerate(quotas)]


def with_stratified_split(
    df: DataFrame, test_fraction: float = 0.2, key: str = ID, seed: int = SEED
) -> DataFrame:
    """Add ``data_split``: 'test' for a random fraction of each class and 'train' for the rest."""
    class_hashes = [
        f"IF({LABEL} = {label}, {draw(seed, 'split', key)}, NULL)" for label in (0, 1)
    ]
    _, cutoffs = order_statistics(
        df,
        class_hashes,
        lambda sizes: [
            [quota - 1] if quota else []
            for quota in allocate_class_quotas(sizes, test_fraction)
        ],
    )
    is_test_sql = " OR ".join(
        f"{hash_sql} <= {cutoff[0]}L"
        for hash_sql, cutoff in zip(class_hashes, cutoffs)
        if cutoff
    )
    return df.withColumn(
        "data_split", expr(f"IF({is_test_sql or 'false'}, 'test', 'train')")
    )


def compute_split_sizes(
    n: int, test_fraction: float = 0.2, validation_fraction: float = 0.1
) -> SplitSizes:
    """Return the row count of each split. ``validation_fraction`` applies to the non-test rows."""
    n_non_test = math.floor(n * (1 - Fraction(str(test_fraction))))
    n_train = math.floor(n_non_test * (1 - Fraction(str(validation_fraction))))
    return {
        "train": n_train,
        "validation": n_non_test - n_train,
        "test": n - n_non_test,
    }


def assign_split(sizes: SplitSizes, is_before: Callable[[int], Column]) -> Column:
    """Return each row's split name, given a predicate that checks whether the row precedes a position."""
    validation_end = sizes["train"] + sizes["validation"]
    return (
        when(is_before(sizes["train"]), "train")
        .when(is_before(validation_end), "validation")
        .otherwise("test")
    )


def split_chronologically(
    df: DataFrame,
    order: Sequence[str] = TIME_ORDER,
    test_fraction: float = 0.2,
    validation_fraction: float = 0.1,
) -> tuple[DataFrame, SplitSizes]:
    """Add ``data_split`` along the unique sort key ``order``; also return the sizes from ``compute_split_sizes``."""
    indexed_df, n_rows = with_row_index(df.select(*order), order)
    sizes = compute_split_sizes(n_rows, test_fraction, validation_fraction)
    boundaries_df = indexed_df.filter(
        col("position").isin(sizes["train"], sizes["train"] + sizes["validation"])
    )
    boundary_rows = {row.position: row for row in boundaries_df.collect()}

    def is_before(position: int) -> Column:
        if position not in boundary_rows:
            return lit(True)
        boundary_key = (
            lit(boundary_rows[position][name])
            .cast(df.schema[name].dataType)
            .alias(name)
            for name in order
        )
        return struct(*order) < struct(*boundary_key)

    return df.withColumn("data_split", assign_split(sizes, is_before)), sizes
