"""Skew-resistant equi-joins for data where one key holds a large share of the rows."""

import math

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    desc,
    lit,
    pmod,
    spark_partition_id,
    xxhash64,
)

from riskloom.functions.fragments import quoted
from riskloom.runtime import create_local_df, materialize, get_parallelism
from riskloom.schema import ID, require_columns, text_columns

MAX_BROADCAST_BYTES = 64 << 20
# Target hash table size per task. Hash tables cannot spill, so each must fit on a small executor.
HASH_TABLE_BYTES = 16 << 20
# A hash table may exceed the target by this factor if that avoids a sort-based shuffle of the probe side.
HASH_TABLE_OVERHEAD_FACTOR = 4
BYTES_PER_KEY = 16
# Per-row hash table overhead, excluding the values.
BYTES_PER_ENTRY = 48
HOT_KEY_ROWS = 20_000
MAX_HOT_KEYS = 100_000
# Expected number of sampled rows for a key with HOT_KEY_ROWS rows during hot key detection.
SAMPLES_PER_HOT_KEY = 50


def fits_broadcast(n_bytes: int) -> bool:
    return n_bytes <= MAX_BROADCAST_BYTES


def estimate_hash_table_bytes(df: DataFrame) -> int:
    """Estimate the size of ``df`` as a hash table. Spark uses the compressed file size, which can be far smaller."""
    string_lengths = (
        f"coalesce(octet_length({quoted(name)}), 0)" for name in text_columns(df)
    )
    row_bytes = " + ".join(
        [f"{BYTES_PER_ENTRY + 8 * len(df.columns)}L", *string_lengths]
    )
    return df.selectExpr(f"coalesce(sum({row_bytes}), 0)").first()[0]


def hash_join(
    df: DataFrame, table: DataFrame, on: list[str], table_bytes: int
) -> DataFrame:
    """Left-join with enough partitions for ``table`` to fit in memory, so that ``df`` is not sorted or spilled.

    Spark writes shuffle files directly only up to the bypass merge threshold. Above it, rows are buffered in memory
    and spilled, which writes wide rows twice. The partition count is capped at the threshold if the hash tables fit.
    """
    spark = df.sparkSession
    required_partitions = math.ceil(table_bytes / HASH_TABLE_BYTES)
    if required_partitions > 1:
        n_partitions = max(required_partitions, get_parallelism(spark))
        bypass_threshold = int(
            spark.conf.get("spark.shuffle.sort.bypassMergeThreshold", "200")
        )
        if (
            max(
                required_partitions / HASH_TABLE_OVERHEAD_FACTOR,
                spark.sparkContext.defaultParallelism,
            )
            <= bypass_threshold
        ):
            n_partitions = min(n_partitions, bypass_threshold)
        df = df.repartition(n_partitions, *on)
        table = table.repartition(n_partitions, *on)
    return df.join(table.hint("shuffle_hash"), on, "left")


def distinct_join_keys(df: DataFrame, key: str) -> DataFrame:
    """Return the distinct values of an integer key, for filtering a much larger table.

    Adds a broadcast hint if the keys are small enough. Without it, Spark would choose a broadcast join only after
    shuffling the large table.
    """
    keys = materialize(df.select(key).distinct())
    return broadcast(keys) if fits_broadcast(keys.count() * BYTES_PER_KEY) else keys


def find_hot_keys(df: DataFrame, key: str) -> dict:
    """Map each value of ``key`` that is too frequent for one task to its number of salt buckets.

    Counts are estimated from a sample. They affect only partitioning, never results.
    """
    fraction = min(1.0, SAMPLES_PER_HOT_KEY / HOT_KEY_ROWS)
    sample = df.select(key).sample(fraction, seed=1)
    return hot_keys_from_counts(sample.groupBy(key).agg(count("*") / fraction))


def hot_keys_from_counts(counts: DataFrame) -> dict:
    """Like ``find_hot_keys``, but from a DataFrame of row counts per key."""
    hot_counts = counts.toDF("key", "n_rows").filter(col("n_rows") > HOT_KEY_ROWS)
    top_keys = hot_counts.orderBy(desc("n_rows")).limit(MAX_HOT_KEYS)
    max_salts = get_parallelism(counts.sparkSession)
    return {
        value: min(math.ceil(n_rows / HOT_KEY_ROWS), max_salts)
        for value, n_rows in top_keys.collect()
    }


def _with_salt_count(df: DataFrame, key: str, hot_keys: dict) -> DataFrame:
    """Add ``n_shares``, the number of salt buckets for a hot key and null for any other key."""
    schema = f"busy_key {df.schema[key].dataType.simpleString()}, n_shares int"
    salt_counts = broadcast(
        create_local_df(df.sparkSession, list(hot_keys.items()), schema)
    )
    return df.join(salt_counts, col(key).eqNullSafe(col("busy_key")), "left").drop(
        "busy_key"
    )


def _add_salt(
    df: DataFrame, key: str, hot_keys: dict, name: str = "share_no"
) -> DataFrame:
    """Salt hot key rows by input partition ID, which also spreads out exact duplicates.

    Streams are salted by row hash instead: their duplicates are reduced upstream, and a batch may be a single file.
    """
    salt_source = xxhash64("*") if df.isStreaming else spark_partition_id()
    salt = coalesce(pmod(salt_source, "n_shares"), lit(0)).cast("int")
    return _with_salt_count(df, key, hot_keys).withColumn(name, salt).drop("n_shares")


def _replicate_per_salt(
    df: DataFrame, key: str, hot_keys: dict, name: str = "share_no"
) -> DataFrame:
    """Replicate each hot key row once per salt bucket."""
    return _with_salt_count(df, key, hot_keys).selectExpr(
        "*", f"explode(sequence(0, coalesce(n_shares, 1) - 1)) AS {name}"
    )


def lookup_join(
    df: DataFrame,
    table: DataFrame,
    key: str,
    table_bytes: int,
    same_keys: DataFrame | None = None,
) -> DataFrame:
    """Left-join ``table``, which must have unique keys. Broadcast it if it fits, otherwise use a salted join.

    If ``df`` is expensive to compute, pass a cheaper DataFrame as ``same_keys`` to use for hot key detection.
    """
    if fits_broadcast(table_bytes):
        return df.join(broadcast(table), key, "left")
    return salted_join(
        df,
        table,
        key,
        find_hot_keys(df if same_keys is None else same_keys, key),
        table_bytes,
    )


def salted_join(
    df: DataFrame, table: DataFrame, key: str, hot_keys: dict, table_bytes: int
) -> DataFrame:
    """Left-join ``table``, which must have unique keys, using a shuffle hash join with ``hot_keys`` salted."""
    if not hot_keys:
        return hash_join(df, table, [key], table_bytes)
    joined = hash_join(
        _add_salt(df, key, hot_keys),
        _replicate_per_salt(table, key, hot_keys),
        [key, "share_no"],
        table_bytes,
    )
    return joined.drop("share_no", "n_shares")


def suffix_overlapping_columns(
    payments: DataFrame, identity: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return both join inputs with overlapping non-key columns suffixed ``_x`` (payments) and ``_y`` (identity)."""
    for df in (payments, identity):
        require_columns(df, [ID], "joining identity rows")
    overlapping = (set(payments.columns) & set(identity.columns)) - {ID}
    return (
        payments.withColumnsRenamed({name: f"{name}_x" for name in overlapping}),
        identity.withColumnsRenamed({name: f"{name}_y" for name in overlapping}),
    )


def attach_identity(
    payments: DataFrame,
    identity: DataFrame,
    indicator: str | None = None,
    ids_repeat: bool = False,
) -> DataFrame:
    """Left-join identity rows to payments. A payment with several matches appears once per match.

    ``indicator`` names an optional boolean column that marks matched rows. Hot IDs in ``identity`` are always
    salted; hot IDs in ``payments`` are salted too if ``ids_repeat`` is set.
    """
    left, right = suffix_overlapping_columns(
        payments, identity.withColumn("_matched", lit(True))
    )
    on = [ID]
    hot_identity_ids = find_hot_keys(identity, ID)
    if ids_repeat and (hot_payment_ids := find_hot_keys(payments, ID)):
        left, right = _add_salt(
            left, ID, hot_payment_ids, "lane_no"
        ), _replicate_per_salt(right, ID, hot_payment_ids, "lane_no").drop("n_shares")
        on.append("lane_no")
    n_bytes = estimate_hash_table_bytes(identity)

    def left_join(left: DataFrame, right: DataFrame, on: list[str]) -> DataFrame:
        return (
            left.join(right, on, "left")
            if fits_broadcast(n_bytes)
            else hash_join(left, right, on, n_bytes)
        )

    if not hot_identity_ids:
        joined = left_join(left, right, on)
    else:
        # A hot ID always has identity rows, so an empty salt bucket must not produce an extra unmatched row.
        salted = left_join(
            _replicate_per_salt(left, ID, hot_identity_ids),
            _add_salt(right, ID, hot_identity_ids),
            [*on, "share_no"],
        )
        joined = salted.filter("n_shares IS NULL OR _matched").drop(
            "share_no", "n_shares"
        )
    if indicator:
        joined = joined.withColumn(indicator, col("_matched").isNotNull())
    return joined.drop("_matched", *on[1:])
