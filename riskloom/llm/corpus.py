"""Column expressions and join helpers shared by the corpus operators, all evaluated in the JVM."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    broadcast,
    coalesce,
    col,
    count,
    desc,
    lit,
    min_by,
    octet_length,
    struct,
    to_json,
    transform,
    xxhash64,
)

from riskloom.llm.screening import split_by_bloom_filter
from riskloom.operators.joins import fits_broadcast
from riskloom.runtime import materialize

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# Estimated size of a row with a few numeric columns in a broadcast hash table.
HASHED_ROW_BYTES = 96
MAX_SKEWED_GROUPS = 10_000


def text_or_empty(name: str = "text") -> Column:
    return coalesce(col(name), lit(""))


def text_hash() -> Column:
    """Hash the text to distinguish rows with duplicate or null ids."""
    return xxhash64(text_or_empty()).alias("text_hash")


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once so the optimizer cannot inline it into a loop over an array."""
    return transform(array(value), lambda x: func(x))[0]


def prepare_join_side(df: DataFrame) -> DataFrame:
    """Materialize a narrow DataFrame and add a broadcast hint if its row count is small enough."""
    materialized_df = materialize(df)
    return (
        broadcast(materialized_df)
        if fits_broadcast(materialized_df.count() * HASHED_ROW_BYTES)
        else materialized_df
    )


def split_join_candidates(
    df: DataFrame, lookup_df: DataFrame, key: str
) -> tuple[DataFrame, DataFrame]:
    """Split the wide ``df`` into join candidates and rows that have no match in ``lookup_df`` and can skip the join.

    ``lookup_df`` comes from ``prepare_join_side``. A broadcast join does not shuffle ``df``, so the Bloom filter is
    applied only before a shuffle join.
    """
    n_keys = lookup_df.count()
    return (
        (df, df.limit(0))
        if fits_broadcast(n_keys * HASHED_ROW_BYTES)
        else split_by_bloom_filter(df, lookup_df, key, n_keys)
    )


def join_group_stats(df: DataFrame, stats_df: DataFrame, key: str) -> DataFrame:
    """Left-join ``stats_df``, a materialized table with one row per ``key`` and the group size in ``n_rows``.

    The table is broadcast if its measured size is small enough. Otherwise only the largest groups are broadcast, which
    limits skew: no group in the remaining shuffle join has more than ``1 / MAX_SKEWED_GROUPS`` of the rows.
    """
    n_bytes = stats_df.agg(
        F.sum(octet_length(to_json(struct("*"))) + HASHED_ROW_BYTES)
    ).first()[0]
    if fits_broadcast(n_bytes or 0):
        return df.join(broadcast(stats_df), key, "left")
    skewed_groups = broadcast(
        materialize(stats_df.orderBy(desc("n_rows"), key).limit(MAX_SKEWED_GROUPS))
    )
    return df.join(skewed_groups, key).unionByName(
        df.join(skewed_groups, key, "left_anti").join(stats_df, key, "left")
    )


def apply_dedup_decisions(docs: DataFrame, decisions: DataFrame) -> DataFrame:
    """Return the rows of ``docs`` marked as kept in ``decisions`` (doc_id, text_hash, kept), one per id and text.

    Only dropped or duplicated keys are joined. No text is shuffled if those keys fit in a broadcast; otherwise only
    the rows that pass ``split_by_bloom_filter`` are shuffled.
    """
    key_stats = decisions.groupBy(struct("doc_id", "text_hash").alias("key")).agg(
        count("*").alias("n_rows"), bool_or("kept").alias("kept")
    )
    affected_keys = prepare_join_side(key_stats.filter("n_rows > 1 OR NOT kept"))
    keyed_df = docs.select(
        struct("doc_id", text_hash()).alias("key"), struct("*").alias("row")
    )
    keyed_df, unmatched_df = split_join_candidates(keyed_df, affected_keys, "key")
    deduped_df = keyed_df.join(affected_keys, "key", "left_anti").unionByName(
        unmatched_df
    )
    duplicate_keys = affected_keys.filter("kept")
    if not duplicate_keys.isEmpty():
        min_hash_row = min_by("row", xxhash64(to_json("row"))).alias("row")
        deduped_df = deduped_df.unionByName(
            keyed_df.join(duplicate_keys, "key", "left_semi")
            .groupBy("key")
            .agg(min_hash_row)
        )
    return deduped_df.select("row.*")
