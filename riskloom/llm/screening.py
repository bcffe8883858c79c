"""Pre-filter texts that cannot match before a shuffle join, using a blocked Bloom filter (Putze et al., 2007).

Each key sets two bits in one 64-bit word. The words are stored in arrays built and probed with SQL functions only. The
filter needs two bytes per key versus about 100 for a hash table, so it can be broadcast for much larger key sets.
"""

import math

from pyspark.sql import DataFrame
from pyspark.sql.functions import bit_or, broadcast, expr, struct, xxhash64

BITS_PER_KEY = 16
BLOCK_WORDS = 64
BLOCK_BITS = 64 * BLOCK_WORDS
# Caps the filter at 64 MB. At ``MAX_KEYS`` keys, the false positive rate is about 40%.
MAX_BLOCKS = 1 << 17
MAX_KEYS = MAX_BLOCKS * BLOCK_BITS // 2


def _with_bloom_positions(df: DataFrame, key: str, n_blocks: int) -> DataFrame:
    """Return each input row as a ``row`` struct, with its key's ``block`` index, ``word`` index and bit ``mask``."""
    return df.select(struct("*").alias("row"), xxhash64(key).alias("hash")).selectExpr(
        "row",
        f"shiftrightunsigned(hash, 12) DIV {BLOCK_WORDS} % {n_blocks} AS block",
        f"int(shiftrightunsigned(hash, 12) % {BLOCK_WORDS}) AS word",
        "shiftleft(1L, int(hash & 63)) | shiftleft(1L, int(shiftright(hash, 6) & 63)) AS mask",
    )


def split_by_bloom_filter(
    df: DataFrame, keys_df: DataFrame, key: str, n_keys: int
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into possible matches and definite non-matches against the ``n_keys`` keys in ``keys_df``.

    The ``key`` column must have the same type on both sides. Every row lands in exactly one output, true matches are
    always in the first, and null is treated as a regular key. Above ``MAX_KEYS`` the filter is not selective enough
    to pay off, so all rows are returned as possible matches.
    """
    if n_keys > MAX_KEYS:
        return df, df.limit(0)
    n_blocks = min(MAX_BLOCKS, math.ceil(max(1, n_keys) * BITS_PER_KEY / BLOCK_BITS))
    positions_df = (
        _with_bloom_positions(keys_df, key, n_blocks).drop("row").repartition("block")
    )
    words_df = positions_df.groupBy("block", "word").agg(bit_or("mask").alias("bits"))
    sparse_df = words_df.groupBy("block").agg(
        expr("map_from_entries(collect_list(struct(word, bits))) AS used")
    )
    blocks_df = sparse_df.selectExpr(
        "block",
        f"transform(sequence(0, {BLOCK_WORDS - 1}), i -> nvl(used[i], 0L)) AS words",
    )

    probed_df = _with_bloom_positions(df, key, n_blocks).join(
        broadcast(blocks_df), "block", "left"
    )
    might_match = expr("(words[word] & mask) <=> mask")
    return probed_df.filter(might_match).select("row.*"), probed_df.filter(
        ~might_match
    ).select("row.*")
