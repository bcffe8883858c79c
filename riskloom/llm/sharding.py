"""Size-bounded sharding by extendible hashing (Fagin et al., 1979), using DataFrame functions only.

A shard holds the documents that share a hash prefix. All documents start in one bucket, and a bucket splits on the
next bit only if it exceeds the size limit. As the corpus grows, every shard that still fits keeps its name.
"""

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    conv,
    count,
    explode,
    left,
    lit,
    lpad,
    octet_length,
    rpad,
    sequence,
    shiftrightunsigned,
    struct,
    substring,
    when,
    xxhash64,
)

from riskloom.llm.corpus import prepare_join_side, text_or_empty
from riskloom.runtime import materialize, get_parallelism

MAX_SHARD_BYTES = 16 << 20
# Small shards share a write task up to about this much text, which a small executor can still sort in memory.
BYTES_PER_TASK = 128 << 20
HASH_BITS = 64
# Each directory level adds this many prefix bits, and is built only for the slots that overflow.
LEVEL_BITS = 8


def _shard_hash() -> Column:
    id_hash = when(col("doc_id").isNotNull(), xxhash64(col("doc_id").cast("long")))
    return id_hash.otherwise(xxhash64(text_or_empty())).alias("hash")


def _text_bytes() -> Column:
    return octet_length(text_or_empty()).cast("long").alias("n_bytes")


def _with_hash_prefix(df: DataFrame, depth: int) -> DataFrame:
    return df.withColumn("slot", shiftrightunsigned("hash", HASH_BITS - depth))


def _build_directory_level(df: DataFrame, depth: int, max_bytes: int) -> DataFrame:
    """Map each ``depth``-bit hash prefix in use to its ``bucket``, or to null if it must be split further.

    Each slot is assigned to the shortest prefix within the size limit, which is equivalent to splitting bit by bit.
    """
    slots_df = (
        _with_hash_prefix(df, depth)
        .groupBy("slot")
        .agg(
            F.sum("n_bytes").alias("n_bytes"),
            count("*").alias("n_docs"),
            F.min("hash").alias("low"),
            F.max("hash").alias("high"),
        )
    )
    prefixes_df = slots_df.withColumn(
        "depth", explode(sequence(lit(depth - LEVEL_BITS), lit(depth)))
    )
    candidates_df = prefixes_df.withColumn(
        "shard", concat(lit("h"), left(lpad(F.bin("slot"), depth, "0"), "depth"))
    )
    shard_window = Window.partitionBy("shard")
    stats_df = candidates_df.withColumns(
        {
            "shard_bytes": F.sum("n_bytes").over(shard_window),
            "shard_docs": F.sum("n_docs").over(shard_window),
            "divisible": F.min("low").over(shard_window)
            != F.max("high").over(shard_window),
        }
    ).withColumn("oversized", col("shard_bytes") > max_bytes)
    bucket = struct("depth", "shard", "shard_bytes", "shard_docs", "oversized")
    return stats_df.groupBy("slot").agg(
        F.min(when(~(col("oversized") & col("divisible")), bucket)).alias("bucket")
    )


@dataclass(frozen=True)
class Shards:
    """A corpus and the hash directory that assigns its documents to shards.

    Document size is the UTF-8 byte length of the text, or 0 for null. Documents are hashed by id, or by text if the id
    is null. A shard is named ``h`` followed by its hash prefix, and is never empty. Rows with the same hash cannot be
    split: if one document, or the rows sharing one id, exceed the limit, they get their own shard, marked ``oversized``.
    """

    docs: DataFrame
    sizes: DataFrame
    directory: dict[int, DataFrame]

    @classmethod
    def plan(cls, docs: DataFrame, max_bytes: int = MAX_SHARD_BYTES) -> "Shards":
        """Split buckets until every shard fits. Texts are scanned once, and only per-prefix aggregates are shuffled."""
        if max_bytes < 1:
            raise ValueError("max_bytes must be positive")
        sizes_df = materialize(docs.select("doc_id", _text_bytes(), _shard_hash()))
        directory, unassigned_df = {}, sizes_df
        for depth in range(LEVEL_BITS, HASH_BITS + 1, LEVEL_BITS):
            directory[depth] = prepare_join_side(
                _build_directory_level(unassigned_df, depth, max_bytes)
            )
            overflow_df = directory[depth].filter("bucket IS NULL")
            if overflow_df.isEmpty():
                break
            unassigned_df = _with_hash_prefix(sizes_df, depth).join(
                overflow_df, "slot", "left_semi"
            )
        return cls(docs, sizes_df, directory)

    def _with_bucket(self, df: DataFrame) -> DataFrame:
        for depth, level_df in self.directory.items():
            df = _with_hash_prefix(df, depth).join(
                level_df.withColumnRenamed("bucket", f"bucket_{depth}"), "slot", "left"
            )
        return df.withColumn(
            "bucket", coalesce(*(f"bucket_{depth}" for depth in self.directory))
        )

    def manifest(self) -> DataFrame:
        """Return one row per shard: depth (prefix length in bits), shard, shard_bytes, shard_docs and oversized."""
        slots_df = reduce(DataFrame.unionByName, self.directory.values())
        return slots_df.filter("bucket IS NOT NULL").select("bucket.*").distinct()

    def placements(self) -> DataFrame:
        """Return doc_id, n_bytes and the assigned shard's manifest columns for each input row."""
        return self._with_bucket(self.sizes).select("doc_id", "n_bytes", "bucket.*")

    def write(self, output_dir: str) -> None:
        """Write one Parquet file per shard to ``documents/shard=<name>``, and then ``manifest``, which marks the end.

        Rows keep their columns, except that the shard's name replaces any column called ``shard``, and lie in hash
        order. A folder that already holds shards is refused.
        """
        manifest_df = materialize(self.manifest())
        bucketed_df = self._with_bucket(
            self.docs.select(_shard_hash(), struct("*").alias("row"))
        )
        n_shards, n_bytes = manifest_df.agg(count("*"), F.sum("shard_bytes")).first()
        n_tasks = max(
            get_parallelism(bucketed_df.sparkSession),
            min(n_shards, (n_bytes or 0) // BYTES_PER_TASK),
        )
        # As a binary fraction, a shard's prefix is the start of its hash range, which spreads shards evenly over tasks.
        range_start = conv(rpad(substring("shard", 2, 32), 32, "0"), 2, 10).cast(
            "long"
        ) / (1 << 32)
        sharded_df = bucketed_df.select(
            "bucket.shard", "hash", col("row").dropFields("shard").alias("row")
        )
        partitioned_df = sharded_df.repartitionById(
            n_tasks, (range_start * n_tasks).cast("int")
        )
        sorted_df = partitioned_df.sortWithinPartitions("shard", "hash").select(
            "row.*", "shard"
        )
        sorted_df.write.partitionBy("shard").parquet(
            f"{output_dir}/documents", compression="zstd"
        )
        manifest_df.write.parquet(f"{output_dir}/manifest")
