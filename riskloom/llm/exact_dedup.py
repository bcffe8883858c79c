"""Exact deduplication using counting quotient filters.

Each partition counts its text fingerprints in one filter per segment of the fingerprint range, and the filters are
then merged by segment. A text whose fingerprint occurs once is guaranteed to be unique, so only the remaining texts
are shuffled for byte-by-byte comparison.
"""

from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    conv,
    count,
    lit,
    sha2,
    shiftright,
    substring,
    xxhash64,
)

from riskloom.llm.corpus import (
    HASHED_ROW_BYTES,
    prepare_join_side,
    apply_dedup_decisions,
    split_join_candidates,
    text_hash,
    text_or_empty,
)
from riskloom.llm.quotient_filter import FILTER_COLUMNS, QuotientFilter
from riskloom.llm.slices import prepare_workers
from riskloom.operators.joins import lookup_join
from riskloom.runtime import materialize, ship_package

FINGERPRINT_BITS = 56
# Maximum number of fingerprints a task holds in memory when building filters, or on average when merging them.
FILTER_ROWS = 1 << 20
_DIGEST_CHARS = 64


def lower_ascii(text: Column) -> Column:
    """Lowercase ASCII letters only. Uses Arrow, which is many times faster than ``translate``."""

    def to_lowercase(texts: pa.Array) -> pa.Array:
        return pc.ascii_lower(texts)

    return arrow_udf(to_lowercase, "string")(text)


def _rebatch_arrays(
    batches: Iterator[pa.RecordBatch], size: int
) -> Iterator[np.ndarray]:
    buffer, n_buffered = [], 0
    for batch in batches:
        buffer.append(batch["fingerprint"].to_numpy())
        n_buffered += batch.num_rows
        if n_buffered >= size:
            yield np.concatenate(buffer)
            buffer, n_buffered = [], 0
    if n_buffered:
        yield np.concatenate(buffer)


def find_duplicate_fingerprints(fingerprints: DataFrame, bits: int) -> DataFrame:
    """Return the ``fingerprint`` values that occur more than once, with their count in ``n_seen``.

    The input must be materialized, with fingerprints ``bits`` bits wide. Counts are pre-aggregated within each
    partition, so frequent values do not skew the shuffle.
    """
    spark = fingerprints.sparkSession
    chunk_size = FILTER_ROWS
    ship_package(spark)
    n_segments = max(
        spark.sparkContext.defaultParallelism, fingerprints.count() // chunk_size
    )
    suffix_bits = max(1, bits - n_segments.bit_length())

    def build_filters(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in _rebatch_arrays(batches, chunk_size):
            values, counts = np.unique(chunk, return_counts=True)
            segments, starts = np.unique(values >> suffix_bits, return_index=True)
            suffixes = values & ((1 << suffix_bits) - 1)
            spans = (slice(*span) for span in pairwise([*starts, len(values)]))
            filters = [
                QuotientFilter.of(suffixes[span], counts[span], suffix_bits)._asdict()
                for span in spans
            ]
            yield pa.RecordBatch.from_pylist(filters).append_column(
                "segment", pa.array(segments)
            )

    def merge_filters(table: pa.Table) -> pa.Table:
        filters = (
            QuotientFilter(**row)
            for batch in table.drop("segment").to_batches()
            for row in batch.to_pylist()
        )
        suffixes, counts = QuotientFilter.merge(filters, suffix_bits).items()
        values = table["segment"][0].as_py() << suffix_bits | suffixes
        return pa.table(
            {"fingerprint": values[counts > 1], "n_seen": counts[counts > 1]}
        )

    # Coalesce first: partitions sized for full texts have too few fingerprints to justify one filter per segment.
    filters_df = (
        fingerprints.select("fingerprint")
        .coalesce(n_segments)
        .mapInArrow(build_filters, f"{FILTER_COLUMNS}, segment long")
    )
    return filters_df.groupBy("segment").applyInArrow(
        merge_filters, "fingerprint long, n_seen long"
    )


def _compute_dedup_decisions(
    docs: DataFrame, normalize: Callable[[Column], Column], bits: int
) -> DataFrame:
    if not 1 <= bits <= 60:
        raise ValueError("a fingerprint has 1 to 60 bits")
    prepare_workers(docs.sparkSession)
    content = normalize(text_or_empty()).cast("binary").alias("content")
    digests = materialize(
        docs.select("doc_id", text_hash(), sha2(content, 256).alias("text_sha256"))
    )
    leading_bits = conv(substring("text_sha256", 1, 15), 16, 10).cast("long")
    fingerprints = digests.withColumn(
        "fingerprint", shiftright(leading_bits, 60 - bits)
    )

    duplicates = materialize(find_duplicate_fingerprints(fingerprints, bits))
    candidates = lookup_join(
        fingerprints, duplicates, "fingerprint", duplicates.count() * HASHED_ROW_BYTES
    ).filter("n_seen > 1")
    # Join on the row key rather than the fingerprint so that heavily duplicated texts do not cause skew.
    candidate_keys = prepare_join_side(
        candidates.select(xxhash64("doc_id", "text_hash").alias("row_key")).distinct()
    )
    keyed_df = docs.select(
        "doc_id", "text", xxhash64("doc_id", text_hash()).alias("row_key")
    )
    prefiltered_df, _ = split_join_candidates(keyed_df, candidate_keys, "row_key")
    candidate_texts = prefiltered_df.join(
        candidate_keys, "row_key", "left_semi"
    ).select("doc_id", content)
    groups = candidate_texts.groupBy("content").agg(
        F.max("doc_id").alias("keep_id"), count("*").alias("group_size")
    )
    groups = materialize(
        groups.select(
            sha2("content", 256).alias("text_sha256"), "keep_id", "group_size"
        )
    )

    joined_df = lookup_join(
        digests,
        groups,
        "text_sha256",
        groups.count() * (HASHED_ROW_BYTES + 2 * _DIGEST_CHARS),
    )
    keep_id = coalesce("keep_id", "doc_id")
    return joined_df.select(
        "doc_id",
        keep_id.alias("keep_id"),
        coalesce("group_size", lit(1)).alias("group_size"),
        keep_id.eqNullSafe(col("doc_id")).alias("kept"),
        "text_sha256",
        "text_hash",
    )


def find_exact_duplicates(
    docs: DataFrame,
    normalize: Callable[[Column], Column] = lower_ascii,
    fingerprint_bits: int = FINGERPRINT_BITS,
) -> DataFrame:
    """Return doc_id, keep_id, group_size, kept and text_sha256 (of the normalized text) for each row.

    Texts are duplicates if they are byte-identical after ``normalize``, with null treated as empty. The largest id in
    each group is kept; a null id is kept only if the group has no non-null id. Rows with the same id and text each
    count toward group_size and get the same decision. Lowering ``fingerprint_bits`` increases the number of texts
    compared but never changes the result.
    """
    return _compute_dedup_decisions(docs, normalize, fingerprint_bits).drop("text_hash")


def drop_exact_duplicates(
    docs: DataFrame, normalize: Callable[[Column], Column] = lower_ascii
) -> DataFrame:
    """Return the rows that ``find_exact_duplicates`` marks as kept, with all columns. Repeated rows are kept once."""
    return apply_dedup_decisions(
        docs, _compute_dedup_decisions(docs, normalize, FINGERPRINT_BITS)
    )
