"""Link 64-bit fingerprints within a Hamming distance, using pigeonhole blocking (Manku, Jain and Das Sarma, 2007).

When split into d + k blocks, two fingerprints at most d bits apart match on at least k whole blocks. Each combination
of k blocks is a join key, and only fingerprints that share a key are compared.

Oversized buckets are hash-partitioned into chunks, and a first pass searches each chunk independently. This connects
most of a large near-duplicate cluster, and fingerprints that are already connected need no comparison. A second pass
compares only the fingerprints outside the bucket's largest component against the other chunks.
"""

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, count, explode, lit, struct, xxhash64

from riskloom.llm.components import Forest, connected_components, relabel
from riskloom.llm.corpus import HASHED_ROW_BYTES
from riskloom.operators.joins import lookup_join
from riskloom.runtime import materialize, ship_package, get_parallelism

FINGERPRINT_BITS = 64
MAX_KEY_BLOCKS = 4
# Join keys are widened until the expected bucket size for random fingerprints is at most this many rows.
MAX_EXPECTED_BUCKET_ROWS = 256
CHUNK_ROWS = 1024
ROWS_PER_TASK = 4_000_000


def block_masks(max_distance: int, n_fingerprints: int) -> list[int]:
    """Return each join key's bitmask as a signed long. Larger inputs get wider keys, which find the same matches."""
    for key_blocks in range(2, MAX_KEY_BLOCKS + 1):
        n_blocks = max_distance + key_blocks
        if n_fingerprints <= MAX_EXPECTED_BUCKET_ROWS << (
            FINGERPRINT_BITS * key_blocks // n_blocks
        ):
            break
    blocks = [
        sum(1 << bit for bit in range(first_bit, FINGERPRINT_BITS, n_blocks))
        for first_bit in range(n_blocks)
    ]
    return (
        np.array(list(map(sum, combinations(blocks, key_blocks))), np.uint64)
        .view(np.int64)
        .tolist()
    )


def assign_buckets(fingerprints: DataFrame, masks: list[int]) -> tuple[DataFrame, int]:
    """Return (bucket, fingerprint, n_chunks) rows and the oversized bucket count. Other buckets have null n_chunks."""
    with_masks = fingerprints.select(
        "fingerprint", explode(lit(masks).cast("array<long>")).alias("mask")
    )
    bucketed = with_masks.selectExpr(
        "fingerprint", "xxhash64(mask, fingerprint & mask) AS bucket"
    )
    chunk_counts = bucketed.groupBy("bucket").agg(
        ceil(count("*") / CHUNK_ROWS).alias("n_chunks")
    )
    oversized = materialize(chunk_counts.filter("n_chunks > 1"))
    n_oversized = oversized.count()
    return (
        lookup_join(bucketed, oversized, "bucket", n_oversized * HASHED_ROW_BYTES),
        n_oversized,
    )


def assign_chunk_cells(bucketed: DataFrame) -> DataFrame:
    """Return (cell, fingerprint) rows, with one cell per bucket, or one per chunk for oversized buckets."""
    return bucketed.selectExpr(
        "xxhash64(bucket, pmod(xxhash64(bucket, fingerprint), n_chunks)) AS cell",
        "fingerprint",
    )


def assign_unlinked_cells(bucketed: DataFrame, labels: DataFrame) -> DataFrame:
    """Return (cell, fingerprint) rows covering the pairs in oversized buckets that ``labels`` does not yet connect.

    A bucket's largest component and its remaining fingerprints are chunked separately. Each chunk of the remainder is
    paired with every other chunk to form a cell. A bucket with a single component produces no cells.
    """
    oversized = bucketed.filter("n_chunks IS NOT NULL").selectExpr(
        "bucket", "fingerprint", "fingerprint AS label"
    )
    oversized = materialize(relabel(oversized, "label", labels))
    component_sizes = oversized.groupBy("bucket", "label").count()
    bucket_stats = component_sizes.groupBy("bucket").agg(
        F.max(struct("count", "label"))["label"].alias("largest"),
        ceil(F.max("count") / CHUNK_ROWS).alias("n_linked"),
        ceil((F.sum("count") - F.max("count")) / CHUNK_ROWS).alias("n_stray"),
    )
    bucket_stats = materialize(bucket_stats.filter("n_stray > 0"))
    unresolved = lookup_join(
        oversized, bucket_stats, "bucket", bucket_stats.count() * HASHED_ROW_BYTES
    ).filter("n_stray > 0")
    chunk_pairs = unresolved.withColumn("draw", xxhash64("fingerprint")).selectExpr(
        "bucket",
        "fingerprint",
        "IF(label = largest, n_stray + pmod(draw, n_linked), pmod(draw, n_stray)) AS chunk",
        "explode(sequence(0, IF(label = largest, n_stray, n_stray + n_linked) - 1)) AS partner",
    )
    cell_expr = (
        "xxhash64(bucket, least(chunk, partner), greatest(chunk, partner)) AS cell"
    )
    return chunk_pairs.filter("chunk != partner").selectExpr(cell_expr, "fingerprint")


def _rebatch_by_cell(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
    """Rebatch input sorted by cell so that no cell spans two batches, yielding (cell, fingerprint) arrays."""
    pending = np.empty((2, 0), np.int64)
    for batch in batches:
        rows = np.concatenate(
            [pending, [batch["cell"].to_numpy(), batch["fingerprint"].to_numpy()]],
            axis=1,
        )
        complete, pending = np.split(
            rows, [np.searchsorted(rows[0], rows[0, -1])], axis=1
        )
        yield complete
    yield pending


def _find_verified_edges(
    cell_ids: np.ndarray, fingerprints: np.ndarray, max_distance: int
) -> pa.RecordBatch:
    """Compare all pairs in each cell and return a spanning forest of those within ``max_distance`` bits."""
    unique_fingerprints, nodes = np.unique(fingerprints, return_inverse=True)
    forest = Forest(len(unique_fingerprints))
    bits = fingerprints.view(np.uint64)
    rows = np.arange(len(cell_ids))
    n_following = np.searchsorted(cell_ids, cell_ids, side="right") - rows - 1
    for offset in range(1, n_following.max(initial=0) + 1):
        rows = rows[n_following[rows] >= offset]
        matches = rows[
            np.bitwise_count(bits[rows] ^ bits[rows + offset]) <= max_distance
        ]
        forest.link(nodes[matches], nodes[matches + offset])
    return forest.spanning_links(unique_fingerprints)


def _find_edges_within_cells(
    cells: DataFrame, n_rows: int, max_distance: int
) -> DataFrame:
    def find_partition_edges(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for cell_ids, fingerprints in _rebatch_by_cell(batches):
            yield _find_verified_edges(cell_ids, fingerprints, max_distance)

    ship_package(cells.sparkSession)
    n_partitions = max(get_parallelism(cells.sparkSession), n_rows // ROWS_PER_TASK)
    return (
        cells.repartition(n_partitions, "cell")
        .sortWithinPartitions("cell")
        .mapInArrow(find_partition_edges, "a long, b long")
    )


def find_spanning_edges(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Return edges (a, b) with the same connected components as all pairs at most ``max_distance`` bits apart.

    ``fingerprints`` must be a materialized table of distinct ``fingerprint`` values. The sort-merge self-join emits a
    spanning forest instead of all matching pairs, so its output is never larger than its input. The cost is linear,
    except that fingerprints outside an oversized bucket's largest component are compared with that entire bucket.
    """
    if not 0 <= max_distance < FINGERPRINT_BITS:
        raise ValueError(f"max_distance must be from 0 to {FINGERPRINT_BITS - 1}")
    n_fingerprints = fingerprints.count()
    masks = block_masks(max_distance, n_fingerprints)
    bucketed, n_oversized = assign_buckets(fingerprints, masks)
    edges = _find_edges_within_cells(
        assign_chunk_cells(bucketed), n_fingerprints * len(masks), max_distance
    )
    if not n_oversized:
        return edges
    labels = connected_components(edges)
    unlinked_cells = assign_unlinked_cells(bucketed, labels)
    return (
        labels.toDF("a", "b")
        .filter("a != b")
        .union(
            _find_edges_within_cells(
                unlinked_cells, unlinked_cells.count(), max_distance
            )
        )
    )
