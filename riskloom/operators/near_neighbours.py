"""Approximate nearest neighbour search that repeats until a target recall is reached.

Vectors are sorted into several random, locality-preserving orderings, and each ordering is split into blocks that are
searched exactly. NN-Descent then checks neighbours of neighbours (Dong, Charikar and Li 2011, "Efficient k-nearest
neighbor graph construction for generic similarity measures"). Blocks and neighbourhoods have a fixed size, regardless
of feature scale or duplicate vectors, so each search round takes linear work.

After each round, recall is estimated on a random sample whose true neighbours are known. Rounds repeat with new
orderings until recall reaches ``MIN_RECALL``. If their cost reaches that of an all-pairs comparison first, the search
falls back to the exact algorithm.
"""

import logging
import math
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    col,
    collect_list,
    count,
    expr,
    var_samp,
)

from riskloom.operators.batches import map_vectors, to_numpy
from riskloom.operators.neighbours import (
    PAIR_SCHEMA,
    copy_numbers,
    keyed_points,
    nearest_in_tile,
    nearest_neighbours,
    no_pairs,
    ranked_neighbours,
)
from riskloom.operators.ordering import top_n_per_group, with_row_index
from riskloom.operators.sampling import SEED, draw
from riskloom.runtime import materialize, ship_package, get_parallelism
from riskloom.schema import FEATURES, ID

log = logging.getLogger("riskloom")

PLANES_PER_ORDER = 48
PLANE_SAMPLE_ROWS = 1024
PAIRS_PER_CHUNK = 4096
POINTS_PER_TASK = 16_384
MIN_RECALL = 0.9
PROBE_ROWS = 2048
# The estimated recall must exceed MIN_RECALL by this many standard errors.
PROBE_MARGIN = 3


@dataclass(frozen=True)
class SearchBudget:
    """Parameters for one search round.

    On average, a round makes at most ``orders * block_rows + passes * (2 * tracked + 1) ** 2`` comparisons per vector.
    The worst case, a very large dataset with independent and equally scaled features, needs several rounds.
    """

    orders: int = 12
    block_rows: int = 1024
    tracked: int = 30
    passes: int = 2
    seed: int = SEED


def candidate_blocks(
    points: DataFrame, n_points: int, effort: SearchBudget
) -> DataFrame:
    """Assign each point to one equal-sized block per ordering, returning (block, key).

    An ordering sorts points by which side they fall on of successive hyperplanes, each midway between two random
    points, and then by their distance from the last hyperplane.
    """
    sample = (
        points.orderBy(expr(draw(effort.seed, "planes", "key")))
        .limit(PLANE_SAMPLE_ROWS)
        .toArrow()
    )
    shape = 2, effort.orders * PLANES_PER_ORDER
    anchors_a, anchors_b = np.random.default_rng(effort.seed).choice(
        to_numpy(sample[FEATURES]), shape
    )
    normals = anchors_b - anchors_a
    offsets = np.einsum("ij,ij->i", normals, (anchors_a + anchors_b) / 2)

    def compute_sort_keys(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        projections = (np.einsum("ij,kj->ik", vectors, normals) - offsets).reshape(
            len(vectors), -1, PLANES_PER_ORDER
        )
        return (projections > 0) @ (1 << np.arange(PLANES_PER_ORDER)), projections[
            :, :, 0
        ]

    hashed = map_vectors(
        points, compute_sort_keys, "sides array<bigint>, height array<double>"
    )
    entries = hashed.selectExpr(
        "key", "posexplode(arrays_zip(sides, height)) AS (order_no, entry)"
    )
    indexed, _ = with_row_index(
        entries.select("order_no", "entry.*", "key"),
        ["order_no", "sides", "height", "key"],
    )
    n_blocks = math.ceil(n_points / effort.block_rows)
    return indexed.selectExpr(
        f"CAST(position AS DECIMAL(19)) * {n_blocks} DIV {n_points} AS block", "key"
    )


def neighbourhoods(neighbours: DataFrame, size: int) -> DataFrame:
    """Return (hub, key) rows pairing each point with itself, its neighbours and its ``size`` nearest reverse neighbours."""
    reverse_edges = top_n_per_group(
        neighbours, ["neighbour_id"], ["distance", "key"], size
    ).select("neighbour_id", "key")
    forward_edges = neighbours.selectExpr(
        "key AS hub", "explode(array(key, neighbour_id)) AS key"
    )
    return forward_edges.union(reverse_edges).distinct()


def _find_closer_pairs(members: pa.Table) -> pa.Table:
    """Return the pairs that share a hub and are closer than the first point's current search ``radius``."""
    members = members.sort_by("key")
    keys, radii, vectors = (
        to_numpy(members[name]) for name in ("key", "radius", FEATURES)
    )
    hub_lists = members["hubs"].combine_chunks()
    hubs = to_numpy(hub_lists.flatten())
    row_indices = to_numpy(hub_lists.value_parent_indices())
    pair_ids = []
    order = np.argsort(hubs, kind="stable")
    for group in np.split(
        row_indices[order], np.unique(hubs[order], return_index=True)[1][1:]
    ):
        centred = vectors[group] - vectors[group[0]]
        gram = centred @ centred.T
        squared_distances = gram.diagonal()[:, None] + gram.diagonal() - 2 * gram
        np.fill_diagonal(squared_distances, np.inf)
        src, dst = np.nonzero(squared_distances < radii[group, None] ** 2)
        pair_ids.append(group[src] * len(keys) + group[dst])
    src, dst = np.divmod(pd.unique(np.concatenate(pair_ids)), len(keys))
    distance = np.empty(len(src))
    for chunk in (
        slice(start, start + PAIRS_PER_CHUNK)
        for start in range(0, len(src), PAIRS_PER_CHUNK)
    ):
        distance[chunk] = np.sqrt(
            ((vectors[src[chunk]] - vectors[dst[chunk]]) ** 2).sum(axis=1)
        )
    return pa.table({"key": keys[src], "neighbour_id": keys[dst], "distance": distance})


def _sample_probes(points: DataFrame, k: int, seed: int) -> DataFrame:
    """Return (key, radius) for a random sample of points, where radius is the true ``k``-th neighbour distance."""
    ship_package(points.sparkSession)
    probes = (
        points.orderBy(expr(draw(seed, "probes", "key"))).limit(PROBE_ROWS).toArrow()
    )

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            block = pa.table(batch).filter(copy_numbers(to_numpy(batch[FEATURES])) <= k)
            row_indices, _, _, distance = nearest_in_tile(probes, block, k)
            yield pa.record_batch(
                {"key": to_numpy(probes["key"])[row_indices], "distance": distance}
            )

    nearest = top_n_per_group(
        points.mapInArrow(search_partition, "key bigint, distance double"),
        ["key"],
        ["distance"],
        k,
    )
    return materialize(nearest.groupBy("key").agg(F.max("distance").alias("radius")))


def _estimate_recall(
    neighbours: DataFrame, probes: DataFrame, k: int, n_points: int
) -> tuple[float, float]:
    """Return recall, the fraction of the probes' top ``k`` neighbours within their true radius, and its standard error."""
    probe_neighbours = neighbours.where(col("rank") <= k).join(broadcast(probes), "key")
    probe_recalls = probe_neighbours.groupBy("key").agg(
        expr("avg(int(distance <= radius)) AS share")
    )
    recall, variance, n_probes = probe_recalls.agg(
        avg("share"), var_samp("share"), count("*")
    ).first()
    return recall, math.sqrt(variance / n_probes * (1 - n_probes / n_points))


def _run_search_round(
    points: DataFrame,
    n_points: int,
    known_pairs: DataFrame,
    k: int,
    effort: SearchBudget,
) -> DataFrame:
    """Run one search round, merge its results with ``known_pairs``, and return each point's neighbours with a ``rank``."""
    n_partitions = max(
        get_parallelism(points.sparkSession), math.ceil(n_points / POINTS_PER_TASK)
    )

    def search_block(block: pa.Table) -> pa.Table:
        row_indices, _, neighbour_ids, distance = nearest_in_tile(
            block, block, effort.tracked
        )
        return pa.table(
            {
                "key": block["key"].take(row_indices),
                "neighbour_id": neighbour_ids,
                "distance": distance,
            }
        )

    def keep_nearest(pairs: DataFrame) -> DataFrame:
        by_pair = pairs.repartition(n_partitions, "key").groupBy("key", "neighbour_id")
        deduplicated = by_pair.agg(F.min("distance").alias("distance"))
        return materialize(
            top_n_per_group(
                deduplicated,
                ["key"],
                ["distance", "neighbour_id"],
                effort.tracked,
                "rank",
            )
        )

    assignments = candidate_blocks(points, n_points, effort)
    # Hubs in the same block share most of their neighbours, so shuffle each vector once per block, not once per hub.
    hub_blocks = assignments.where(
        col("block") < math.ceil(n_points / effort.block_rows)
    ).withColumnRenamed("key", "hub")
    blocks = assignments.join(points, "key").repartition(n_partitions, "block")
    neighbours = keep_nearest(
        blocks.groupBy("block")
        .applyInArrow(search_block, PAIR_SCHEMA)
        .union(known_pairs)
    )
    for remaining_passes in reversed(range(effort.passes)):
        top_neighbours = neighbours.where(
            col("rank") <= (effort.tracked if remaining_passes else k)
        )
        points_with_radius = points.join(
            top_neighbours.groupBy("key").agg(F.max("distance").alias("radius")), "key"
        )
        hub_members = neighbourhoods(neighbours, effort.tracked).join(hub_blocks, "hub")
        members = (
            hub_members.groupBy("block", "key")
            .agg(collect_list("hub").alias("hubs"))
            .join(points_with_radius, "key")
        )
        closer_pairs = (
            members.repartition(n_partitions, "block")
            .groupBy("block")
            .applyInArrow(_find_closer_pairs, PAIR_SCHEMA)
        )
        neighbours = keep_nearest(neighbours.drop("rank").union(closer_pairs))
    return neighbours


def approximate_neighbours(
    vectors: DataFrame, k: int = 5, key: str = ID, effort: SearchBudget = SearchBudget()
) -> DataFrame:
    """Like ``nearest_neighbours``, but may miss up to 10% of true neighbours. Every row still gets ``k`` neighbours.

    Distances are exact. ``effort`` sets the work per search round, and therefore how many rounds are needed.
    """
    if not k <= effort.tracked < effort.block_rows // 2:
        raise ValueError(
            "at least k neighbours must be tracked, and fewer than half a block"
        )
    points = keyed_points(vectors, key)
    n_points = points.count()
    if n_points < 2:
        return ranked_neighbours(no_pairs(points), k, key)

    probes = _sample_probes(points, k, effort.seed)
    neighbours = no_pairs(points)
    comparisons_per_point = (
        effort.orders * effort.block_rows
        + effort.passes * (2 * effort.tracked + 1) ** 2
    )
    for round_idx in range(math.ceil(n_points / comparisons_per_point)):
        neighbours = _run_search_round(
            points,
            n_points,
            neighbours.drop("rank"),
            k,
            replace(effort, seed=effort.seed + round_idx),
        )
        recall, std_error = _estimate_recall(neighbours, probes, k, n_points)
        log.info(
            "neighbours of %d vectors, sweep %d: hit rate %.4f +- %.4f",
            n_points,
            round_idx + 1,
            recall,
            std_error,
        )
        if recall - PROBE_MARGIN * std_error >= MIN_RECALL:
            return ranked_neighbours(neighbours, k, key)
    return nearest_neighbours(points.withColumnRenamed("key", key), k, key)
