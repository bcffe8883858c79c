"""Connected components of an edge list, using randomized contraction (Bögeholz, Brand and Todor, 2020)."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, explode, least, lit, struct, xxhash64

from riskloom.llm.corpus import HASHED_ROW_BYTES
from riskloom.operators.joins import lookup_join
from riskloom.runtime import materialize, ship_package

# Contraction stops once at most this many edges remain (4 MB), which a single task then resolves with union-find.
FINAL_LINKS = 1 << 18


class Forest:
    """Vectorized union-find over the integers in ``range(size)``. Each tree's root is its smallest node."""

    def __init__(self, size: int):
        self._parent = np.arange(size)

    def roots(self, nodes: np.ndarray) -> np.ndarray:
        current = self._parent[nodes]
        while ((parents := self._parent[current]) != current).any():
            self._parent[current] = self._parent[parents]
            current = self._parent[current]
        self._parent[nodes] = current
        return current

    def link(self, left: np.ndarray, right: np.ndarray) -> None:
        while len(left):
            left, right = self.roots(left), self.roots(right)
            disjoint = left != right
            left, right = left[disjoint], right[disjoint]
            np.minimum.at(
                self._parent, np.maximum(left, right), np.minimum(left, right)
            )

    def spanning_links(self, node_ids: np.ndarray) -> pa.RecordBatch:
        """Return a spanning forest with one edge (a, b) from each non-root node to its root."""
        nodes = np.arange(len(node_ids))
        roots = self.roots(nodes)
        return pa.record_batch(
            {"a": node_ids[roots != nodes], "b": node_ids[roots[roots != nodes]]}
        )


def _find_local_components(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    endpoints = [
        np.stack([batch["a"].to_numpy(), batch["b"].to_numpy()]) for batch in batches
    ]
    if endpoints:
        node_ids, node_indices = np.unique(
            np.concatenate(endpoints, axis=1), return_inverse=True
        )
        forest = Forest(len(node_ids))
        forest.link(*node_indices.reshape(2, -1))
        yield forest.spanning_links(node_ids)


def relabel(df: DataFrame, column: str, labels: DataFrame) -> DataFrame:
    """Replace values of ``column`` found in the materialized ``labels`` (node, label) table. Skewed keys are salted."""
    joined = lookup_join(
        df, labels.toDF(column, "new_label"), column, labels.count() * HASHED_ROW_BYTES
    )
    return joined.withColumn(column, coalesce("new_label", column)).select(*df.columns)


def connected_components(edges: DataFrame) -> DataFrame:
    """Return a materialized (node, label) table for ``edges`` (a, b: long). Each label is a node of its component.

    Each round maps every node to whichever of itself and its neighbors has the smallest hash. This removes a constant
    fraction of the nodes regardless of graph topology, so even a long chain takes a logarithmic number of rounds.
    """
    ship_package(edges.sparkSession)

    def normalize_edges(df: DataFrame) -> DataFrame:
        return materialize(
            df.filter("a != b")
            .selectExpr("greatest(a, b) AS a", "least(a, b) AS b")
            .distinct()
        )

    edges, mappings = normalize_edges(edges), []
    while edges.count() > FINAL_LINKS:
        candidates = [
            struct(
                xxhash64(lit(len(mappings)), col).alias("draw"), F.col(col).alias("to")
            )
            for col in "ab"
        ]
        endpoints = edges.select(
            explode(array("a", "b")).alias("node"), least(*candidates).alias("offer")
        )
        mappings.append(
            materialize(
                endpoints.groupBy("node").agg(F.min("offer")["to"].alias("label"))
            )
        )
        edges = normalize_edges(
            relabel(relabel(edges, "a", mappings[-1]), "b", mappings[-1])
        )

    root_edges = edges.repartition(1).mapInArrow(
        _find_local_components, "a long, b long"
    )
    labels = materialize(
        root_edges.select(
            explode(array("a", "b")).alias("node"), F.col("b").alias("label")
        ).distinct()
    )
    for mapping in reversed(mappings):
        labels = materialize(relabel(mapping, "label", labels))
    return labels
