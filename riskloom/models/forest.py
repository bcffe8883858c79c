"""Array representation of boosted trees, for vectorized batch scoring and explanation.

Scoring traverses the node arrays. Explanation uses lookup tables: neighbouring leaves share most of their splits, so
the split outcomes of a leaf group are packed into a small bitmask and Shapley values are precomputed for each bitmask.
The same splits recur across groups and trees, so their results are cached per batch.
"""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass, field
from functools import cache, lru_cache

import numpy as np
import pyarrow as pa

SPLITS_PER_GROUP = 8
MAX_EXPLAINED_DEPTH = 16
# Per-worker size limit for cached lookup tables. Tables for trees beyond the limit are rebuilt for every batch.
TABLE_CACHE_BYTES = 256 << 20
# Attributions are rounded to multiples of this, so that mathematically equal or zero values are exactly so.
ATTRIBUTION_STEP = 2.0**-44
# Per-batch size limit for cached split results.
SPLIT_CACHE_BYTES = 32 << 20

# Maps (feature, threshold) to one byte per row, which is 1 if the row goes left.
SplitEvaluator = Callable[[int, float], np.ndarray]


def _make_split_evaluator(vectors: np.ndarray) -> SplitEvaluator:
    columns = np.ascontiguousarray(vectors.T, dtype=np.float64)

    @lru_cache(SPLIT_CACHE_BYTES // max(1, len(vectors)))
    def goes_left(feature: int, threshold: float) -> np.ndarray:
        return (columns[feature] <= threshold).view(np.uint8)

    return goes_left


@dataclass(frozen=True)
class PathStep:
    """A split on the path to a leaf, the branch taken, and that branch's fraction of the training weight."""

    feature: int
    threshold: float
    goes_left: bool
    share: float


@dataclass(frozen=True)
class Leaf:
    value: float
    path: tuple[PathStep, ...]


@dataclass(frozen=True)
class LeafGroup:
    """Attribution lookup tables indexed by an outcome bitmask, in which bit i is set if split ``tests[i]`` goes left."""

    tests: list[tuple[int, float]]
    attributions: dict[int, np.ndarray]

    @classmethod
    def tabulate(cls, leaves: list[Leaf]) -> "LeafGroup":
        """Precompute each feature's Shapley value for every combination of split outcomes.

        A leaf is reached with weight prod(f known ? on_path[f] : share[f]) over its features.
        In such a product game, the Shapley value of f is (on_path[f] - share[f]) times the integral over
        t in [0, 1] of the other features' t * on_path + (1 - t) * share (Owen 1972). The integrand is a polynomial,
        which Gauss-Legendre quadrature integrates exactly.
        """
        splits = sorted(_distinct_splits(leaves))
        features = sorted({feature for feature, _ in splits})
        went_left = (
            np.arange(1 << len(splits)) >> np.arange(len(splits))[:, None] & 1
        ).astype(bool)
        on_path = np.ones((len(features), len(leaves), 1 << len(splits)))
        share = np.ones((len(features), len(leaves), 1))
        for leaf_idx, leaf in enumerate(leaves):
            for step in leaf.path:
                index = features.index(step.feature), leaf_idx
                on_path[index] *= (
                    went_left[splits.index((step.feature, step.threshold))]
                    == step.goes_left
                )
                share[index] *= step.share

        leaf_values = np.array([leaf.value for leaf in leaves])
        delta = on_path - share
        integral = np.zeros_like(on_path)
        for t, weight in _quadrature_rule(len(features) // 2 + 1):
            factors = share + t * delta
            integral += weight * factors.prod(axis=0) / factors
        shapley_values = leaf_values @ (delta * integral)
        return cls(splits, dict(zip(features, shapley_values)))

    def outcomes(self, evaluate_split: SplitEvaluator, n_rows: int) -> np.ndarray:
        bitmask = np.zeros(
            n_rows, dtype=np.uint8 if len(self.tests) <= 8 else np.uint16
        )
        for split in reversed(self.tests):
            bitmask += bitmask
            bitmask += evaluate_split(*split)
        return bitmask.astype(np.intp)


@cache
def _quadrature_rule(points: int) -> list[tuple[float, float]]:
    nodes, weights = np.polynomial.legendre.leggauss(points)
    return list(zip((nodes + 1) / 2, weights / 2))


def _distinct_splits(leaves: list[Leaf]) -> set[tuple[int, float]]:
    return {(step.feature, step.threshold) for leaf in leaves for step in leaf.path}


def _group_leaves(leaves: Iterator[Leaf]) -> Iterator[list[Leaf]]:
    group = []
    for leaf in leaves:
        if group and len(_distinct_splits([*group, leaf])) > max(
            SPLITS_PER_GROUP, len(leaf.path)
        ):
            yield group
            group = []
        group.append(leaf)
    yield group


@dataclass(frozen=True)
class NodeArrays:
    """Parallel arrays with one entry per node. ``children`` holds (right, left) pairs; a leaf points to itself."""

    feature: np.ndarray
    children: np.ndarray
    threshold: np.ndarray
    value: np.ndarray
    cover: np.ndarray

    def leaves(self, node: int, path: tuple[PathStep, ...] = ()) -> Iterator[Leaf]:
        right, left = self.children[node].tolist()
        if left == node:
            yield Leaf(self.value[node], path)
            return
        split = self.feature[node].item(), self.threshold[node].item()
        for child in (left, right):
            yield from self.leaves(
                child,
                (
                    *path,
                    PathStep(
                        *split, child == left, self.cover[child] / self.cover[node]
                    ),
                ),
            )


@dataclass
class Forest:
    """Boosted trees over the features in ``feature_names``. Margins, attributions and ``base_value`` are log-odds."""

    feature_names: list[str]
    nodes: NodeArrays
    roots: np.ndarray
    tree_numbers: list[int]
    depths: list[int]
    base_value: float
    _kept_tables: dict[int, list[LeafGroup]] = field(default_factory=dict, init=False)
    _kept_bytes: int = field(default=0, init=False)

    @classmethod
    def from_table(cls, table: pa.Table, feature_names: Sequence[str]) -> "Forest":
        """Build a forest from a node table. A vector goes left if its feature value is at most the threshold."""
        nodes_pdf = table.to_pandas().sort_values("node_id", ignore_index=True)
        feature_indices = nodes_pdf.feature.map(
            {name: i for i, name in enumerate(feature_names)}
        ).mask(nodes_pdf.is_leaf, 0)
        if unknown_features := sorted(set(nodes_pdf.feature[feature_indices.isna()])):
            raise ValueError(
                f"the trees test {', '.join(unknown_features)}, which the feature list lacks"
            )
        children = np.searchsorted(
            nodes_pdf.node_id.to_numpy(), nodes_pdf[["right_id", "left_id"]].to_numpy()
        )
        columns = (
            nodes_pdf[name].to_numpy() for name in ("threshold", "leaf_value", "cover")
        )
        roots = nodes_pdf[nodes_pdf.node_depth == 0].sort_values("tree_no")
        tree_means = (nodes_pdf.leaf_value * nodes_pdf.cover)[
            nodes_pdf.is_leaf
        ].groupby(nodes_pdf.tree_no).sum() / roots.cover.to_numpy()
        return cls(
            list(feature_names),
            NodeArrays(feature_indices.to_numpy(np.intp), children, *columns),
            roots.index.to_numpy(),
            roots.tree_no.tolist(),
            nodes_pdf.groupby("tree_no").node_depth.max().tolist(),
            float(tree_means.sum()),
        )

    @property
    def max_depth(self) -> int:
        return max(self.depths, default=0)

    def margins(self, vectors: np.ndarray) -> np.ndarray:
        return self.staged_margins(vectors, [np.inf])[:, 0]

    def staged_margins(
        self, vectors: np.ndarray, tree_limits: Sequence[float]
    ) -> np.ndarray:
        """Return one column per entry of the ascending ``tree_limits``: the cumulative margin through that tree number."""
        values = vectors.ravel(order="F")
        row_indices = np.arange(len(vectors))
        nodes = self.nodes
        column_offsets = nodes.feature * len(vectors)
        stage_sums = np.zeros((len(tree_limits) + 1, len(vectors)))
        for node_idx, tree_no, depth in zip(self.roots, self.tree_numbers, self.depths):
            for _ in range(depth):
                goes_left = values.take(
                    column_offsets.take(node_idx) + row_indices
                ) <= nodes.threshold.take(node_idx)
                node_idx = nodes.children.take(2 * node_idx + goes_left)
            stage_sums[np.searchsorted(tree_limits, tree_no)] += nodes.value.take(
                node_idx
            )
        return stage_sums[:-1].cumsum(axis=0).T

    def explain(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the margin and the exact per-feature Shapley values for each vector."""
        if self.max_depth > MAX_EXPLAINED_DEPTH:
            raise ValueError(
                f"trees deeper than {MAX_EXPLAINED_DEPTH} can be scored but not explained"
            )
        evaluate_split = _make_split_evaluator(vectors)
        attributions = np.zeros(vectors.shape[::-1])
        feature_totals = list(attributions)
        lookup_buffer = np.empty(len(vectors))
        for root in self.roots:
            for group in self._tables(root):
                outcomes = group.outcomes(evaluate_split, len(vectors))
                for feature, table in group.attributions.items():
                    feature_totals[feature] += table.take(
                        outcomes, out=lookup_buffer, mode="wrap"
                    )
        return (
            self.margins(vectors),
            np.rint(attributions.T / ATTRIBUTION_STEP) * ATTRIBUTION_STEP + 0.0,
        )

    def _tables(self, root: int) -> Iterator[LeafGroup]:
        """Yield one tree's lookup tables, building them a group at a time and caching up to ``TABLE_CACHE_BYTES``."""
        if root in self._kept_tables:
            yield from self._kept_tables[root]
            return
        cached_groups = []
        for group in map(LeafGroup.tabulate, _group_leaves(self.nodes.leaves(root))):
            self._kept_bytes += sum(
                table.nbytes for table in group.attributions.values()
            )
            if self._kept_bytes <= TABLE_CACHE_BYTES:
                cached_groups.append(group)
            yield group
        if self._kept_bytes <= TABLE_CACHE_BYTES:
            self._kept_tables[root] = cached_groups
