import numpy as np
import pyarrow as pa
import pytest

from riskloom.operators import near_neighbours
from riskloom.plans import datasets
from riskloom.runtime import create_local_df
from tests.support import as_pandas

NEIGHBOUR_SCHEMA = (
    "transaction_id bigint, neighbour_rank int, neighbour_id bigint, distance double"
)


def brute_force_neighbours(
    keys: np.ndarray, points: np.ndarray, k: int = 5
) -> list[tuple]:
    neighbours = []
    for key, point in zip(keys, points):
        distances = np.sqrt(((points - point) ** 2).sum(axis=1))
        nearest = [i for i in np.lexsort((keys, distances))[: k + 1] if keys[i] != key][
            :k
        ]
        neighbours += [
            (key, rank, keys[i], distances[i]) for rank, i in enumerate(nearest, 1)
        ]
    return neighbours


def make_vector_df(spark, points: np.ndarray, labels=None):
    labels = np.ones(len(points), dtype=int) if labels is None else labels
    rows = list(zip(range(len(points)), labels, points))
    return create_local_df(
        spark, rows, "transaction_id bigint, is_fraud int, features array<double>"
    )


def make_edge_case_points() -> np.ndarray:
    """Generate duplicates (a third of the points), a grid with tied distances, a distant tight cluster and outliers."""
    rng = np.random.default_rng(3)
    parts = (
        np.ones((100, 3)),
        rng.integers(0, 5, (150, 3)),
        1e9 + rng.random((47, 3)),
        np.diag([1e4, -1e6, 1e12]),
    )
    return rng.permutation(np.vstack(parts))


def test_approximate_search_has_high_recall(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    frauds = as_pandas(
        datasets.model_input_vectors(spark, data_dir)
        .where("is_fraud = 1")
        .orderBy("transaction_id")
    )
    keys = frauds.transaction_id.to_numpy()
    points = np.vstack(frauds.features)
    true_distances = np.array(
        [row[3] for row in brute_force_neighbours(keys, points)]
    ).reshape(-1, 5)

    neighbours = as_pandas(
        datasets.approx_fraud_neighbours(spark, data_dir).orderBy(
            "transaction_id", "neighbour_rank"
        )
    )
    query_points, neighbour_points = (
        points[np.searchsorted(keys, neighbours[name])]
        for name in ("transaction_id", "neighbour_id")
    )
    distances = neighbours.distance.to_numpy().reshape(-1, 5)
    assert (neighbours.transaction_id != neighbours.neighbour_id).all()
    assert np.allclose(
        neighbours.distance, np.linalg.norm(query_points - neighbour_points, axis=1)
    )
    assert (distances <= true_distances[:, -1:] + 1e-9).mean() >= 0.9
    assert (distances <= 2 * true_distances + 1e-9).all()


def test_candidate_pair_count_scales_linearly_on_isotropic_features(spark, monkeypatch):
    pair_counts = []

    def with_pair_counting(group_fn):
        def count_pairs(*args):
            groups = group_fn(*args)
            pair_counts[-1] += (
                groups.groupBy(groups.columns[0])
                .count()
                .selectExpr("sum(count * count)")
                .first()[0]
            )
            return groups

        return count_pairs

    for name in ("candidate_blocks", "neighbourhoods"):
        monkeypatch.setattr(
            near_neighbours, name, with_pair_counting(getattr(near_neighbours, name))
        )
    budget = near_neighbours.SearchBudget(orders=6, block_rows=64)
    for n in (1024, 4096):
        pair_counts.append(0)
        points = np.random.default_rng(n).normal(size=(n, 40))
        neighbours = as_pandas(
            near_neighbours.approximate_neighbours(
                make_vector_df(spark, points), effort=budget
            )
        )
        kth_distances = np.array(
            [row[3] for row in brute_force_neighbours(np.arange(n), points)[4::5]]
        )
        assert (
            len(neighbours) == 5 * n
            and (
                neighbours.distance <= kth_distances[neighbours.transaction_id] + 1e-9
            ).mean()
            >= 0.9
        )
    assert pair_counts[1] <= 4.2 * pair_counts[0]


@pytest.mark.parametrize(
    ("effort", "ends_exact"),
    [
        (
            near_neighbours.SearchBudget(orders=2, block_rows=32, tracked=10, passes=1),
            False,
        ),
        (
            near_neighbours.SearchBudget(orders=1, block_rows=750, tracked=5, passes=0),
            True,
        ),
    ],
)
def test_search_continues_when_first_round_recall_is_low(spark, effort, ends_exact):
    points = np.random.default_rng(5).normal(size=(1500, 200 if ends_exact else 10))
    neighbours = as_pandas(
        near_neighbours.approximate_neighbours(
            make_vector_df(spark, points), effort=effort
        )
    )
    kth_distances = np.array(
        [row[3] for row in brute_force_neighbours(np.arange(1500), points)[4::5]]
    )
    recall = (
        neighbours.distance <= kth_distances[neighbours.transaction_id] + 1e-9
    ).mean()
    assert (
        len(neighbours)
        == len(neighbours.drop_duplicates(["transaction_id", "neighbour_id"]))
        == 5 * 1500
    )
    assert recall >= 0.9 and (recall == 1) == ends_exact


def test_oversampling_interpolates_between_exact_neighbours(spark, awkward_data):
    rows = as_pandas(datasets.oversample_fraud(spark, awkward_data))
    real = rows[~rows.is_synthetic]
    synthetic = rows[rows.is_synthetic]
    frauds = real[real.is_fraud == 1].set_index("transaction_id").features
    pairs = {
        (row[0], row[2])
        for row in brute_force_neighbours(frauds.index.to_numpy(), np.vstack(frauds))
    }
    assert len(synthetic) == (real.is_fraud == 0).sum() // 10 - len(frauds) > 0
    assert synthetic.transaction_id.isna().all() and real[
        ["base_id", "neighbour_id", "gap"]
    ].isna().all(axis=None)
    for row in synthetic.itertuples():
        base = frauds[row.base_id]
        neighbour = frauds[row.neighbour_id]
        assert (
            (row.base_id, row.neighbour_id) in pairs
            and 0 <= row.gap < 1
            and row.is_fraud == 1
        )
        assert np.allclose(row.features, base + row.gap * (neighbour - base))


def test_deduplicates_pairs_sharing_multiple_hubs():
    hubs = [[7, 8, 9], [9, 8, 7], [9], [6]]
    vectors = [[0.0], [3.0], [4.0], [0.5]]
    members = pa.table(
        {"key": [2, 1, 3, 4], "radius": [3.5] * 4, "features": vectors, "hubs": hubs}
    )
    pairs = near_neighbours._find_closer_pairs(members).to_pylist()
    assert sorted(tuple(pair.values()) for pair in pairs) == [
        (1, 2, 3),
        (1, 3, 1),
        (2, 1, 3),
        (3, 1, 1),
    ]
