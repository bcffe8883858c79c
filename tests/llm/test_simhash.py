import math
import re
from itertools import combinations

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from riskloom.llm import components, hamming, jobs, simhash
from riskloom.runtime import create_local_df
from tests.llm.samples import EDGE_CASE_TEXTS, prose
from tests.support import as_pandas, assert_same_rows, read_arrow_table


def plain_fingerprint(text: str | None) -> int:
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]+", lambda match: match[0].lower(), text or ""),
    )
    starts = range(max(1, len(words) - 3)) if words else []
    hashes = np.array(
        [
            xxh64_intdigest(" ".join(words[start : start + 4]).encode(), 42)
            for start in starts
        ],
        np.uint64,
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def reachability_matrix(fingerprints: np.ndarray, max_distance: int = 4) -> np.ndarray:
    reachable = np.bitwise_count(fingerprints[:, None] ^ fingerprints) <= max_distance
    while (
        (next_reachable := reachable.astype(float) @ reachable > 0) != reachable
    ).any():
        reachable = next_reachable
    return reachable


def test_near_duplicate_components_match_brute_force(spark, odd_data):
    docs = read_arrow_table(odd_data, "documents")
    ids = docs["doc_id"].to_pylist()
    fingerprints = list(map(plain_fingerprint, docs["text"].to_pylist()))
    groups = (
        [ids[i] for i in np.flatnonzero(row)]
        for row in reachability_matrix(np.array(fingerprints, np.uint64))
    )
    expected = [
        (
            doc_id,
            f"{fingerprint:016x}",
            min(set(group) - {None}, default=None),
            len(group),
        )
        for doc_id, fingerprint, group in zip(ids, fingerprints, groups)
    ]
    schema = "doc_id long, fingerprint string, component_id long, component_size long"
    assert_same_rows(
        jobs.near_copies(spark, odd_data).drop("kept"),
        create_local_df(spark, expected, schema),
    )


def test_chunked_simhash_matches_reference_fingerprint(monkeypatch):
    monkeypatch.setattr(simhash, "STRETCH_BYTES", 5)
    monkeypatch.setattr(simhash, "LOT_SHINGLES", 3)
    for text in [prose(1, 99), *EDGE_CASE_TEXTS]:
        assert simhash.simhash((text or "").encode()) % 2**64 == plain_fingerprint(text)


@pytest.mark.parametrize("n_fingerprints", [1, 10**10, 10**12])
def test_any_four_bit_flips_leave_at_least_one_blocking_key_unchanged(n_fingerprints):
    masks = np.array(hamming.block_masks(4, n_fingerprints)).view(np.uint64)
    flips = (np.uint64(1) << np.array(list(combinations(range(64), 4)), np.uint64)).sum(
        axis=1
    )
    assert np.any([flips & mask == 0 for mask in masks], axis=0).all()


@pytest.mark.parametrize("n_strays", [0, 1, 40])
def test_pairs_unlinked_nodes_with_entire_bucket_and_skips_connected_chunks(
    spark, monkeypatch, n_strays
):
    monkeypatch.setattr(hamming, "CHUNK_ROWS", 16)
    members, n_oversized = hamming.assign_buckets(
        spark.range(400).toDF("fingerprint"), [0]
    )
    labels = spark.range(n_strays, 400).selectExpr("id AS node", "399L AS label")
    rows = as_pandas(hamming.assign_unlinked_cells(members, labels))
    candidate_counts = (
        rows[rows.fingerprint < n_strays]
        .merge(rows, on="cell")
        .groupby("fingerprint_x")
        .fingerprint_y.nunique()
    )
    assert n_oversized == 1 and candidate_counts.tolist() == [400] * n_strays
    assert len(rows) <= 2 * 400 * math.ceil(n_strays / 16)


def test_finds_edges_across_chunks(spark, monkeypatch):
    monkeypatch.setattr(hamming, "CHUNK_ROWS", 8)
    monkeypatch.setattr(hamming, "block_masks", lambda *_: [0])
    near_duplicate_pairs = [
        (value, value ^ 0b1111)
        for value in np.random.default_rng(3).integers(2**63, size=100).tolist()
    ]
    df = create_local_df(
        spark,
        [(value,) for pair in near_duplicate_pairs for value in pair],
        "fingerprint long",
    )
    assert set(map(frozenset, hamming.find_spanning_edges(df, 4).collect())) == set(
        map(frozenset, near_duplicate_pairs)
    )


def test_connected_components_contracts_path_and_star_graphs(spark, monkeypatch):
    monkeypatch.setattr(components, "FINAL_LINKS", 30)
    edges = (
        [(i, i + 1) for i in range(200)]
        + [(-1, -i) for i in range(2, 100)]
        + [(500, 501), (501, 500), (7, 7)]
    )
    labels = components.connected_components(
        create_local_df(spark, edges, "a long, b long")
    )
    assert sorted(
        row["count"] for row in labels.groupBy("label").count().collect()
    ) == [2, 99, 201]
