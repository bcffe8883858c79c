import shutil
import zlib

import numpy as np
import pyarrow as pa
import pytest

from riskloom.llm import jobs, latent_space
from riskloom.llm.quality_classifier import QualityClassifier
from riskloom.sources.tables import read_table
from tests.llm.samples import EDGE_CASE_TEXTS, documents
from tests.support import as_pandas, assert_same_rows, pairwise_auc, read_arrow_table


def test_predicts_held_out_quality_without_label_leakage(spark, medium_data, tmp_path):
    scores = jobs.quality_scores(spark, medium_data).toArrow()
    labels = read_arrow_table(medium_data, "labels").to_pandas()
    rows = scores.to_pandas().merge(labels).query("held_out")
    assert (rows.predicted == rows.quality).mean() >= 0.95 and pairwise_auc(
        rows.score, rows.quality
    ) >= 0.95
    assert (rows.predicted == (rows.score >= 0.7)).all()

    held_out = labels.doc_id.map(lambda doc_id: zlib.crc32(b"%d" % doc_id) % 4 == 2)
    labels.assign(quality=labels.quality.mask(held_out, 1 - labels.quality)).to_parquet(
        tmp_path / "labels.parquet"
    )
    shutil.copy(f"{medium_data}/documents.parquet", tmp_path)
    assert_same_rows(jobs.quality_scores(spark, str(tmp_path)), scores)


def test_scores_match_reference_weighted_knn(spark, odd_data):
    docs = read_table(spark, odd_data, "documents")
    model = QualityClassifier.fit(
        docs, read_table(spark, odd_data, "labels"), max_examples=60
    )
    assert 50 < len(model.labels) <= 60

    def reference_score(text: str | None) -> float:
        counts = latent_space.term_counts(pa.array([text], pa.string()))
        cosines = model.vectors @ model.space.embed(counts)[0]
        is_neighbour = (cosines >= np.sort(cosines)[-5] - 1e-9) & (cosines > 0)
        return (
            np.average(model.labels[is_neighbour], weights=cosines[is_neighbour])
            if counts.any()
            else 0.0
        )

    expected = list(
        map(
            reference_score, read_arrow_table(odd_data, "documents")["text"].to_pylist()
        )
    )
    assert as_pandas(model.score(docs, neighbours=5)).score.tolist() == pytest.approx(
        expected, abs=1e-8
    )


def test_score_includes_tied_neighbours_and_defaults_to_half_without_labels(spark):
    docs = documents(spark, ["the same words"] * 4 + [None])
    labels = spark.range(4).selectExpr("id AS doc_id", "int(id > 0) AS quality")
    for train_labels, expected_score in ((labels, 0.75), (labels.limit(0), 0.5)):
        scores = QualityClassifier.fit(docs, train_labels).score(docs, neighbours=1)
        assert [row.score for row in sorted(scores.collect())] == [
            expected_score
        ] * 4 + [0.0]


def test_term_counts_cover_all_words_and_are_independent_of_batching():
    counts = latent_space.term_counts(pa.array(EDGE_CASE_TEXTS))
    for text, doc_counts in zip(EDGE_CASE_TEXTS, counts):
        words = (text or "").encode().split()
        assert (doc_counts[:-1].sum(), doc_counts[-1]) == (
            2 * len(words),
            sum(map(bytes.__eq__, words, words[1:])),
        )
        assert (
            latent_space.term_counts(pa.array([text], pa.string()))[0] == doc_counts
        ).all()


def test_latent_space_is_spanned_by_top_singular_vectors():
    rng = np.random.default_rng(0)
    weights = np.ones(latent_space.N_TERMS)
    topics = rng.gamma(0.1, 30, (4, latent_space.N_TERMS))
    counts = rng.poisson(topics[rng.integers(4, size=200)])
    space = latent_space.LatentSpace.fit(
        lambda: np.split(counts, 4), weights, rank=4, seed=1
    )
    top_vectors = np.linalg.svd(
        np.sqrt(counts / counts.sum(axis=1, keepdims=True)), full_matrices=False
    ).Vh[:4]
    assert np.linalg.norm(top_vectors @ space.directions, axis=1) == pytest.approx(
        1, abs=1e-6
    )
