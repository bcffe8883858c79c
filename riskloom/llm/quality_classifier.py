"""Score document quality with a weighted k-nearest-neighbours classifier in a latent semantic space."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, broadcast, lit, size, xxhash64

from riskloom.llm.corpus import text_hash
from riskloom.llm.latent_space import (
    N_TERMS,
    LatentSpace,
    inverse_document_frequencies,
    term_counts,
)
from riskloom.llm.slices import map_column
from riskloom.runtime import materialize

MAX_EXAMPLES = 8192
SVD_RANK = 64
N_NEIGHBOURS = 15
BLOCK_ROWS = 64
# Cosine similarities within this tolerance are treated as ties, to allow for floating-point error.
TIE_TOLERANCE = 1e-9


def _sparse_term_counts(texts: pa.Array) -> list:
    rows = term_counts(texts).astype(np.int32)
    return [
        [np.flatnonzero(row).astype(np.int16) for row in rows],
        [row[row > 0] for row in rows],
    ]


def _sample_training_examples(
    docs: DataFrame, labels: DataFrame, limit: int, seed: int
) -> pa.Table:
    """Collect term counts and labels for the ``limit`` labelled documents with the lowest ID hashes, in fixed order."""
    mean_labels = (
        labels.select("doc_id", "quality")
        .dropna()
        .groupBy("doc_id")
        .agg(avg("quality").alias("label"))
    )
    sample_key = xxhash64(lit(seed), "doc_id")
    matched_labels = mean_labels.join(docs.select("doc_id"), "doc_id", "left_semi")
    sampled_labels = materialize(
        matched_labels.orderBy(sample_key, "doc_id").limit(limit)
    )
    texts = (
        docs.select("doc_id", "text")
        .join(broadcast(sampled_labels), "doc_id")
        .select("*", text_hash())
    )
    features = map_column(
        texts, ["text"], _sparse_term_counts, "terms array<short>, counts array<int>"
    )
    deduplicated = features.filter(size("terms") > 0).distinct()
    return (
        deduplicated.orderBy(sample_key, "doc_id", "text_hash").limit(limit).toArrow()
    )


@dataclass(frozen=True)
class QualityClassifier:
    """A k-NN model holding a latent space and labelled unit vectors. It takes about 5 MB with default settings."""

    space: LatentSpace
    vectors: np.ndarray
    labels: np.ndarray

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        max_examples: int = MAX_EXAMPLES,
        rank: int = SVD_RANK,
        seed: int = 42,
    ) -> "QualityClassifier":
        """Fit the classifier on ``labels`` (doc_id, quality: 1 good, 0 bad).

        IDF weights are computed over all of ``docs``. The latent space and training vectors come from a deterministic
        random sample of at most ``max_examples`` labelled documents, which bounds the data collected and broadcast.
        Null labels and texts without words are dropped, duplicate rows count once, and conflicting labels are averaged.
        """
        examples = _sample_training_examples(docs, labels, max_examples, seed)

        def iter_count_blocks() -> Iterator[np.ndarray]:
            for batch in examples.to_batches(max_chunksize=4 * BLOCK_ROWS):
                counts = np.zeros((batch.num_rows, N_TERMS), np.int32)
                terms = batch["terms"]
                rows = np.repeat(np.arange(batch.num_rows), terms.value_lengths())
                counts[rows, terms.flatten().to_numpy()] = (
                    batch["counts"].flatten().to_numpy()
                )
                yield counts

        space = LatentSpace.fit(
            iter_count_blocks, inverse_document_frequencies(docs), rank, seed
        )
        vectors = np.concatenate(
            [
                np.empty((0, space.directions.shape[1])),
                *map(space.embed, iter_count_blocks()),
            ]
        )
        return cls(space, vectors, examples["label"].to_numpy())

    def vote(self, vectors: np.ndarray, neighbours: int) -> np.ndarray:
        """Return the mean label of each unit vector's nearest neighbours, weighted by cosine similarity."""
        if not len(self.labels):
            return np.full(len(vectors), 0.5)
        similarities = vectors @ self.vectors.T
        kth = max(0, len(self.labels) - neighbours)
        thresholds = np.maximum(
            np.partition(similarities, kth, axis=1)[:, kth] - TIE_TOLERANCE,
            TIE_TOLERANCE,
        )
        rows, neighbour_idx = np.divmod(
            np.flatnonzero(similarities >= thresholds[:, None]), len(self.labels)
        )
        weights = similarities[rows, neighbour_idx]
        weighted_sum, total_weight = (
            np.bincount(rows, w, len(vectors))
            for w in (weights * self.labels[neighbour_idx], weights)
        )
        return np.divide(
            weighted_sum,
            total_weight,
            out=np.full(len(vectors), self.labels.mean()),
            where=total_weight > 0,
        )

    def score(self, docs: DataFrame, neighbours: int = N_NEIGHBOURS) -> DataFrame:
        """Return doc_id and a score from 0 to 1 for each row. The score depends only on the row's full text.

        Every document is compared with every training example, in blocks of ``BLOCK_ROWS`` and without a shuffle.
        Examples tied with the k-th neighbour are included, and only positive similarities count. Null texts and texts
        without words score 0. A text with no similar example gets the mean training label, or 0.5 if there are no
        examples.
        """
        broadcast_model = docs.sparkSession.sparkContext.broadcast(self)

        def score_batch(texts: pa.Array) -> list:
            model = broadcast_model.value
            counts = term_counts(texts)
            blocks = np.split(
                model.space.embed(counts), range(BLOCK_ROWS, len(counts), BLOCK_ROWS)
            )
            scores = np.concatenate([model.vote(block, neighbours) for block in blocks])
            return [np.where(counts.any(axis=1), scores.round(9), 0.0)]

        return map_column(
            docs.select("doc_id", "text"), ["text"], score_batch, "score double"
        )
