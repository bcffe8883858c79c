"""Latent semantic analysis (Deerwester et al., 1990): hashed TF-IDF projected onto its top singular vectors."""

import string
import zlib
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from riskloom.llm.slices import slice_batches
from riskloom.runtime import ship_package

# Each word yields two terms, hashed into separate index ranges: its stem (lowercased, surrounding punctuation stripped)
# and its word shape, such as "Aa," or "A!". The last term counts consecutive repeated words.
N_STEM_TERMS = 1791
N_SHAPE_TERMS = 256
N_TERMS = N_STEM_TERMS + N_SHAPE_TERMS + 1

POWER_ITERATIONS = 4
N_OVERSAMPLES = 16

# Maps each byte to its word-shape character. Non-ASCII bytes are treated as lowercase letters.
_SHAPE_OF_BYTE = bytes.maketrans(
    (string.ascii_uppercase + string.digits + string.ascii_lowercase).encode()
    + bytes(range(128, 256)),
    b"A" * 26 + b"0" * 10 + b"a" * (26 + 128),
)


def _hash_lines(lines: bytes, n_buckets: int) -> np.ndarray:
    return np.fromiter(map(zlib.crc32, lines.split(b"\n")), np.int64) % n_buckets


def _join_lines(words: pa.Array) -> bytes:
    return pc.binary_join(
        pa.ListArray.from_arrays([0, len(words)], words.cast(pa.binary())), b"\n"
    )[0].as_py()


def _hash_stems(words: pa.Array) -> np.ndarray:
    return _hash_lines(
        _join_lines(pc.ascii_lower(pc.ascii_trim(words, string.punctuation))),
        N_STEM_TERMS,
    )


def _hash_shapes(words: pa.Array) -> np.ndarray:
    char_classes = np.frombuffer(_join_lines(words).translate(_SHAPE_OF_BYTE), np.uint8)
    is_run_start = (np.diff(char_classes, prepend=-1) != 0) | (
        char_classes == ord("\n")
    )
    return N_STEM_TERMS + _hash_lines(
        char_classes[is_run_start].tobytes(), N_SHAPE_TERMS
    )


def term_counts(texts: pa.Array) -> np.ndarray:
    """Return the document-term count matrix of the full texts. Each distinct word is hashed only once."""
    tokens = pc.ascii_split_whitespace(texts.fill_null(""))
    is_word = pc.not_equal(tokens.flatten(), "")
    words = tokens.flatten().filter(is_word).dictionary_encode()
    word_ids = words.indices.to_numpy()
    row_offsets = pc.list_parent_indices(tokens).filter(is_word).to_numpy() * N_TERMS
    repeat_indices = (
        row_offsets[1:][
            (word_ids[1:] == word_ids[:-1]) & (row_offsets[1:] == row_offsets[:-1])
        ]
        + N_TERMS
        - 1
    )
    counts = np.bincount(repeat_indices, minlength=len(texts) * N_TERMS)
    for hash_fn in (_hash_stems, _hash_shapes):
        counts += np.bincount(
            row_offsets + hash_fn(words.dictionary)[word_ids], minlength=len(counts)
        )
    return counts.reshape(-1, N_TERMS)


def _count_document_frequencies(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Count each term's document frequency in a partition. Index ``N_TERMS`` holds the total document count."""
    n_docs = np.zeros(N_TERMS + 1, np.int64)
    for batch_slice in slice_batches(batches, "text"):
        n_docs += np.append(
            np.count_nonzero(term_counts(batch_slice["text"]), axis=0),
            batch_slice.num_rows,
        )
    yield pa.record_batch(
        {"term": np.flatnonzero(n_docs), "n_docs": n_docs[n_docs > 0]}
    )


def inverse_document_frequencies(docs: DataFrame) -> np.ndarray:
    """Compute the smoothed IDF of each term over all documents."""
    ship_package(docs.sparkSession)
    partial_counts = docs.select("text").mapInArrow(
        _count_document_frequencies, "term long, n_docs long"
    )
    n_docs = np.zeros(N_TERMS + 1)
    for term, count in partial_counts.groupBy("term").sum("n_docs").collect():
        n_docs[term] = count
    return 1 + np.log((1 + n_docs[-1]) / (1 + n_docs[:-1]))


def _normalize_rows(matrix: np.ndarray) -> np.ndarray:
    norms = np.sqrt(np.einsum("ij,ij->i", matrix, matrix))[:, None]
    return np.divide(matrix, norms, out=np.zeros_like(matrix), where=norms > 1e-9)


def _tf_idf(counts: np.ndarray, idf: np.ndarray) -> np.ndarray:
    """Return L2-normalized TF-IDF. Square-root TF damps frequent terms and, unlike log TF, is length-invariant."""
    return _normalize_rows(np.sqrt(counts, dtype=np.float64) * idf)


@dataclass(frozen=True)
class LatentSpace:
    weights: np.ndarray
    directions: np.ndarray

    @classmethod
    def fit(
        cls,
        iter_blocks: Callable[[], Iterable[np.ndarray]],
        idf: np.ndarray,
        rank: int,
        seed: int,
    ) -> "LatentSpace":
        """Find up to ``rank`` singular vectors by subspace iteration (Halko et al., 2011) over term-count blocks."""
        sketch = np.random.default_rng(seed).standard_normal(
            (N_TERMS, rank + N_OVERSAMPLES)
        )
        for _ in range(POWER_ITERATIONS):
            basis = np.linalg.qr(sketch).Q
            matrices = (_tf_idf(counts, idf) for counts in iter_blocks())
            sketch = sum(
                (matrix.T @ (matrix @ basis) for matrix in matrices),
                np.zeros_like(basis),
            )
        eigenvalues, eigenvectors = np.linalg.eigh(basis.T @ sketch)
        return cls(idf, (basis @ eigenvectors[:, eigenvalues > 1e-9])[:, -rank:])

    def embed(self, counts: np.ndarray) -> np.ndarray:
        """Return unit-norm embeddings, or zero vectors for texts with no component in the latent space."""
        return _normalize_rows(_tf_idf(counts, self.weights) @ self.directions)
