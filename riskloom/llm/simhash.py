"""Near-duplicate detection with SimHash (Charikar, 2002)."""

import re
from collections.abc import Iterator
from itertools import chain, islice, repeat, tee

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit
from xxhash import xxh64_intdigest

from riskloom.llm.components import connected_components, relabel
from riskloom.llm.corpus import HASHED_ROW_BYTES, apply_dedup_decisions, text_hash
from riskloom.llm.hamming import FINGERPRINT_BITS, find_spanning_edges
from riskloom.llm.slices import as_bytes, map_column
from riskloom.operators.joins import lookup_join
from riskloom.runtime import materialize

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
HASH_SEED = 42

# Long texts are tokenized and hashed in chunks. The per-bit counts for one batch of shingles must fit in 16 bits.
STRETCH_BYTES = 1 << 18
LOT_SHINGLES = 1 << 15
_SPACE_OR_END = re.compile(rb"\s|\Z")


def _iter_text_chunks(text: bytes) -> Iterator[bytes]:
    start = 0
    while start < len(text):
        stop = _SPACE_OR_END.search(text, min(start + STRETCH_BYTES, len(text))).end()
        yield text[start:stop]
        start = stop


def _iter_shingles(text: bytes, shingle_words: int) -> Iterator[bytes]:
    words = chain.from_iterable(
        chunk.lower().split() for chunk in _iter_text_chunks(text)
    )
    first_words = list(islice(words, shingle_words))
    word_iters = tee(chain(first_words, words), len(first_words))
    return map(
        b" ".join,
        zip(
            *(
                islice(word_iter, offset, None)
                for offset, word_iter in enumerate(word_iters)
            )
        ),
    )


def simhash(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """Compute a signed 64-bit fingerprint by per-bit majority vote over the XXH64 hashes of the text's shingles.

    The text is split on ASCII whitespace with A-Z lowercased. Repeated shingles count once per occurrence, and tied
    bits are 0. A text shorter than ``shingle_words`` forms a single shingle, and one with no words has fingerprint 0.
    """
    hashes = map(
        xxh64_intdigest, _iter_shingles(text, shingle_words), repeat(HASH_SEED)
    )
    bit_counts = np.zeros(FINGERPRINT_BITS, np.int64)
    n_shingles = 0
    while len(batch := np.fromiter(islice(hashes, LOT_SHINGLES), "<u8")):
        bit_counts += (
            np.unpackbits(batch.view(np.uint8))
            .reshape(-1, FINGERPRINT_BITS)
            .sum(axis=0, dtype=np.uint16)
        )
        n_shingles += len(batch)
    return int.from_bytes(
        np.packbits(2 * bit_counts > n_shingles).tobytes(), "little", signed=True
    )


def _compute_dedup_decisions(
    docs: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    if shingle_words < 1:
        raise ValueError("a shingle has at least one word")

    def compute_fingerprints(texts: pa.Array) -> list:
        return [[simhash(text, shingle_words) for text in as_bytes(texts)]]

    texts_df = docs.select("doc_id", text_hash(), "text")
    hashed_df = materialize(
        map_column(texts_df, ["text"], compute_fingerprints, "fingerprint long")
    )
    labels_df = connected_components(
        find_spanning_edges(
            materialize(hashed_df.select("fingerprint").distinct()), max_distance
        )
    )
    labelled_df = materialize(
        relabel(hashed_df.withColumn("label", col("fingerprint")), "label", labels_df)
    )

    agg_exprs = (
        F.min("doc_id").alias("first_id"),
        F.min("text_hash").alias("first_hash"),
        count("*").alias("n_rows"),
    )
    components_df = materialize(
        labelled_df.groupBy("label").agg(*agg_exprs).filter("n_rows > 1")
    )
    component_id = coalesce("first_id", "doc_id")
    is_first_without_id = component_id.isNull() & (
        coalesce("first_hash", "text_hash") == col("text_hash")
    )
    return lookup_join(
        labelled_df, components_df, "label", components_df.count() * HASHED_ROW_BYTES
    ).select(
        "doc_id",
        "fingerprint",
        component_id.alias("component_id"),
        coalesce("n_rows", lit(1)).alias("component_size"),
        coalesce(component_id == col("doc_id"), is_first_without_id).alias("kept"),
        "text_hash",
    )


def find_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return doc_id, fingerprint (see ``simhash``), component_id, component_size and kept for each input row.

    Fingerprints within Hamming distance ``max_distance`` are linked, including that of null and empty texts.
    component_id is the smallest id in the row's connected component, and that document is kept. A component with only
    null ids has a null component_id and keeps one text. Duplicate rows each count toward component_size and get the
    same decision. Fingerprints are deduplicated before comparison, so exact copies add no comparison cost.
    """
    return _compute_dedup_decisions(docs, shingle_words, max_distance).drop("text_hash")


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return the one row per component that ``find_near_duplicates`` keeps, with all its columns."""
    return apply_dedup_decisions(
        docs, _compute_dedup_decisions(docs, shingle_words, max_distance)
    )
