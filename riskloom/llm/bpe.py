"""Byte-level byte-pair encoding (BPE) and decoding.

Encoding is vectorized across words. Each task concatenates the distinct words of thousands of documents, indexes every
adjacent token pair by its merge rank, and applies the merges to all words at once in rank order.
"""

import base64
import heapq
from array import array
from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from functools import cached_property
from itertools import accumulate, count, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from riskloom.llm.slices import (
    SliceSize,
    as_bytes,
    as_strings,
    map_column,
    prepare_workers,
    slice_batches,
)

# Pre-tokenization regex for the 50k rank files.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Packed token ids are little-endian unsigned 32-bit integers.
PACKED_ID = np.dtype("<u4")

# Amount of text per merge pass, and per chunk held in memory as strings, ids or decoded bytes.
MERGE_SLICE_SIZE = SliceSize(n_bytes=8 << 20, n_rows=1 << 20)
CHUNK_SIZE = SliceSize(n_bytes=1 << 18)
# Batch size for building the initial pair index.
INDEXED_AT_ONCE = 1 << 17
# Texts longer than this are split into words lazily instead of into a list.
LISTED_CHARS = 1 << 20
_NONE = -1


class _MergeTable:
    """Vectorized lookup from token pair to merge rank, covering every split of a token into two tokens."""

    def __init__(self, ranks: dict[bytes, int]):
        splits = (
            (token[:i], token[i:], rank)
            for token, rank in ranks.items()
            for i in range(1, len(token))
        )
        merges = [
            (ranks[a] << 32 | ranks[b], rank)
            for a, b, rank in splits
            if a in ranks and b in ranks
        ]
        self._pairs, self._ranks = np.array(
            [*sorted(merges), (np.iinfo(np.int64).max, _NONE)]
        ).T.copy()
        self.byte_ids = np.array(
            [ranks[bytes([byte])] for byte in range(256)], np.int32
        )

    def ranks_of(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        pairs = left.astype(np.int64) << 32 | right
        indices = self._pairs.searchsorted(pairs)
        return np.where(self._pairs[indices] == pairs, self._ranks[indices], _NONE)


class _MergeState:
    """Words represented as linked lists of tokens, with each token stored at the position of its first byte.

    ``_index`` maps each merge rank to the positions where its pair was seen, and ``_pair_rank`` is used to filter out
    stale entries. Each merge looks up only the two new pairs it creates.
    """

    def __init__(self, words: Sequence[bytes], merges: _MergeTable):
        self._merges = merges
        self._tokens = merges.byte_ids[np.frombuffer(b"".join(words), np.uint8)]
        self._bounds = np.fromiter(accumulate(map(len, words), initial=0), np.int64)
        positions = np.arange(len(self._tokens), dtype=np.int32)
        self._next = positions + 1
        self._previous = positions - 1
        starts = self._bounds[self._bounds < len(positions)]
        self._previous[starts] = self._next[starts - 1] = _NONE
        self._pair_rank = np.full(len(positions), _NONE, np.int32)
        self._index: dict[int, bytearray] = {}
        self._pending: list[int] = []
        for start in range(0, len(positions), INDEXED_AT_ONCE):
            self._note_pairs(positions[start : start + INDEXED_AT_ONCE])

    def _note_pairs(self, left_pos: np.ndarray) -> None:
        left_pos = left_pos[self._next[left_pos] != _NONE]
        ranks = self._pair_rank[left_pos] = self._merges.ranks_of(
            self._tokens[left_pos], self._tokens[self._next[left_pos]]
        )
        order = ranks.argsort()
        left_pos = left_pos[order]
        ranks = np.concatenate([[_NONE], ranks[order]])
        starts = (ranks[1:] != ranks[:-1]).nonzero()[0]
        for rank, (start, stop) in zip(
            ranks[starts + 1].tolist(), pairwise([*starts.tolist(), None])
        ):
            if rank not in self._index:
                self._index[rank] = bytearray()
                heapq.heappush(self._pending, rank)
            self._index[rank] += left_pos[start:stop].tobytes()

    def _leftmost(self, left_pos: np.ndarray) -> np.ndarray:
        """Resolve overlapping pairs, as in "aaaa", by selecting every other pair starting from the leftmost."""
        overlaps = self._next[left_pos[:-1]] == left_pos[1:]
        if not overlaps.any():
            return left_pos
        indices = np.arange(len(left_pos))
        run_starts = np.maximum.accumulate(
            np.where(np.append(False, overlaps), 0, indices)
        )
        return left_pos[(indices - run_starts) % 2 == 0]

    def _merge(self, left_pos: np.ndarray, rank: int) -> None:
        right_pos = self._next[left_pos]
        self._tokens[left_pos] = rank
        self._tokens[right_pos] = self._pair_rank[right_pos] = self._pair_rank[
            left_pos
        ] = _NONE
        next_pos = self._next[left_pos] = self._next[right_pos]
        self._previous[next_pos[next_pos != _NONE]] = left_pos[next_pos != _NONE]
        prev_pos = self._previous[left_pos]
        # Skip predecessors that were just merged, since they are already in left_pos.
        self._note_pairs(
            np.concatenate(
                [
                    left_pos,
                    prev_pos[(prev_pos != _NONE) & (self._tokens[prev_pos] != rank)],
                ]
            )
        )

    def run(self) -> pa.ListArray:
        """Apply all merges in rank order and return the token ids of each word."""
        while self._pending:
            rank = heapq.heappop(self._pending)
            candidates = np.frombuffer(self._index.pop(rank), np.int32)
            if len(left_pos := candidates[self._pair_rank[candidates] == rank]):
                self._merge(self._leftmost(np.sort(left_pos)), rank)
            if self._pending and self._pending[0] < rank:
                raise ValueError(
                    f"the ranks are not in merge order: token {self._pending[0]} is made from {rank}"
                )
        token_pos = np.flatnonzero(self._tokens != _NONE)
        return pa.ListArray.from_arrays(
            token_pos.searchsorted(self._bounds), self._tokens[token_pos]
        )


def _to_list_array(
    lengths: Iterable[int], values: pa.Array | np.ndarray
) -> pa.ListArray:
    return pa.ListArray.from_arrays(list(accumulate(lengths, initial=0)), values)


def _pack_ids(id_lists: pa.ListArray) -> pa.Array:
    return pa.array(
        [ids.values.to_numpy().astype(PACKED_ID).tobytes() for ids in id_lists],
        pa.binary(),
    )


def _unpack_ids(packed: pa.Array) -> pa.ListArray:
    id_lists = [np.frombuffer(ids, PACKED_ID) for ids in as_bytes(packed)]
    return _to_list_array(map(len, id_lists), np.concatenate(id_lists).astype(np.int32))


class BytePairCodec:
    """BPE tokenizer defined by a vocabulary of byte strings ranked in merge order and a pre-tokenization regex.

    A token's rank is its id. Letter and digit classes follow the Unicode version supported by the ``regex`` package.
    """

    def __init__(self, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN):
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError(
                "a byte-level vocabulary needs a token for each of the 256 bytes"
            )
        self.ranks = ranks
        self._pattern = regex.compile(pattern)

    @classmethod
    def load(
        cls, rank_file: str | Path, pattern: str = SPLIT_PATTERN
    ) -> "BytePairCodec":
        """Load a vocabulary file with one Base64-encoded token and its rank per line."""
        lines = filter(
            None, map(bytes.split, Path(rank_file).read_bytes().splitlines())
        )
        return cls(
            {base64.b64decode(token): int(rank) for token, rank in lines}, pattern
        )

    @cached_property
    def _merges(self) -> _MergeTable:
        return _MergeTable(self.ranks)

    @cached_property
    def _spellings(self) -> pa.Array:
        id_to_token = {rank: token for token, rank in self.ranks.items()}
        return pa.array(map(id_to_token.get, range(max(id_to_token) + 1)), pa.binary())

    def _words(self, text: str) -> Iterable[str]:
        if len(text) <= LISTED_CHARS and not self._pattern.groups:
            return self._pattern.findall(text, concurrent=False)
        return (match[0] for match in self._pattern.finditer(text))

    def _numbered_words(
        self, chunks: Iterable[Iterable[str]]
    ) -> tuple[list[bytes], list[tuple[array, list[int]]]]:
        """Dictionary-encode the words. Return the distinct words and each chunk's word indices and text offsets."""
        word_to_index = defaultdict(count().__next__)
        indexed_chunks = []
        for texts in chunks:
            word_indices, offsets = array("i"), [0]
            for text in texts:
                word_indices.extend(map(word_to_index.__getitem__, self._words(text)))
                offsets.append(len(word_indices))
            indexed_chunks.append((word_indices, offsets))
        return [word.encode() for word in word_to_index], indexed_chunks

    def encode_lots(self, chunks: Iterable[Iterable[str]]) -> Iterator[pa.ListArray]:
        """Yield each chunk's token ids per text, using a single merge pass over the distinct words of all chunks."""
        words, indexed_chunks = self._numbered_words(chunks)
        distinct_word_tokens = _MergeState(words, self._merges).run()
        for word_indices, offsets in indexed_chunks:
            word_tokens = distinct_word_tokens.take(np.asarray(word_indices))
            yield pa.ListArray.from_arrays(
                word_tokens.offsets.take(offsets), word_tokens.values
            )

    def encode(self, texts: Iterable[str]) -> pa.ListArray:
        """Return the token ids of each text."""
        return next(self.encode_lots([texts]))

    def decode(self, id_lists: pa.ListArray) -> pa.Array:
        """Decode each list of token ids to bytes, or to null if it contains a null or out-of-vocabulary id."""
        ids = id_lists.flatten()
        in_range = pc.and_(pc.greater_equal(ids, 0), pc.less(ids, len(self._spellings)))
        tokens = self._spellings.take(pc.if_else(in_range, ids, None))
        return pc.binary_join(
            _to_list_array(id_lists.value_lengths().fill_null(0).to_pylist(), tokens),
            b"",
        )


def encode(
    docs: DataFrame,
    codec: BytePairCodec,
    packed: bool = False,
    round_trip: bool = False,
) -> DataFrame:
    """Tokenize each row, returning doc_id and ids: an integer array, or binary with four bytes per id if ``packed``.

    Special tokens are not supported and are encoded as ordinary text. Null or empty text produces no ids. Each task
    applies the merges to its own partition, so neither words nor ids are shuffled. ``round_trip`` adds the same
    ``decoded`` column as ``decode`` without needing a second Python worker per task.
    """
    prepare_workers(docs.sparkSession)
    broadcast_codec = docs.sparkSession.sparkContext.broadcast(codec)
    texts_df = docs.select("doc_id", "text")
    output_ddl = ("ids binary" if packed else "ids array<int>") + (
        ", decoded binary" if round_trip else ""
    )
    schema = StructType([texts_df.schema[0], *StructType.fromDDL(output_ddl)])

    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for merge_slice in slice_batches(batches, "text", MERGE_SLICE_SIZE):
            chunks = list(slice_batches([merge_slice], "text", CHUNK_SIZE))
            for chunk, ids in zip(
                chunks,
                broadcast_codec.value.encode_lots(
                    as_strings(chunk["text"]) for chunk in chunks
                ),
            ):
                decoded = [broadcast_codec.value.decode(ids)] if round_trip else []
                yield pa.record_batch(
                    [chunk["doc_id"], _pack_ids(ids) if packed else ids, *decoded],
                    schema.names,
                )

    return texts_df.mapInArrow(encode_partition, schema)


def decode(df: DataFrame, codec: BytePairCodec) -> DataFrame:
    """Decode ``ids`` (array or packed) into a ``decoded`` column, replacing any existing column of that name.

    The column is binary because truncating a list of ids can split a multi-byte character. A null ``ids`` value
    decodes to empty bytes, and a list with an out-of-vocabulary id decodes to null.
    """
    broadcast_codec = df.sparkSession.sparkContext.broadcast(codec)
    ids_type = df.schema["ids"].dataType.simpleString()

    def decode_batch(ids: pa.Array) -> list:
        return [
            ids,
            broadcast_codec.value.decode(
                _unpack_ids(ids) if ids_type == "binary" else ids
            ),
        ]

    return map_column(df, ["ids"], decode_batch, f"ids {ids_type}, decoded binary")
