"""Count the tokens of a unigram tokenizer (Kudo, 2018) without materializing them.

An Aho-Corasick automaton finds every vocabulary piece in a word. The Viterbi algorithm then tracks only two values
per position: the score of the best segmentation ending there, and its number of pieces.
"""

import heapq
import math
import re
from array import array
from collections.abc import Callable, Iterable
from functools import cached_property
from operator import itemgetter
from pathlib import Path

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from sentencepiece import SentencePieceProcessor

from riskloom.llm.slices import as_strings, map_column

# SentencePiece's whitespace marker, and its penalty for an unknown character relative to the lowest piece score.
SPACE_MARK = "▁"
UNKNOWN_PENALTY = 10.0

MAX_CACHED_WORDS = 600_000
MAX_CACHED_WORD_LENGTH = 32
# Texts longer than this are split into words lazily rather than into a list.
LISTED_CHARS = 1 << 20

_WORD = re.compile(f"{SPACE_MARK}+[^{SPACE_MARK}]*|[^{SPACE_MARK}]+")
_UNREACHED = array("d", [-math.inf])
_NO_PIECES = array("q", [0])


class _TokenCountCache(dict):
    """Per-word token count cache that computes entries on a miss and is cleared when full."""

    def __init__(self, count_fn: Callable[[str], int]):
        super().__init__()
        self._solve = count_fn

    def __missing__(self, word: str) -> int:
        count = self._solve(word)
        if len(self) >= MAX_CACHED_WORDS:
            self.clear()
        if len(word) <= MAX_CACHED_WORD_LENGTH:
            self[word] = count
        return count


class UnigramCounter:
    """Counts the pieces in the best segmentation of normalised text, given each piece's score.

    As in SentencePiece, ties at each position are broken in favour of the longest last piece. With ``byte_fallback``,
    an out-of-vocabulary character counts as one token per UTF-8 byte; otherwise a run of such characters counts as one
    token. Scores are accumulated in double precision.
    """

    def __init__(self, scores: dict[str, float], byte_fallback: bool):
        self._byte_fallback = byte_fallback
        self._unknown_score = min(scores.values()) - UNKNOWN_PENALTY
        self._characters = {piece for piece in scores if len(piece) == 1}
        self._words_are_independent = SPACE_MARK in scores and all(
            map(_WORD.fullmatch, scores)
        )
        self._pieces = ahocorasick.Automaton()
        for piece, score in scores.items():
            self._pieces.add_word(piece, (len(piece), score))
        self._pieces.make_automaton()
        self._remembered = _TokenCountCache(self._viterbi)

    def count(self, text: str) -> int:
        """Count the tokens in ``text``. If no piece spans two words, counts are computed and cached per word."""
        if not self._words_are_independent:
            return self._viterbi(text)
        words = (
            _WORD.findall(text)
            if len(text) <= LISTED_CHARS
            else map(re.Match.group, _WORD.finditer(text))
        )
        return sum(map(self._remembered.__getitem__, words))

    def _matches(self, text: str) -> Iterable[tuple[int, tuple[int, float]]]:
        """Return (end index, (length, score)) for each piece and unknown character, ordered by end, then longest first."""
        if self._characters.issuperset(text):
            return self._pieces.iter(text)
        unknown_matches = (
            (end, (1, self._unknown_score))
            for end, char in enumerate(text)
            if char not in self._characters
        )
        return heapq.merge(self._pieces.iter(text), unknown_matches, key=itemgetter(0))

    def _viterbi(self, text: str) -> int:
        """Return the token count of the best segmentation.

        Array entry i covers the prefix ending at character i; the sentinel at index -1 is the empty prefix.
        """
        scores = _UNREACHED * (len(text) + 1)
        counts = _NO_PIECES * (len(text) + 1)
        scores[-1], unknown_score, last_unknown = 0.0, self._unknown_score, None
        for end, (length, score) in self._matches(text):
            if (path_score := scores[end - length] + score) > scores[end]:
                scores[end], n_new_tokens = path_score, 1
                if score == unknown_score:
                    n_new_tokens = (
                        len(text[end].encode())
                        if self._byte_fallback
                        else int(last_unknown != end - 1)
                    )
                    last_unknown = end
                counts[end] = counts[end - length] + n_new_tokens
        return counts[len(text) - 1]


class _SerializableModel:
    """A SentencePiece model that is serialized as its file's bytes and loaded lazily, once per worker."""

    def __init__(self, model_bytes: bytes):
        self._content = model_bytes

    @cached_property
    def processor(self) -> SentencePieceProcessor:
        return SentencePieceProcessor(model_proto=self._content)

    @cached_property
    def counter(self) -> UnigramCounter:
        model = self.processor
        piece_ids = range(model.get_piece_size())
        special_checks = (
            model.is_control,
            model.is_unknown,
            model.is_unused,
            model.is_byte,
        )
        scores = {
            model.id_to_piece(i): model.get_score(i)
            for i in piece_ids
            if not any(check(i) for check in special_checks)
        }
        return UnigramCounter(scores, byte_fallback=any(map(model.is_byte, piece_ids)))


def count_tokens(docs: DataFrame, model_file: str | Path) -> DataFrame:
    """Return doc_id and n_tokens for each row, using a SentencePiece model's pieces, scores and text normalisation.

    The count is that of the best-scoring segmentation (see ``UnigramCounter``), excluding BOS and EOS tokens. A BPE
    model is also treated as a unigram vocabulary, so its counts differ from those of its own encoder.
    Null and empty texts have 0 tokens. No shuffle is required.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(
        _SerializableModel(Path(model_file).read_bytes())
    )

    def count_batch(texts: pa.Array) -> list:
        model = broadcast_model.value
        return [
            [
                model.counter.count(model.processor.normalize(text))
                for text in as_strings(texts)
            ]
        ]

    return map_column(
        docs.select("doc_id", "text"), ["text"], count_batch, "n_tokens long"
    )
