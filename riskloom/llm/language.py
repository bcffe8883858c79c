"""Language identification by rank-order n-gram profiles (Cavnar and Trenkle, 1994).

A profile lists character n-grams in descending order of frequency. N-grams have one to three characters and come from
lowercased, space-padded words. Any character other than a letter or combining mark is a word separator.
"""

import sys
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, length

from riskloom.llm.slices import as_strings, map_column, slice_batches
from riskloom.runtime import materialize, ship_package
from riskloom.sources.tables import collect_model

UNDETERMINED = "und"
LANGUAGE_NGRAMS = 1000
DOCUMENT_NGRAMS = 300
WINDOW_CHARS = 1 << 18

# Each n-gram is packed into a single integer, using this many bits per code point.
_CHAR_BITS = 21
_SPACE = ord(" ")
_LETTER = regex.compile(r"\p{L}")

NgramCounts = tuple[np.ndarray, np.ndarray]


@cache
def _build_word_char_table() -> np.ndarray:
    """Build a lookup table that maps letters and marks to themselves and all other code points to a space."""
    code_points = np.arange(sys.maxunicode + 1, dtype="<u4")
    for separators in regex.finditer(
        r"[^\p{L}\p{M}]+", code_points.tobytes().decode("utf-32-le", "surrogatepass")
    ):
        code_points[separators.start() : separators.end()] = _SPACE
    return code_points


def _pack_ngram(ngram: str) -> int:
    return sum(ord(char) << (_CHAR_BITS * i) for i, char in enumerate(reversed(ngram)))


def _unpack_ngram(code: int) -> str:
    return "".join(
        chr((code >> (_CHAR_BITS * i)) % (1 << _CHAR_BITS)) for i in (2, 1, 0)
    ).lstrip("\0")


def _merge_counts(partials: list[NgramCounts]) -> NgramCounts:
    codes, inverse = np.unique(
        np.concatenate([codes for codes, _ in partials]), return_inverse=True
    )
    return codes, np.bincount(
        inverse, np.concatenate([counts for _, counts in partials])
    ).astype(np.int64)


def _count_ngrams(text: str) -> NgramCounts:
    """Return the distinct packed n-grams of the full text and their counts, sorted by length, then code point."""
    padded, total = f" {text.lower()}  ", None
    for start in range(0, len(padded) - 2, WINDOW_CHARS):
        window = np.frombuffer(
            padded[start : start + WINDOW_CHARS + 2].encode("utf-32-le"), "<u4"
        )
        chars = _build_word_char_table().take(window).astype(np.int64)
        in_word = chars != _SPACE
        bigrams = chars[:-2] << _CHAR_BITS | chars[1:-1]
        trigrams = bigrams << _CHAR_BITS | chars[2:]
        ngrams = [
            chars[:-2][in_word[:-2]],
            bigrams[in_word[:-2] | in_word[1:-1]],
            trigrams[in_word[1:-1]],
        ]
        counts = np.unique(np.concatenate(ngrams), return_counts=True)
        total = _merge_counts([total, counts]) if total else counts
    return total


def _count_by_language(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        counts_by_lang = defaultdict(list)
        for batch_slice in slice_batches([batch], "text"):
            texts_by_lang = defaultdict(list)
            for lang, text in zip(
                batch_slice["lang"].to_pylist(), as_strings(batch_slice["text"])
            ):
                texts_by_lang[lang].append(text)
            for lang, texts in texts_by_lang.items():
                counts_by_lang[lang].append(_count_ngrams(" ".join(texts)))
        for lang, partials in counts_by_lang.items():
            codes, counts = _merge_counts(partials)
            if len(codes):
                ngrams = list(map(_unpack_ngram, codes.tolist()))
                yield pa.record_batch(
                    {"lang": [lang] * len(codes), "ngram": ngrams, "n": counts}
                )


def build_language_profiles(
    labelled_docs: DataFrame, size: int = LANGUAGE_NGRAMS
) -> DataFrame:
    """Return the ``size`` most frequent n-grams per language as (lang, ngram, rank), with zero-based ranks.

    Rows with a null ``lang`` or ``text`` are ignored. Frequency ties are broken by length, then code point.
    Counts are pre-aggregated map-side, so a dominant language does not skew the shuffle.
    """
    ship_package(labelled_docs.sparkSession)
    texts = labelled_docs.select("lang", "text").dropna()
    partial_counts = texts.mapInArrow(
        _count_by_language, "lang string, ngram string, n long"
    )
    counts = partial_counts.groupBy("lang", "ngram").agg(F.sum("n").alias("n"))
    row_number = F.row_number().over(
        Window.partitionBy("lang").orderBy(desc("n"), length("ngram"), "ngram")
    )
    top_ngrams = counts.withColumn("place", row_number).filter(col("place") <= size)
    return top_ngrams.select("lang", "ngram", (col("place") - 1).alias("rank"))


@dataclass(frozen=True)
class _Profiles:
    """``ranks[i, j]`` is the rank of n-gram ``codes[i]`` in ``languages[j]``, or -1. The last row is a sentinel."""

    languages: list[str]
    codes: np.ndarray
    ranks: np.ndarray
    document_size: int
    penalty: int

    @classmethod
    def of(cls, table: pa.Table, document_size: int) -> "_Profiles":
        languages, columns = np.unique(table["lang"].to_numpy(), return_inverse=True)
        packed = [*map(_pack_ngram, table["ngram"].to_pylist()), np.iinfo(np.int64).max]
        codes, rows = np.unique(packed, return_inverse=True)
        ranks = np.full((len(codes), len(languages)), -1, np.int32)
        ranks[rows[:-1], columns] = table["rank"].to_numpy()
        return cls(
            list(languages),
            codes,
            ranks,
            document_size,
            max(document_size, int(ranks.max(initial=0)) + 1),
        )

    def nearest(self, text: str) -> tuple[str, float]:
        if not self.languages or not _LETTER.search(text):
            return UNDETERMINED, 0.0
        codes, counts = _count_ngrams(text)
        profile = codes[np.argsort(-counts, kind="stable")[: self.document_size]]
        rows = np.searchsorted(self.codes, profile)
        ranks = self.ranks[np.where(self.codes[rows] == profile, rows, -1)]
        out_of_place = np.abs(ranks - np.arange(len(profile))[:, None])
        distances = np.where(ranks < 0, self.penalty, out_of_place).sum(axis=0)
        best = distances.argmin()
        return self.languages[best], 1 - distances[best] / (self.penalty * len(profile))


def identify_languages(
    docs: DataFrame, profiles: DataFrame, size: int = DOCUMENT_NGRAMS
) -> DataFrame:
    """Return doc_id, lang_pred and score for each row, based on the ``size`` most frequent n-grams of the full text.

    The out-of-place distance to a language sums the absolute rank differences between the document and language
    profiles. An n-gram missing from the language is penalized by the length of the longest profile. The nearest
    language is predicted, with ties broken by code point order, and score is 1 - distance / maximum possible distance.
    Null texts and texts without letters get ``und`` and 0, as do all texts when there are no profiles. No shuffle is
    required.
    """
    model = docs.sparkSession.sparkContext.broadcast(
        _Profiles.of(collect_model(materialize(profiles)), size)
    )

    def predict_batch(texts: pa.Array) -> list:
        return list(zip(*map(model.value.nearest, as_strings(texts))))

    return map_column(
        docs.select("doc_id", "text"),
        ["text"],
        predict_batch,
        "lang_pred string, score double",
    )
