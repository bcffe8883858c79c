import zlib
from collections import Counter

import pytest
import regex

from riskloom.llm import jobs, language
from riskloom.runtime import create_local_df
from tests.llm.samples import EDGE_CASE_TEXTS, documents, prose
from tests.support import as_pandas, assert_same_rows, read_arrow_table


def count_ngrams(text: str) -> Counter:
    padded = [f" {word} " for word in regex.findall(r"[\p{L}\p{M}]+", text.lower())]
    counts = Counter(
        word[start : start + n]
        for word in padded
        for n in (1, 2, 3)
        for start in range(len(word) - n + 1)
    )
    del counts[" "]
    return counts


def build_ngram_profile(counts: Counter, size: int) -> dict[str, int]:
    ranked = sorted(counts, key=lambda ngram: (-counts[ngram], len(ngram), ngram))
    return {ngram: rank for rank, ngram in enumerate(ranked[:size])}


def test_predictions_match_reference_out_of_place_distance(spark, odd_data):
    rows = read_arrow_table(odd_data, "documents").to_pylist()
    held_out = [
        row["doc_id"] is not None and zlib.crc32(b"%d" % row["doc_id"]) % 5 == 0
        for row in rows
    ]
    train_rows = [
        row
        for row, is_held_out in zip(rows, held_out)
        if not is_held_out and row["lang"] and row["text"]
    ]
    profiles = {
        lang: build_ngram_profile(
            count_ngrams(
                " ".join(row["text"] for row in train_rows if row["lang"] == lang)
            ),
            1000,
        )
        for lang in {row["lang"] for row in train_rows}
    }

    def predict_language(text: str) -> tuple[str, float]:
        if not regex.search(r"\p{L}", text):
            return "und", 0.0
        doc_profile = build_ngram_profile(count_ngrams(text), 300)
        distance, lang = min(
            (
                sum(
                    abs(ranks[ngram] - rank) if ngram in ranks else 1000
                    for ngram, rank in doc_profile.items()
                ),
                lang,
            )
            for lang, ranks in profiles.items()
        )
        return lang, 1 - distance / (1000 * len(doc_profile))

    expected = [
        (row["doc_id"], is_held_out, *predict_language(row["text"] or ""))
        for row, is_held_out in zip(rows, held_out)
    ]
    schema = "doc_id long, held_out boolean, lang_pred string, score double"
    assert_same_rows(
        jobs.document_languages(spark, odd_data),
        create_local_df(spark, expected, schema),
    )


def test_held_out_accuracy_meets_threshold(spark, medium_data):
    predictions = as_pandas(jobs.document_languages(spark, medium_data)).merge(
        read_arrow_table(medium_data, "documents").to_pandas()
    )
    assert (predictions.lang_pred == predictions.lang)[
        predictions.held_out
    ].mean() >= 0.98


@pytest.mark.parametrize("window", [1, 7, 1 << 18])
def test_ngrams_are_counted_across_window_boundaries(monkeypatch, window):
    monkeypatch.setattr(language, "WINDOW_CHARS", window)
    for text in [prose(3, 40), *EDGE_CASE_TEXTS[1:18]]:
        codes, counts = language._count_ngrams(text)
        assert dict(
            zip(map(language._unpack_ngram, codes.tolist()), counts)
        ) == count_ngrams(text)


def test_ties_break_alphabetically_and_empty_profiles_give_undetermined(spark):
    profiles = language.build_language_profiles(
        create_local_df(
            spark, [("zz", "same"), ("aa", "same")], "lang string, text string"
        )
    )
    docs = documents(spark, ["same"])
    assert language.identify_languages(docs, profiles).collect() == [(0, "aa", 1.0)]
    assert language.identify_languages(docs, profiles.limit(0)).collect() == [
        (0, "und", 0.0)
    ]
