import hashlib
import struct

import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from riskloom.llm import bpe, jobs
from riskloom.llm.vocabularies import resolve_tokenizer_path
from riskloom.runtime import create_local_df
from tests.llm.samples import EDGE_CASE_TEXTS, documents
from tests.support import assert_same_rows, read_arrow_table


def build_codecs(name: str) -> tuple[bpe.BytePairCodec, tiktoken.Encoding]:
    codec = bpe.BytePairCodec.load(resolve_tokenizer_path(name))
    return codec, tiktoken.Encoding(
        name, pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=codec.ranks, special_tokens={}
    )


@pytest.fixture(scope="module", params=[jobs.RANK_FILE, "byte_bpe_multi_50k.tiktoken"])
def either(request) -> tuple[bpe.BytePairCodec, tiktoken.Encoding]:
    return build_codecs(request.param)


def test_round_trip_digests_match_tiktoken_and_original_text(spark, odd_data):
    _, reference = build_codecs(jobs.RANK_FILE)

    def compute_digests(text: str) -> tuple:
        ids = reference.encode_ordinary(text)
        packed = struct.pack(f"<{len(ids)}I", *ids)
        return (
            len(ids),
            hashlib.sha256(packed).hexdigest(),
            hashlib.sha256(text.encode()).hexdigest(),
        )

    expected = [
        (doc["doc_id"], *compute_digests(doc["text"] or ""))
        for doc in read_arrow_table(odd_data, "documents").to_pylist()
    ]
    schema = "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string"
    assert_same_rows(
        jobs.token_round_trip(spark, odd_data), create_local_df(spark, expected, schema)
    )


@settings(max_examples=200, deadline=None, database=None)
@given(
    texts=st.lists(
        st.text("aanns't  .=0\n\x85é漢🙂", max_size=40), min_size=1, max_size=5
    )
)
def test_batch_encoding_matches_per_text_encoding(either, texts):
    codec, reference = either
    ids = codec.encode(texts)
    assert ids.to_pylist() == list(map(reference.encode_ordinary, texts))
    assert codec.decode(ids).to_pylist() == list(map(str.encode, texts))


def test_multiple_batches_with_chunked_indexing_match_tiktoken(either, monkeypatch):
    codec, reference = either
    monkeypatch.setattr(bpe, "INDEXED_AT_ONCE", 3)
    batches = [["aaaaaaa banana's", ""], [], ["banana  漢字 aaaaaaa\n"]]
    expected = [list(map(reference.encode_ordinary, batch)) for batch in batches]
    assert [ids.to_pylist() for ids in codec.encode_lots(batches)] == expected


def test_encoding_matches_tiktoken_for_every_vocabulary_token(either):
    codec, reference = either
    words = [token.decode(errors="ignore") for token in codec.ranks]
    assert codec.encode(words).to_pylist() == list(
        map(reference.encode_ordinary, words)
    )


def test_id_arrays_round_trip_and_invalid_ids_decode_to_null(spark, monkeypatch):
    codec, _ = build_codecs(jobs.RANK_FILE)
    rows = sorted(
        bpe.decode(
            bpe.encode(documents(spark, EDGE_CASE_TEXTS), codec), codec
        ).collect()
    )
    assert [row.decoded for row in rows] == [
        (text or "").encode() for text in EDGE_CASE_TEXTS
    ]
    monkeypatch.setattr(bpe, "LISTED_CHARS", 0)
    assert codec.encode(text or "" for text in EDGE_CASE_TEXTS).to_pylist() == [
        row.ids for row in rows
    ]

    input_rows = [(ids, "old") for ids in (None, [64, 65], [64, 60_000], [-1], [None])]
    decoded = bpe.decode(
        create_local_df(spark, input_rows, "ids array<long>, decoded string"), codec
    )
    assert [row.decoded for row in decoded.collect()] == [b"", b"ab", None, None, None]


def test_rejects_invalid_vocabularies():
    single_bytes = {bytes([value]): value for value in range(256)}
    with pytest.raises(ValueError, match="256 bytes"):
        bpe.BytePairCodec({b"a": 0})
    with pytest.raises(ValueError, match="merge order"):
        bpe.BytePairCodec(single_bytes | {b"abc": 256, b"ab": 257}).encode(["abc"])
