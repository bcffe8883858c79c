import struct

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers.models import Unigram

from riskloom.llm import jobs
from riskloom.llm.token_counts import _SerializableModel
from riskloom.llm.vocabularies import resolve_tokenizer_path
from riskloom.runtime import create_local_df
from tests.support import assert_same_rows, read_arrow_table


def test_token_counts_match_unigram_tokenizer(spark, odd_data):
    model = SentencePieceProcessor(
        model_file=str(resolve_tokenizer_path(jobs.PIECE_FILE))
    )
    unigram = Unigram(
        [(model.id_to_piece(i), model.get_score(i)) for i in range(len(model))],
        0,
        byte_fallback=True,
    )
    docs = read_arrow_table(odd_data, "documents").to_pylist()
    # Unlike SentencePiece, this tokenizer parses literal text such as "<0x41>" as a control or byte piece.
    excluded_doc_id = next(
        doc["doc_id"] for doc in docs if "<0x41>" in (doc["text"] or "")
    )
    expected = [
        (doc["doc_id"], len(unigram.tokenize(model.normalize(doc["text"] or ""))))
        for doc in docs
    ]
    dfs = jobs.token_counts(spark, odd_data), create_local_df(
        spark, expected, "doc_id long, n_tokens long"
    )
    assert_same_rows(*(df.filter(f"NOT doc_id <=> {excluded_doc_id}") for df in dfs))


def make_sentencepiece_model(scores: dict[str, int], byte_fallback: bool) -> bytes:
    """Build a synthetic SentencePiece unigram model, serialized as protobuf."""

    def encode_length_delimited(field_number: int, payload: bytes) -> bytes:
        return bytes([field_number << 3 | 2, len(payload)]) + payload

    def encode_piece(text: str, score: float, piece_type: int) -> bytes:
        return encode_length_delimited(
            1,
            encode_length_delimited(1, text.encode())
            + struct.pack("<BfBB", 2 << 3 | 5, score, 3 << 3, piece_type),
        )

    normal_type, unknown_type, byte_type = 1, 2, 6
    pieces = [
        encode_piece("<unk>", 0, unknown_type),
        *(encode_piece(text, score, normal_type) for text, score in scores.items()),
    ]
    pieces += [
        encode_piece(f"<0x{value:02X}>", 0, byte_type)
        for value in range(256 * byte_fallback)
    ]
    trainer_spec = bytes([3 << 3, 1, 0x98, 0x02, byte_fallback])
    return b"".join(pieces) + encode_length_delimited(2, trainer_spec)


def test_full_document_token_counts_match_sentencepiece(spark, odd_data, tmp_path):
    model = SentencePieceProcessor(
        model_file=str(resolve_tokenizer_path(jobs.PIECE_FILE))
    )
    normal_piece_ids = (
        i
        for i in range(len(model))
        if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))
    )
    # Clamp the -1e9 placeholder score for runs of spaces, which swamps other scores in SentencePiece's float32 sums.
    scores = {
        model.id_to_piece(i): max(model.get_score(i), -len(model))
        for i in normal_piece_ids
    }
    (tmp_path / jobs.PIECE_FILE).write_bytes(
        make_sentencepiece_model(scores, byte_fallback=True)
    )
    unigram = SentencePieceProcessor(model_file=str(tmp_path / jobs.PIECE_FILE))
    docs = read_arrow_table(odd_data, "documents").to_pylist()
    expected = [(doc["doc_id"], len(unigram.encode(doc["text"] or ""))) for doc in docs]
    counts = jobs.token_counts(spark, odd_data, str(tmp_path))
    assert_same_rows(
        counts, create_local_df(spark, expected, "doc_id long, n_tokens long")
    )


@pytest.mark.parametrize("byte_fallback", [False, True])
@settings(max_examples=300, deadline=None, database=None)
@given(
    scores=st.dictionaries(
        st.text("ab▁é", min_size=1, max_size=4),
        st.integers(-4, -1),
        min_size=1,
        max_size=25,
    ),
    text=st.text("aab é漢", max_size=30),
)
def test_tie_breaking_and_unknown_character_handling_match_sentencepiece(
    byte_fallback, scores, text
):
    model = _SerializableModel(make_sentencepiece_model(scores, byte_fallback))
    assert model.counter.count(model.processor.normalize(text)) == len(
        model.processor.encode(text)
    )
