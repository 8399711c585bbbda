"""Tests that chunked BPE encoding matches unchunked encoding and round-trips to the same bytes."""

import struct
from hashlib import sha256

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from studymart.llm import queries
from studymart.llm.byte_bpe import Codec, decode, encode, load_ranks, safe_chunks
from tests.helpers import make_df, collect_rows
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    make_documents,
    make_prose,
    stored,
)

TEXT_FRAGMENTS = [
    "a",
    "it",
    "'s",
    "'",
    "ll",
    " ",
    "  ",
    "\n",
    "\r\n",
    "\t",
    "12",
    "²",
    "_",
    ".",
    "。",
    "東",
]
TEXT_FRAGMENTS += ["é", "́", "\x1c", "\x85", " ", "　", "👩"]


@pytest.fixture(scope="module")
def cutting_everywhere(ranks):
    return Codec(ranks, chunk_characters=1)


@given(st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=30).map("".join))
@settings(deadline=None, database=None, max_examples=1000)
def test_splitting_at_every_safe_boundary_preserves_token_ids(
    cutting_everywhere, library_encoder, text
):
    assert cutting_everywhere.encode(text).tolist() == library_encoder.encode_ordinary(
        text
    )


def test_chunks_long_texts_with_or_without_spaces():
    for text in (
        make_prose(0, 2000),
        "東京は首都です。" * 500,
        "0123456789abcdef" * 500,
    ):
        chunks = list(safe_chunks(text, 100))
        assert "".join(chunks) == text and max(map(len, chunks)) < 120


def test_edge_case_and_long_texts_match_tiktoken_and_round_trip(
    spark, ranks, library_encoder
):
    texts = [*EDGE_CASE_TEXTS, "<|endoftext|>", "word", make_prose(1, 60_000)]
    docs = make_documents(spark, texts).selectExpr("*", "'stale' AS token_ids")
    encoded_df = encode(docs, ranks).withColumn("decoded", decode("token_ids", ranks))
    assert collect_by_doc_id(encoded_df, "token_ids") == [
        library_encoder.encode_ordinary(t or "") for t in texts
    ]
    assert collect_by_doc_id(encoded_df, "decoded") == [
        (text or "").encode() for text in texts
    ]


def test_round_trips_over_a_million_consecutive_spaces(ranks):
    codec = Codec(ranks)
    text = "a" + " " * 1_200_000 + "b"
    assert codec.decode(codec.encode(text).tolist()) == text.encode()


def test_decode_preserves_partial_utf8_and_returns_null_for_invalid_ids(spark, ranks):
    lead_byte = "東".encode()[:1]
    id_lists = [[ranks[lead_byte]], [], None, [None], [-1], [len(ranks)]]
    decoded_df = make_df(spark, "ids array<int>", zip(id_lists)).select(
        decode("ids", ranks)
    )
    assert collect_rows(decoded_df) == [
        (lead_byte,),
        (b"",),
        (None,),
        (None,),
        (None,),
        (None,),
    ]


def test_empty_input_returns_empty_result(spark, ranks):
    assert encode(make_documents(spark, []), ranks).isEmpty()


def test_load_ranks_requires_tokenizer_dir(monkeypatch):
    monkeypatch.delenv("TOKENIZER_DIR")
    with pytest.raises(ValueError, match="TOKENIZER_DIR"):
        load_ranks()


def test_query_digests_match_tiktoken(spark, medium_dir, library_encoder):
    expected = {}
    for doc_id, text in stored(medium_dir, "documents", "text").items():
        ids = library_encoder.encode_ordinary(text)
        digests = (sha256(struct.pack(f"<{len(ids)}I", *ids)), sha256(text.encode()))
        expected[doc_id] = [len(ids), *(digest.hexdigest() for digest in digests)]
    result = queries.bpe_round_trip(spark, medium_dir)
    assert {doc_id: values for doc_id, *values in result.collect()} == expected
