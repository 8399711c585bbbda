"""Test vectorized word tokenization and shingling against plain Python equivalents."""

import re
from itertools import pairwise

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import coalesce, col, lit, unhex, when

from studymart.llm.batches import CHUNK_BYTES, apply_text_kernel, with_struct_fields
from studymart.llm.words import ALPHANUMERIC, NON_SPACE, Words
from tests.llm.texts import collect_by_doc_id, make_documents

TEXTS = st.lists(st.text("aAb0 \n\x00.é東", max_size=40), max_size=6)


@given(TEXTS)
@settings(deadline=None, database=None)
def test_words_respect_text_boundaries_and_hash_without_collisions(texts):
    words = Words.of(pa.array(["skipped", *texts])[1:], ALPHANUMERIC)
    expected = [
        re.findall(rb"[0-9a-z\x80-\xff]+", text.encode().lower()) for text in texts
    ]
    tokens = words.spellings().to_pylist()
    hashes = words.hashes().tolist()
    assert [tokens[start:end] for start, end in pairwise(words.bounds)] == expected
    assert len(set(zip(tokens, hashes))) == len(set(tokens)) == len(set(hashes))


@given(TEXTS)
@settings(deadline=None, database=None)
def test_hashed_shingle_overlap_matches_word_ngram_overlap(texts):
    bounds, hashes = Words.of(pa.array(texts, pa.string()), NON_SPACE).shingle_sets(3)
    actual = [set(hashes[start:end]) for start, end in pairwise(bounds)]
    tokenized = [text.encode().lower().split() for text in texts]
    expected = [
        set(zip(words, words[1:], words[2:])) or {tuple(words)} - {()}
        for words in tokenized
    ]
    assert [len(a & b) for a in actual for b in actual] == [
        len(a & b) for a in expected for b in expected
    ]


def test_kernels_receive_bounded_chunks_of_valid_utf8(spark):
    def kernel(texts):
        contents = texts.to_pylist()
        return [text[:3] for text in contents], [sum(map(len, contents))] * len(
            contents
        )

    text = "y" * (CHUNK_BYTES // 4)
    docs = make_documents(spark, [None, "", *[text] * 20]).coalesce(1)
    invalid_utf8 = when(col("doc_id") == 1, unhex(lit("61FF")).cast("string"))
    kernel_output = apply_text_kernel(
        lambda: kernel, "head string, slab long", coalesce(invalid_utf8, "text")
    )
    result = with_struct_fields(docs, kernel_output)
    assert collect_by_doc_id(result, "head")[:3] == ["", "a�", "yyy"]
    assert max(collect_by_doc_id(result, "slab")) <= CHUNK_BYTES + len(text)
