"""Test per-section token counts against a token-by-token reference implementation."""

from collections import Counter

import pytest
from pyspark.sql.functions import col, lit

from studymart.llm import queries
from studymart.llm.token_counts import (
    BoundaryRule,
    count_field_tokens,
    count_tokens,
    sections_ending_at,
)
from tests.helpers import make_df
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    make_documents,
    make_prose,
    stored,
)

SPANS_SCHEMA = "doc_id long, text string, spans array<struct<name: string, start: long, end: long>>"


def tokens_before(encoder, text: str, position: int, rule: BoundaryRule) -> float:
    """Count the tokens before a character position, applying `rule` to tokens that span it."""
    byte_to_char = [
        index for index, character in enumerate(text) for _ in character.encode()
    ]
    total, offset = 0.0, 0
    for token in encoder.decode_tokens_bytes(encoder.encode_ordinary(text)):
        char_indices = set(byte_to_char[offset : offset + len(token)])
        left_frac = sum(index < position for index in char_indices) / len(char_indices)
        weights = {
            "earlier": left_frac > 0,
            "later": left_frac == 1,
            "majority": left_frac >= 0.5,
        }
        total = total + weights.get(rule, left_frac)
        offset = offset + len(token)
    return total


@pytest.mark.parametrize(
    ("rule", "expected"),
    [
        ("earlier", [2, 0]),
        ("later", [1, 1]),
        ("majority", [1, 1]),
        ("proportional", [4 / 3, 2 / 3]),
    ],
)
def test_boundary_rules_allocate_token_spanning_two_sections(
    spark, ranks, rule, expected
):
    docs = make_df(
        spark, SPANS_SCHEMA, [(0, "Hello world", [("a", 0, 7), ("b", 7, 11)])]
    )
    row = count_tokens(docs, col("spans"), ranks, BoundaryRule(rule)).first()
    assert [section.tokens for section in row.sections] == pytest.approx(expected)
    assert [section.crossing for section in row.sections] == [1, 1]
    assert (row.n_tokens, row.tokens_outside) == (2, 0)


@pytest.mark.parametrize("rule", BoundaryRule)
def test_span_counts_match_reference_for_multibyte_text(
    spark, ranks, library_encoder, rule
):
    text = "Größe 東京 international 👩‍🔬 it's"
    spans = [
        ("s", a, b) for a in range(0, len(text), 2) for b in range(a, len(text) + 1, 3)
    ]
    counts_df = count_tokens(
        make_df(spark, SPANS_SCHEMA, [(0, text, spans)]), col("spans"), ranks, rule
    )
    prefix_counts = [
        tokens_before(library_encoder, text, i, rule) for i in range(len(text) + 1)
    ]
    expected = [prefix_counts[end] - prefix_counts[start] for _, start, end in spans]
    assert [section.tokens for section in counts_df.first().sections] == pytest.approx(
        expected
    )


def test_handles_null_reversed_overlapping_and_out_of_bounds_spans(spark, ranks):
    spans = [("open", None, 3), ("same", 0, 3), None, ("reversed", 9, 2), (None, 7, 99)]
    rows = [
        (0, "one two three", spans),
        (1, "one two", None),
        (2, None, [("all", None, None)]),
    ]
    docs = make_df(spark, SPANS_SCHEMA, rows).withColumn("n_tokens", lit("stale"))
    counts_df = count_tokens(docs, col("spans"), ranks)
    sections = [
        [tuple(s.values())[:4] for s in row]
        for row in collect_by_doc_id(counts_df, "sections")
    ]
    assert sections == [
        [("open", 0, 3, 1), ("same", 0, 3, 1), ("reversed", 9, 9, 0), (None, 7, 13, 1)],
        [],
        [("all", 0, 0, 0)],
    ]
    assert collect_by_doc_id(counts_df, "n_tokens") == [3, 2, 0]
    assert collect_by_doc_id(counts_df, "tokens_outside") == [1, 2, 0]


def test_fields_are_concatenated_before_tokenization(spark, ranks):
    df = make_df(
        spark,
        "title string, note string, body string",
        [("Hello", "", "big world")] * 2,
    )
    rows = count_field_tokens(df, ["title", "body"], ranks, separator=" ").collect()
    sections = [[(s.name, s.tokens, s.crossing) for s in row.sections] for row in rows]
    assert sections == [[("title", 1, 0), ("body", 2, 1)]] * 2


def test_section_counts_sum_to_total_for_edge_case_and_long_texts(
    spark, ranks, library_encoder
):
    texts = [*EDGE_CASE_TEXTS, make_prose(3, 50_000)]
    counts_df = count_tokens(
        make_documents(spark, texts), sections_ending_at(r"\. ", "sentence"), ranks
    )
    totals = [
        sum(s["tokens"] for s in row)
        for row in collect_by_doc_id(counts_df, "sections")
    ]
    assert totals == [
        len(library_encoder.encode_ordinary(text or "")) for text in texts
    ]


def test_empty_input_returns_no_rows(spark, ranks):
    assert count_field_tokens(make_documents(spark, []), ["text"], ranks).isEmpty()


def test_query_assigns_each_token_to_one_paragraph(spark, medium_dir, library_encoder):
    totals = Counter()
    for row in queries.paragraph_token_counts(spark, medium_dir).collect():
        totals[row.doc_id] += row.n_tokens
    texts = stored(medium_dir, "documents", "text")
    assert totals == {
        doc_id: len(library_encoder.encode_ordinary(text))
        for doc_id, text in texts.items()
    }
