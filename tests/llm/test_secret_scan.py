"""Test the prefiltered secret scanner against a full regex scan. All credentials are fake."""

import re
import string
import tracemalloc
import zlib
from hashlib import sha256

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from studymart.llm import queries
from studymart.llm.secret_scan import Scanner, redact_secrets, scan_secrets
from tests.helpers import row_multiset, make_df
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    make_documents,
    make_prose,
    stored,
)

SECRET_NAME_PATTERN = "password|passwd|secret|token|api_?key"
FULL_SCAN_RULES = [
    ("assign", rf"""(?ai)(?:{SECRET_NAME_PATTERN})["']? *[:=] *["']?([\w+/.=-]+)""", 6),
    ("access", r"(AKIA[A-Z0-9]+)", 20),
    ("hex", r"([0-9a-f]+)", 24),
]
TEXT_FRAGMENTS = [
    "token",
    "TOKEN",
    "toKen",
    "secre",
    "secret",
    "passw",
    "ord",
    "d",
    "api",
    "_",
    "Key",
]
TEXT_FRAGMENTS += [
    "=",
    ":",
    " ",
    '"',
    "'",
    "AKIA",
    "akia",
    "ABCD1234",
    "0123456789ab",
    "f",
    "é",
    "👩",
    "\n",
]


def full_scan(text: str) -> list[tuple]:
    findings = [
        (match.start(), rule_index, kind, match.end())
        for rule_index, (kind, pattern, min_length) in enumerate(FULL_SCAN_RULES)
        for match in re.finditer(pattern, text)
        if len(match[1]) >= min_length
    ]
    return [(kind, start, end) for start, _, kind, end in sorted(findings)]


def service_token(body: str) -> str:
    digits = string.digits + string.ascii_uppercase + string.ascii_lowercase
    crc = zlib.crc32(body.encode())
    return f"npm_{body}" + "".join(
        digits[crc // 62**power % 62] for power in range(5, -1, -1)
    )


@given(st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=40).map("".join))
@settings(deadline=None, database=None, max_examples=1000)
def test_prefiltered_scan_matches_full_scan(text):
    assert [secret[:3] for secret in Scanner().find(text)] == full_scan(text)


@given(
    st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=40).map("".join),
    st.integers(1, 40),
)
@settings(deadline=None, database=None, max_examples=1000)
def test_findings_are_independent_of_window_size(text, window):
    text = f"{text} {'0a' * 30} {text} api_key = {text}"
    assert [secret[:3] for secret in Scanner(window=window).find(text)] == full_scan(
        text
    )


def test_peak_memory_is_bounded_for_large_hex_dump():
    dump = "0123456789abcdef" * 500_000
    tracemalloc.start()
    try:
        findings = Scanner().find(dump)
        _, peak = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert [secret[:3] for secret in findings] == [("hex", 0, len(dump))]
    assert peak < 3 * len(dump)


def test_rejected_match_suppresses_overlapping_match():
    assert Scanner().find("token=token: abcdefgh") == []


@pytest.mark.parametrize(
    ("kind", "text"),
    [
        ("service_token", service_token("MadeUp" * 5)),
        ("payment_card", "Card no. 4111 1111 1111 1111"),
        ("bank_account", "IBAN: GB82 WEST 1234 5698 7654 32"),
    ],
)
def test_checksum_rejects_single_character_error(kind, text):
    assert [
        (secret.kind, secret.end, secret.checksummed) for secret in Scanner().find(text)
    ] == [(kind, len(text), True)]
    assert Scanner().find(text[:-1] + ("8" if text.endswith("7") else "7")) == []


def test_scan_handles_edge_case_long_and_duplicate_texts(spark):
    long_text = f"👩 {make_prose(0, 200_000)} passwd: made-up-value"
    texts = [*EDGE_CASE_TEXTS, long_text, "f" * 100_000, "f" * 100_000]
    docs = make_documents(spark, texts).selectExpr("*", "1 AS secrets")
    findings = collect_by_doc_id(scan_secrets(docs), "secrets")
    spans = [[tuple(secret.values())[:3] for secret in row] for row in findings]
    assert spans == [full_scan(text or "") for text in texts]
    assert spans[-3] == [("assign", len(long_text) - 21, len(long_text))]


def test_redaction_replaces_only_secret_values(spark):
    raw_text = f'é token = "{"ab12" * 8}" and AKIA{"X" * 16}.'
    rows = [
        (raw_text, 0),
        (raw_text, None),
        ("a token of thanks", -1),
        (None, None),
        ("", 0),
    ]
    docs = make_df(spark, "text string, n_chars long", rows)
    expected = 'é token = "[REDACTED]" and [REDACTED].'
    redacted_df = redact_secrets(docs, length_column="n_chars")
    assert row_multiset(redacted_df) == row_multiset(
        [(expected, len(expected))] * 2 + rows[2:]
    )
    assert redacted_df.dtypes == docs.dtypes and not Scanner().find(expected)


def test_empty_input_returns_no_rows(spark):
    assert redact_secrets(scan_secrets(make_documents(spark, []))).isEmpty()


def test_query_matches_full_scan(spark, medium_dir):
    expected = {}
    for doc_id, text in stored(medium_dir, "documents", "text").items():
        findings = full_scan(text)
        serialized = ",".join(":".join(map(str, span)) for span in findings)
        counts = [
            sum(span[0] == kind for span in findings) for kind, _, _ in FULL_SCAN_RULES
        ]
        expected[doc_id] = [
            *counts,
            sha256(serialized.encode()).hexdigest(),
            serialized,
        ]
    result = queries.secret_findings(spark, medium_dir)
    assert {doc_id: values for doc_id, *values in result.collect()} == expected
