"""Tests for patience alignment and for detecting, identifying and locating license notices."""

from itertools import combinations, pairwise

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from studymart.llm import queries
from studymart.llm.license_scan import scan_licenses
from studymart.llm.license_templates import TEMPLATES, Template
from studymart.llm.patience import align, longest_increasing
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    make_documents,
    make_prose,
    stored,
)

SEQUENCES = st.lists(st.integers(0, 8), max_size=14)


def wording(template: Template) -> str:
    return template.wording.replace("[", "").replace("]", "")


def licenses(spark, texts) -> list[list[str]]:
    notices_per_doc = collect_by_doc_id(
        scan_licenses(make_documents(spark, texts)), "notices"
    )
    return [[notice["license"] for notice in notices] for notices in notices_per_doc]


@given(st.permutations(range(7)))
@settings(deadline=None, database=None)
def test_patience_sorting_finds_longest_increasing_subsequence(values):
    subsequences = [
        seq
        for size in range(8)
        for seq in combinations(values, size)
        if list(seq) == sorted(seq)
    ]
    result = tuple(value for _, value in longest_increasing(list(enumerate(values))))
    assert result in subsequences and len(result) == len(subsequences[-1])


@given(SEQUENCES, SEQUENCES)
@settings(deadline=None, database=None)
def test_alignment_pairs_equal_words_in_order(text, template):
    pairs = align(text, template)
    assert all(
        text[text_idx] == template[template_idx] for text_idx, template_idx in pairs
    )
    assert all(a[0] < b[0] and a[1] < b[1] for a, b in pairwise(pairs))


def test_aligns_repeated_words_that_are_unique_between_anchors():
    pairs = align(
        "the big cat x and y the old dog".split(), "the cat and the dog".split()
    )
    assert pairs == [(0, 0), (2, 1), (4, 2), (6, 3), (8, 4)]


def test_each_template_matches_only_its_own_license(spark):
    texts = [
        f"{make_prose(n, 40)}\n{wording(template)}\n{make_prose(-n, 40)}"
        for n, template in enumerate(TEMPLATES)
    ]
    assert licenses(spark, texts) == [[template.license] for template in TEMPLATES]


def test_reports_code_point_offsets_for_edited_notice_in_comments(spark):
    original = wording(TEMPLATES[0]).rstrip(".")
    edited = original.replace("any person", "whoever").replace(
        "merge,", "merge, print and"
    )
    notice = edited.replace("\n", "\n # ").upper()
    [[finding]] = collect_by_doc_id(
        scan_licenses(make_documents(spark, [f"👩 é {notice}. Ünd so on"])), "notices"
    )
    assert (finding["license"], finding["start"], finding["end"]) == (
        "MIT",
        4,
        4 + len(notice),
    )
    assert finding["coverage"] == pytest.approx(
        1 - 2 / len(original.replace("/", " ").split())
    )


def test_ignores_scattered_reordered_and_incomplete_license_text(spark):
    reversed_text = " ".join(reversed(wording(TEMPLATES[0]).split()))
    texts = ["Sie kam mit der Bahn.", "All seats are reserved.", reversed_text]
    texts += [
        wording(TEMPLATES[0])[:200],
        "Licensed under the Apache License, Version 1.0.",
    ]
    assert licenses(spark, texts) == [[]] * 5


def test_handles_edge_cases_long_texts_and_repeated_notices(spark):
    long_text = f"Licensed under CC BY-SA 4.0. {make_prose(0, 200_000)} Released under the MIT license"
    texts = [*EDGE_CASE_TEXTS, long_text, *["All rights reserved. " * 3] * 2]
    rights_reserved = [["LicenseRef-all-rights-reserved"] * 3] * 2
    assert licenses(spark, texts) == [[]] * len(EDGE_CASE_TEXTS) + [
        ["CC-BY-SA-4.0", "MIT"],
        *rights_reserved,
    ]


def test_breaks_ties_by_template_order_and_overwrites_notices_column(spark):
    templates = [
        Template(name, "permissive", "free to [share]") for name in ("first", "second")
    ]
    docs = make_documents(spark, ["Free to share!"]).selectExpr("*", "0 AS notices")
    assert [
        notice.license for notice in scan_licenses(docs, templates).first().notices
    ] == ["first"]


def test_empty_input_returns_empty_result(spark):
    assert scan_licenses(make_documents(spark, [])).isEmpty()


def test_query_finds_license_notices_in_corpus(spark, medium_dir):
    lines = {
        "Apache-2.0": "Licensed under the Apache License, Version 2.0.",
        "CC-BY-NC-4.0": "Licensed under CC BY-NC 4.0.",
        "GPL-3.0": "licensed under the GNU General Public License, version 3.",
        "MIT": "Released under the MIT License.",
    }
    texts = stored(medium_dir, "documents", "text")
    for row in queries.license_findings(spark, medium_dir).collect():
        text = texts.pop(row.doc_id)
        assert {name for name, line in lines.items() if line in text} <= {
            *row.licenses.split(",")
        }
        assert (
            not row.n_notices or "licens" in text.lower() or "reserved" in text.lower()
        )
    assert not texts
