"""Tests that Wu-Manber search and decontamination find the same matches as a brute-force scan."""

import re

import numpy as np
import pytest

from studymart.llm import queries, sql
from studymart.llm.decontamination import drop_contaminated, find_contamination
from studymart.llm.wu_manber import SEGMENT, WuManber
from tests.helpers import row_multiset, make_df
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    make_documents,
    run_reference_sql,
    words,
)

ITEMS_SCHEMA = "item_id long, text string"
RESULT_COLUMNS = ["n_words", "n_hit", "items", "contaminated"]


def brute_force(text: str | None, items: list[tuple]) -> tuple:
    def tokenize(content):
        return re.findall(rb"[0-9a-z\x80-\xff]+", (content or "").encode().lower())

    doc_words = tokenize(text)
    hit_positions = set()
    matched_ids = set()
    for item_id, item_text in items:
        item_words = tokenize(item_text)
        width = min(len(item_words), 13)
        ngrams = {
            tuple(item_words[i : i + width]) for i in range(len(item_words) - width + 1)
        } - {()}
        for i in range(len(doc_words) - width + 1):
            if tuple(doc_words[i : i + width]) in ngrams:
                hit_positions.update(range(i, i + width))
                matched_ids.add(item_id)
    ids = sorted(map(str, matched_ids - {None}))
    return (
        len(doc_words),
        len(hit_positions),
        ids,
        bool(hit_positions) and 20 * len(hit_positions) >= len(doc_words),
    )


@pytest.mark.parametrize(
    ("length", "alphabet"), [(1, 9), (2, 9), (3, 9), (8, 2), (13, 2)]
)
def test_search_matches_brute_force(length, alphabet):
    rng = np.random.default_rng(length)
    text = rng.integers(0, alphabet, 5000)
    patterns = np.unique(rng.integers(0, alphabet, (4 * length**2, length)), axis=0)
    windows = np.lib.stride_tricks.sliding_window_view(text, length)
    expected = set(zip(*np.nonzero((windows[:, None] == patterns).all(axis=2))))
    assert expected and sorted(zip(*WuManber(patterns).search(text))) == sorted(
        expected
    )
    assert not len(WuManber(patterns).search(text[: length - 1])[0])


def test_finds_matches_at_segment_boundaries_exactly_once():
    text = np.zeros(2 * SEGMENT + 5, np.int64)
    text[SEGMENT - 4 : SEGMENT + 4] = text[-3:] = 1
    starts, _ = WuManber(np.array([[1, 1, 1]])).search(text)
    assert sorted(starts) == [*range(SEGMENT - 4, SEGMENT + 2), len(text) - 3]


def test_merges_nested_and_adjacent_matches_per_document(spark):
    texts = ["a b c d b", "", "b x b", "a b c d", "x"]
    docs = make_documents(spark, texts).coalesce(1).sortWithinPartitions("doc_id")
    result = find_contamination(
        docs, make_df(spark, ITEMS_SCHEMA, [(1, "a b c d"), (2, "b")])
    )
    spans = [
        [tuple(passage.values()) for passage in row]
        for row in collect_by_doc_id(result, "passages")
    ]
    assert spans == [[(0, 5)], [], [(0, 1), (2, 3)], [(0, 4)], []]


@pytest.mark.parametrize("part_bytes", [2**20, 1200])
def test_edge_cases_match_brute_force_in_single_or_multiple_passes(spark, part_bytes):
    long_item = words(1, 40)
    null_id_item = words(2, 13)
    items = [
        (9, " ".join(long_item)),
        (10, " ".join(long_item[20:])),
        (10, "Short, Ünique ITEM"),
    ]
    items += [
        (3, "word"),
        (3, "word"),
        (None, " ".join(null_id_item)),
        (4, None),
        (5, "?!"),
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        "short Ünique item!",
        "short ünique item",
        "word",
        " ".join(null_id_item),
    ]
    texts += map(
        " ".join,
        [
            long_item[:12],
            long_item[12:],
            long_item[:13] + words(3, 247),
            words(4, 248) + null_id_item,
        ],
    )
    texts += [" ".join(words(5, 50_000)) + " " + "--".join(long_item).upper()]
    docs = make_documents(spark, texts).coalesce(1).sortWithinPartitions("doc_id")
    result = find_contamination(
        docs, make_df(spark, ITEMS_SCHEMA, items), part_bytes=part_bytes
    )
    rows = result.toArrow().sort_by("doc_id").select(RESULT_COLUMNS).to_pylist()
    assert [tuple(row.values()) for row in rows] == [
        brute_force(text, items) for text in texts
    ]


def test_passages_span_consecutive_matched_words_and_overwrite_existing_column(spark):
    docs = make_documents(spark, ["a b c x a b", "a b"]).selectExpr(
        "*", "0 AS passages", "1 AS row"
    )
    items = make_df(spark, ITEMS_SCHEMA, [(1, "a b c")]).selectExpr("*", "2 AS id")
    result = find_contamination(docs, items, window=2)
    spans = [
        [tuple(passage.values()) for passage in row]
        for row in collect_by_doc_id(result, "passages")
    ]
    assert spans == [[(0, 3), (4, 6)], [(0, 2)]]
    assert collect_by_doc_id(result, "row") == [1, 1]


def test_drops_only_contaminated_rows(spark):
    clean_rows = [
        (None, "harmless", "mine"),
        (None, "harmless", "mine"),
        (2, None, None),
    ]
    docs = make_df(
        spark,
        "doc_id long, text string, items string",
        [*clean_rows, (3, "A test.", "")],
    )
    assert row_multiset(
        drop_contaminated(docs, make_df(spark, ITEMS_SCHEMA, [(1, "a test")]))
    ) == row_multiset(clean_rows)


def test_handles_empty_documents_or_benchmark(spark):
    assert (
        drop_contaminated(
            make_documents(spark, ["text"]), make_df(spark, ITEMS_SCHEMA, [])
        ).count()
        == 1
    )
    assert drop_contaminated(
        make_documents(spark, []), make_df(spark, ITEMS_SCHEMA, [(1, "text")])
    ).isEmpty()


def test_query_matches_reference_sql(spark, medium_dir):
    result = queries.benchmark_contamination(spark, medium_dir)
    assert (result.columns, row_multiset(result)) == run_reference_sql(
        sql.BENCHMARK_CONTAMINATION, medium_dir
    )
