"""Tests for the sketch properties the search relies on, and for clustering against brute force."""

import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from studymart.llm import queries, set_sketch
from studymart.llm.near_duplicates import drop_near_duplicates, duplicate_classes
from studymart.llm.similarity import Similarity
from tests.helpers import row_multiset, make_df
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    make_documents,
    replace_words,
    stored,
    words,
)

ELEMENTS = np.random.default_rng(0).integers(0, 2**64, 4000, np.uint64)


def sketch(elements: np.ndarray, num_registers: int = 1024) -> np.ndarray:
    return set_sketch.sketch(np.array([0, len(elements)]), elements, num_registers)[0]


def brute_force(texts: dict[int, str | None], threshold_pct: int) -> dict[int, tuple]:
    """Compare all overlapping pairs and return (shingle count, component ID, kept) per document."""
    sizes = {}
    inverted_index = defaultdict(list)
    clusters = {}
    for doc_id, text in texts.items():
        tokens = (text or "").encode().lower().split()
        shingles = set(zip(*(tokens[n:] for n in range(5)))) or {tuple(tokens)} - {()}
        sizes[doc_id], members = len(shingles), {doc_id}
        for other_id, overlap in Counter(
            candidate for shingle in shingles for candidate in inverted_index[shingle]
        ).items():
            if 100 * overlap >= threshold_pct * (
                sizes[doc_id] + sizes[other_id] - overlap
            ):
                members |= clusters[other_id]
        clusters.update(dict.fromkeys(members, members))
        for shingle in shingles:
            inverted_index[shingle].append(doc_id)
    return {
        doc_id: (sizes[doc_id], min(clusters[doc_id]), doc_id == min(clusters[doc_id]))
        for doc_id in texts
    }


def as_dict(clusters_df) -> dict[int, tuple]:
    return {
        row.doc_id: (row.n_shingles, row.component_id, row.kept)
        for row in clusters_df.collect()
    }


def make_near_duplicate_texts() -> list[str]:
    """Generate a star cluster with outliers, variants of an omitted text, an edit chain, prefixes and exact duplicates."""
    star_center = words(1, 150)
    omitted_base = words(2, 120)
    chain = [words(3, 100)]
    full_text = words(4, 200)
    for step in range(40):
        chain.append(replace_words(chain[-1], step, 1))
    texts = [
        star_center,
        *(replace_words(star_center, seed, 1 + seed % 5) for seed in range(150)),
    ]
    texts += [replace_words(omitted_base, seed, 1 + seed % 3) for seed in range(60)]
    texts += (
        chain
        + [full_text[:size] for size in range(40, 200, 9)]
        + [replace_words(star_center, 999, 9)] * 100
    )
    texts += [full_text[:60] + words(seed, 40) for seed in range(10, 40)]
    random.Random(0).shuffle(texts)
    return [" ".join(text) for text in texts]


def test_merged_sketches_equal_sketch_of_union():
    merged = set_sketch.merge(sketch(ELEMENTS[:3]), sketch(ELEMENTS[2:900]))
    assert np.array_equal(merged, sketch(ELEMENTS[:900]))
    assert not sketch(ELEMENTS[:0]).any()


def test_batched_sketches_match_individual_sketches():
    batched = set_sketch.sketch(np.array([0, 1, 1, 700, 4000]), ELEMENTS, 1024)
    assert np.array_equal(batched[0], sketch(ELEMENTS[:1]))
    assert np.array_equal(batched[2], sketch(ELEMENTS[1:700]))


@pytest.mark.parametrize(
    ("size", "start", "end"), [(2000, 200, 2200), (20, 10, 30), (900, 0, 300)]
)
def test_register_match_rate_and_estimate_approximate_jaccard(size, start, end):
    left = sketch(ELEMENTS[:size])
    right = sketch(ELEMENTS[start:end])
    similarity = (min(size, end) - start) / max(size, end)
    estimate = set_sketch.estimate_jaccard(
        left, size, right[None], np.array([end - start])
    )
    assert (left == right).mean() == pytest.approx(similarity, abs=0.05)
    assert estimate[0] == pytest.approx(similarity, abs=0.04)


@pytest.mark.parametrize(("percent", "block_weight"), [(80, 2_000_000), (85, 10_000)])
def test_clusters_match_brute_force_across_block_sizes(
    stressed_spark, percent, block_weight
):
    texts = make_near_duplicate_texts()
    docs = make_documents(stressed_spark, texts)
    clusters_df = duplicate_classes(
        docs, Similarity(percent), block_weight=block_weight
    )
    assert as_dict(clusters_df) == brute_force(dict(enumerate(texts)), percent)


def test_handles_edge_case_texts_and_pairs_at_threshold(spark):
    at_threshold = words(5, 24)
    below_threshold = words(6, 104)
    long_text = words(7, 100_000)
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "Two  Words",
        "two\nwords",
        "two words more",
        "É a",
        "é a",
    ]
    texts += map(
        " ".join,
        [
            at_threshold,
            at_threshold[:21],
            below_threshold,
            below_threshold[:88],
            long_text,
            replace_words(long_text, 0, 500),
        ],
    )
    clusters = as_dict(duplicate_classes(make_documents(spark, texts), Similarity(85)))
    assert clusters == brute_force(dict(enumerate(texts)), 85)
    assert [clusters[doc_id][2] for doc_id in range(len(texts))][-6:] == [
        1,
        0,
        1,
        1,
        1,
        0,
    ]


def test_keeps_one_unchanged_row_per_cluster(spark):
    text = " ".join(words(8, 80))
    retained_rows = [
        (2, text, "a", None),
        (None, text, "b", 1),
        (None, text, "b", 1),
        (7, None, "c", 2),
    ]
    duplicate_rows = [
        (2, text, "a", None),
        (3, text.upper(), "d", 3),
        (9, f"{text} more", None, 4),
    ]
    versions = [(5, "one version", "e", 5), (5, "another", "e", 5)]
    docs = make_df(
        spark,
        "doc_id long, text string, row string, kept int",
        retained_rows + duplicate_rows + versions,
    )
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.dtypes == docs.dtypes
    assert row_multiset(deduplicated_df) in [
        row_multiset([*retained_rows, version]) for version in versions
    ]


def test_empty_input_returns_empty_result(spark):
    assert drop_near_duplicates(make_documents(spark, [])).isEmpty()


def test_query_matches_brute_force(spark, medium_dir):
    expected = brute_force(stored(medium_dir, "documents", "text"), 85)
    assert as_dict(queries.near_duplicate_classes(spark, medium_dir)) == expected
