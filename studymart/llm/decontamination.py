"""Detect benchmark passages in documents to keep test data from leaking into training data.

Each n-gram of `window` words in an item is a pattern; shorter items are matched in full.
Documents are searched map-side using Wu-Manber tables with words as symbols, so the corpus is
never shuffled. Words are runs of digits, letters and non-ASCII characters. Matching is
case-insensitive for ASCII letters only.
"""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_union,
    col,
    expr,
    octet_length,
    pmod,
    sort_array,
    struct,
    xxhash64,
)

from studymart.llm.arrays import sizes_to_offsets, offsets_to_row_indices, concat_ranges
from studymart.llm.batches import (
    ROW_BYTES,
    to_list_array,
    apply_text_kernel,
    flatten_struct,
    sanitize_text,
)
from studymart.llm.words import ALPHANUMERIC, Words
from studymart.llm.wu_manber import WuManber
from studymart.sources.scratch import materialize

WINDOW_WORDS = 13
CONTAMINATED_PERCENT = 5
# Approximate benchmark bytes sent to tasks per pass. Larger benchmarks take multiple passes.
PART_BYTES = 8 * 2**20

_PASSAGES_TYPE = "array<struct<start: long, end: long>>"
_FINDINGS_SCHEMA = (
    f"n_words long, n_hit long, passages {_PASSAGES_TYPE}, items array<string>"
)


def find_contamination(
    docs: DataFrame,
    items: DataFrame,
    window: int = WINDOW_WORDS,
    min_percent: int = CONTAMINATED_PERCENT,
    text_col: str = "text",
    part_bytes: int = PART_BYTES,
) -> DataFrame:
    """Search each full text for n-grams from the benchmark `items`, given as (id, text).

    Adds `n_words`, `n_hit` (number of matched words), `passages` (merged spans of matched words,
    zero-based and end-exclusive), `items` (matched ids, sorted as strings) and `contaminated`
    (true if there is a match and at least `min_percent` percent of the words are matched).

    Null and empty texts have no words, in either table. Items sharing an n-gram are all reported,
    duplicate ids are listed once, and items with a null id match words but are not listed. Rows
    are searched independently, including duplicates. Added columns replace any with the same name.
    Either table may be empty.
    """
    return flatten_struct(
        _search(docs, items, window, min_percent, text_col, part_bytes)
    )


def drop_contaminated(
    docs: DataFrame,
    items: DataFrame,
    window: int = WINDOW_WORDS,
    min_percent: int = CONTAMINATED_PERCENT,
    text_col: str = "text",
) -> DataFrame:
    """Drop the rows flagged by `find_contamination` and return the rest unchanged."""
    findings = _search(docs, items, window, min_percent, text_col, PART_BYTES)
    return findings.filter(~col("contaminated")).select("row.*")


def _search(
    docs: DataFrame,
    items: DataFrame,
    window: int,
    min_percent: int,
    text_col: str,
    part_bytes: int,
) -> DataFrame:
    """Return the findings for each document, with its original columns in a `row` struct."""
    findings = docs.select(
        struct("*").alias("row"),
        array().cast(_PASSAGES_TYPE).alias("passages"),
        array().cast("array<string>").alias("items"),
    )
    for part_index, part in enumerate(_parts(items, part_bytes)):
        previous_findings = materialize(findings) if part_index else findings
        search_result = apply_text_kernel(
            partial(_Searcher, part, window),
            _FINDINGS_SCHEMA,
            col("row")[text_col],
            col("passages"),
        )
        findings = previous_findings.select(
            "row", "items", search_result.alias("new")
        ).select(
            "row",
            "new.n_words",
            "new.n_hit",
            "new.passages",
            sort_array(array_union("items", array_compact("new.items"))).alias("items"),
        )
    is_contaminated = expr(f"n_hit > 0 AND 100 * n_hit >= {min_percent} * n_words")
    return findings.withColumn("contaminated", is_contaminated)


def _parts(items: DataFrame, part_bytes: int) -> Iterator[dict[str, list]]:
    """Deduplicate items and yield one or more hash partitions of up to roughly `part_bytes`."""
    normalized = items.select(items[0].cast("string"), sanitize_text(items[1])).toDF(
        "id", "text"
    )
    distinct_items = normalized.distinct()
    total_bytes = (
        distinct_items.agg(F.sum(octet_length("text") + ROW_BYTES)).first()[0] or 1
    )
    num_parts = math.ceil(total_bytes / part_bytes)
    for part_index in range(num_parts):
        part = distinct_items.filter(
            pmod(xxhash64("id", "text"), num_parts) == part_index
        )
        yield part.toArrow().to_pydict()


class _Searcher:
    """Search kernel for one benchmark partition, with one Wu-Manber table per pattern length."""

    def __init__(self, items: dict[str, list], window: int):
        self._ids = pa.array(items["id"], pa.string())
        words = Words.of(pa.array(items["text"], pa.string()), ALPHANUMERIC)
        encoded = words.spellings().dictionary_encode()
        self._vocabulary = encoded.dictionary
        symbols = encoded.indices.to_numpy()

        self._tables = []
        lengths = np.minimum(words.counts, window)
        for length in np.unique(lengths[lengths > 0]).tolist():
            item_indices = np.flatnonzero(lengths == length)
            ngram_counts = words.counts[item_indices] - length + 1
            windows = np.lib.stride_tricks.sliding_window_view(symbols, length)
            ngrams = windows[concat_ranges(words.bounds[item_indices], ngram_counts)]
            patterns, pattern_ids = np.unique(ngrams, axis=0, return_inverse=True)
            postings = np.repeat(item_indices, ngram_counts)[np.argsort(pattern_ids)]
            self._tables.append(
                (
                    WuManber(patterns),
                    sizes_to_offsets(np.bincount(pattern_ids)),
                    postings,
                )
            )

    def __call__(self, texts: pa.Array, earlier: pa.ListArray) -> tuple:
        words = Words.of(texts, ALPHANUMERIC)
        symbols = (
            pc.index_in(words.spellings(), self._vocabulary).fill_null(-1).to_numpy()
        )

        text_starts = words.bounds[earlier.value_parent_indices().to_numpy()]
        spans = [
            [
                text_starts + endpoint.to_numpy()
                for endpoint in earlier.flatten().flatten()
            ]
        ]
        matched_items = [set() for _ in range(len(texts))]
        for table, posting_offsets, postings in self._tables:
            starts, pattern_ids = table.search(symbols)
            rows = np.searchsorted(words.bounds, starts, side="right") - 1
            within_text = starts + table.length <= words.bounds[rows + 1]
            spans.append([starts[within_text], starts[within_text] + table.length])
            match_keys = np.unique(
                (rows * len(posting_offsets) + pattern_ids)[within_text]
            )
            for row, pattern_id in zip(*np.divmod(match_keys, len(posting_offsets))):
                matched_items[row].update(
                    postings[
                        posting_offsets[pattern_id] : posting_offsets[pattern_id + 1]
                    ]
                )

        item_indices = np.array(
            [item for matches in matched_items for item in matches], np.int64
        )
        ids = to_list_array(
            sizes_to_offsets([len(matches) for matches in matched_items]),
            self._ids.take(item_indices),
        )
        return (
            words.counts,
            *_merge_hit_spans(words.bounds, *np.concatenate(spans, axis=1)),
            ids,
        )


def _merge_hit_spans(
    offsets: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> tuple:
    """Merge overlapping or adjacent spans and return each text's matched word count and spans."""
    starts, ends = np.sort(starts), np.sort(ends)
    is_text_start = np.zeros(offsets[-1] + 1, bool)
    is_text_start[offsets] = True
    # Break where all previous spans have ended, unless the next is adjacent and in the same text.
    is_break = np.ones(len(starts) + 1, bool)
    is_break[1:-1] = starts[1:] + is_text_start[starts[1:]] > ends[:-1]
    starts = starts[is_break[:-1]]
    ends = ends[is_break[1:]]

    span_offsets = np.searchsorted(starts, offsets)
    text_starts = offsets[offsets_to_row_indices(span_offsets)]
    merged_spans = pa.StructArray.from_arrays(
        [starts - text_starts, ends - text_starts], ["start", "end"]
    )
    return np.diff(sizes_to_offsets(ends - starts)[span_offsets]), to_list_array(
        span_offsets, merged_spans
    )
