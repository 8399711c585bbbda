"""Token counts per field or section, computed from a single tokenization of the document.

Tokenizing sections separately gives counts that differ from the model's actual input, because
tokens merge across boundaries. Instead, token character spans are joined to section spans, and a
`BoundaryRule` attributes any token that crosses a boundary.
"""

import re
from collections.abc import Sequence
from enum import StrEnum
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_compact, concat_ws, lit, struct

from studymart.llm.batches import (
    Kernel,
    apply_text_kernel,
    sanitize_text,
    with_struct_fields,
)
from studymart.llm.byte_bpe import Codec, Ranks
from studymart.llm.words import character_index

_SECTION_SCHEMA = "name: string, start: long, end: long"
_COUNTS_SCHEMA = f"""n_tokens long, tokens_outside double,
    sections array<struct<{_SECTION_SCHEMA}, tokens: double, crossing: int>>"""


class BoundaryRule(StrEnum):
    """Strategy for attributing a token that crosses a section boundary."""

    EARLIER = "earlier"
    LATER = "later"
    MAJORITY = "majority"
    PROPORTIONAL = "proportional"

    def earlier_share(self, char_fraction: np.ndarray) -> np.ndarray:
        """Return the fraction of each token attributed to the earlier side of the boundary.

        `char_fraction` is the fraction of its characters on that side. Ties go to the earlier side.
        """
        match self:
            case BoundaryRule.PROPORTIONAL:
                return char_fraction
            case BoundaryRule.MAJORITY:
                return char_fraction >= 0.5
            case _:
                return np.full(len(char_fraction), self is BoundaryRule.EARLIER)


def count_tokens(
    docs: DataFrame,
    sections: Column,
    ranks: Ranks,
    rule: BoundaryRule = BoundaryRule.MAJORITY,
    text: Column | str = "text",
) -> DataFrame:
    """Count tokens per document section, given `sections` as an array of (name, start, end).

    Offsets are zero-based code point indices with exclusive ends. Adds `n_tokens`,
    `tokens_outside` (tokens in no section) and `sections`, with each section's `tokens` count and
    the number `crossing` its boundaries. The counts sum to `n_tokens` unless sections overlap.

    Null texts and null arrays are treated as empty. Spans are clipped to the text, a null start or
    end defaults to that of the text, and a reversed span is empty. Each row, including duplicates,
    is counted independently and in full. Existing columns with the output names are replaced.
    """

    def make_kernel() -> Kernel:
        counter = _TokenCounter(ranks, rule)

        def count_batch(texts: pa.Array, spans: pa.Array) -> list[tuple]:
            return list(zip(*map(counter.count, texts.to_pylist(), spans.to_pylist())))

        return count_batch

    spans = array_compact(sections.cast(f"array<struct<{_SECTION_SCHEMA}>>"))
    return with_struct_fields(
        docs, apply_text_kernel(make_kernel, _COUNTS_SCHEMA, text, spans)
    )


def count_field_tokens(
    df: DataFrame,
    fields: Sequence[str],
    ranks: Ranks,
    separator: str = "\n",
    rule: BoundaryRule = BoundaryRule.MAJORITY,
) -> DataFrame:
    """Run `count_tokens` on concatenated text columns. Separators fall outside all sections."""
    texts = [sanitize_text(field) for field in fields]
    spans = []
    start = lit(0)
    for field, text in zip(fields, texts):
        end = start + F.length(text)
        spans.append(struct(lit(field), start, end))
        start = end + len(separator)
    return count_tokens(df, array(*spans), ranks, rule, concat_ws(separator, *texts))


def sections_ending_at(
    delimiter: str, name: str, text: Column | str = "text"
) -> Column:
    """Return sections covering the whole text, split after each match of the `delimiter` regex.

    An empty text produces one empty section.
    """
    pattern = re.compile(delimiter)

    def split_sections(content: str) -> list[tuple]:
        boundaries = (
            m.end() for m in pattern.finditer(content) if 0 < m.end() < len(content)
        )
        return [
            (name, start, end)
            for start, end in pairwise([0, *boundaries, len(content)])
        ]

    def kernel(texts: pa.Array) -> list[list]:
        return [[split_sections(content) for content in texts.to_pylist()]]

    return apply_text_kernel(
        lambda: kernel, f"spans array<struct<{_SECTION_SCHEMA}>>", text
    )["spans"]


class _TokenCounter:
    def __init__(self, ranks: Ranks, rule: BoundaryRule):
        self._codec, self._rule = Codec(ranks), rule
        self._token_bytes = np.zeros(max(ranks.values()) + 1, np.int64)
        self._token_bytes[list(ranks.values())] = [len(token) for token in ranks]

    def count(
        self, text: str, sections: list[dict] | None
    ) -> tuple[int, float, list[tuple]]:
        """Count tokens per section using binary search over the already sorted token spans."""
        starts, ends = self._token_spans(text)
        spans = [_clip_section(section, len(text)) for section in sections or []]
        boundaries = np.array([span[1:] for span in spans], np.int64).reshape(-1, 2)

        token_idx = np.searchsorted(ends, boundaries, side="right")
        is_split = np.searchsorted(starts, boundaries) > token_idx
        split_idx = token_idx[is_split]
        char_fraction = (boundaries[is_split] - starts[split_idx]) / (
            ends[split_idx] - starts[split_idx]
        )
        tokens_before = token_idx.astype(float)
        tokens_before[is_split] += self._rule.earlier_share(char_fraction)

        low, high = tokens_before.T
        crossing = is_split.sum(axis=1) - (
            is_split.all(axis=1) & (token_idx[:, 0] == token_idx[:, 1])
        )
        section_counts = zip(spans, (high - low).tolist(), crossing.tolist())
        tokens_outside = len(starts) - _interval_union_length(low, high)
        return (
            len(starts),
            tokens_outside,
            [(*span, *counts) for span, *counts in section_counts],
        )

    def _token_spans(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """Return each token's character span, including partially covered multibyte characters."""
        sizes = self._token_bytes[self._codec.encode(text)]
        ends = np.cumsum(sizes)
        if text.isascii():
            return ends - sizes, ends
        byte_to_char = character_index(text.encode())
        return byte_to_char[ends - sizes], byte_to_char[ends - 1] + 1


def _clip_section(section: dict, length: int) -> tuple[str, int, int]:
    start = min(max(section["start"] or 0, 0), length)
    end = length if section["end"] is None else min(max(section["end"], start), length)
    return section["name"], start, end


def _interval_union_length(starts: np.ndarray, ends: np.ndarray) -> float:
    starts, ends = np.sort(starts), np.sort(ends)
    starts[1:] = np.maximum(starts[1:], ends[:-1])
    return float((ends - starts).sum())
