"""Detect license notices in documents using patience alignment against templates.

Each template is aligned with the words around every occurrence of its anchor word. This finds
notices anywhere in a long text, including multiple or repeated notices, and tolerates different
line breaks, comment markers, inserted names and small edits.
"""

from collections.abc import Iterator, Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from studymart.llm.batches import apply_text_kernel, with_struct_fields
from studymart.llm.license_templates import TEMPLATES, Template
from studymart.llm.patience import Pair, align
from studymart.llm.words import ALPHANUMERIC, Words, character_index

MIN_COVERAGE = 0.8
# Maximum ratio of notice words to template words on either side of the anchor word.
MAX_SPAN_RATIO = 2

_NOTICES_SCHEMA = """notices array<struct<
    license: string, terms: string, coverage: double, start: long, end: long>>"""


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[Template] = TEMPLATES,
    min_coverage: float = MIN_COVERAGE,
    text: str = "text",
) -> DataFrame:
    """Add or replace a `notices` column listing the detected licenses in order of position.

    Each notice has a `license`, `terms`, `coverage` (the fraction of template words aligned), and
    `start` and exclusive `end` offsets in code points. Overlaps are resolved by the highest score
    (aligned words minus missing and inserted words), with ties going to the earlier template. Null
    and empty texts have no notices. Each row is scanned independently and in full, including
    duplicates. Empty input produces empty output.
    """
    if not all("[" in template.wording for template in templates):
        raise ValueError("every template needs a key word in brackets")
    finder_factory = partial(_NoticeFinder, templates, min_coverage)
    return with_struct_fields(
        docs, apply_text_kernel(finder_factory, _NOTICES_SCHEMA, text)
    )


class _Match(NamedTuple):
    """An alignment spanning words `first` to `last` of a batch. Better matches sort first."""

    demerit: int
    template: int
    row: int
    first: int
    last: int
    coverage: float


class _NoticeFinder:
    def __init__(self, templates: Sequence[Template], min_coverage: float):
        self._templates = templates
        self._min_coverage = min_coverage
        words = Words.of(
            pa.array([t.wording for t in templates], pa.string()), ALPHANUMERIC
        )
        encoded = words.spellings().dictionary_encode()
        self._vocabulary = encoded.dictionary
        text_bytes = np.frombuffer(words.data, np.uint8)
        in_brackets = np.cumsum((text_bytes == ord("[")) | (text_bytes == ord("]"))) % 2
        splits = words.bounds[1:]
        self._symbols = [
            ids.tolist() for ids in np.split(encoded.indices.to_numpy(), splits)[:-1]
        ]
        self._required = [
            np.flatnonzero(x) for x in np.split(in_brackets[words.starts], splits)
        ]

    def __call__(self, texts: pa.Array) -> list[list]:
        words = Words.of(texts, ALPHANUMERIC)
        word_ids = (
            pc.index_in(words.spellings(), self._vocabulary).fill_null(-1).to_numpy()
        )
        is_covered = np.zeros(len(word_ids), bool)
        matches_by_row = [[] for _ in range(len(texts))]
        for match in sorted(self._matches(word_ids, words.bounds)):
            span = is_covered[match.first : match.last + 1]
            if not span.any():
                span[:] = True
                matches_by_row[match.row].append(match)
        return [
            [
                self._notices(words, matches) if matches else []
                for matches in matches_by_row
            ]
        ]

    def _matches(self, word_ids: np.ndarray, offsets: np.ndarray) -> Iterator[_Match]:
        for template_idx, (template, required) in enumerate(
            zip(self._symbols, self._required)
        ):
            anchor = int(required[0])
            hits = np.flatnonzero(word_ids == template[anchor])
            for hit, row in zip(
                hits.tolist(), np.searchsorted(offsets, hits, side="right") - 1
            ):
                start = max(hit - MAX_SPAN_RATIO * anchor, int(offsets[row]))
                end = min(
                    hit + MAX_SPAN_RATIO * (len(template) - 1 - anchor) + 1,
                    offsets[row + 1],
                )
                pairs = self._aligned(
                    word_ids[start:end].tolist(), template, (hit - start, anchor)
                )
                coverage = len(pairs) / len(template)
                if coverage >= self._min_coverage and {j for _, j in pairs}.issuperset(
                    required
                ):
                    first = start + pairs[0][0]
                    last = start + pairs[-1][0]
                    unaligned = len(template) + (last + 1 - first) - 2 * len(pairs)
                    yield _Match(
                        unaligned - len(pairs), template_idx, row, first, last, coverage
                    )

    def _aligned(
        self, window: list[int], template: list[int], anchor: Pair
    ) -> list[Pair]:
        """Return the alignment, or only the anchor if the window has too few template words."""
        present = set(window)
        if (
            sum(word in present for word in template) / len(template)
            < self._min_coverage
        ):
            return [anchor]
        return align(window, template, anchor)

    def _notices(self, words: Words, matches: list[_Match]) -> list[tuple]:
        row_start, row_end = words.origins[matches[0].row :][:2]
        byte_to_char = character_index(words.data[row_start:row_end])
        return [
            (
                *self._templates[match.template][:2],
                match.coverage,
                byte_to_char[words.starts[match.first] - row_start],
                byte_to_char[words.ends[match.last] - 1 - row_start] + 1,
            )
            for match in sorted(matches, key=lambda m: m.first)
        ]
