"""Document quality classifier using a factorization machine over words, structure and metadata.

The pairwise terms capture feature interactions. For example, a high symbol ratio is normal
alongside source code tokens but indicates low quality in prose.
"""

import string
from collections.abc import Sequence
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, asinh, col, floor, lit, pmod, xxhash64

from studymart.llm.arrays import offsets_to_row_indices
from studymart.llm.batches import apply_text_kernel, with_struct_fields
from studymart.llm.factorization import (
    FEATURE_FIELDS,
    FactorizationMachine,
    SparseFeatures,
)
from studymart.llm.training import sample_labels, sampled_documents
from studymart.llm.words import ALPHANUMERIC, Words, to_utf8_buffers

THRESHOLD = 0.7
PRESUMED_GOOD_THRESHOLD = 0.9
MAX_TRAINING_ROWS = 8_000

# Byte and word classes, mapped to their approximate relative frequencies in ordinary prose.
BYTE_CLASS_BASELINES = {
    string.ascii_uppercase: 0.03,
    string.digits: 0.01,
    string.punctuation: 0.03,
    ".,;:": 0.025,
    "!?": 0.0,
    "|\t": 0.0,
    "#$%&*+=@^_~": 0.0,
    "()[]{}<>/\\": 0.0,
    " ": 0.15,
    "\n": 0.005,
}
WORD_CLASS_BASELINES = {"short": 0.35, "overlong": 0.0, "doubled": 0.0, "tripled": 0.0}
NUM_STATISTICS = len(BYTE_CLASS_BASELINES) + len(WORD_CLASS_BASELINES)
# Pseudo-counts that smooth ratios toward the baseline, so a single anomaly has little effect.
PRIOR_BYTES, PRIOR_WORDS = 20, 10
SMALL_SHARE = 0.02

STATISTIC_PENALTY, HASHED_PENALTY = 3e-4, 3e-2


@dataclass(frozen=True)
class FeatureSpace:
    """Feature layout: structure statistics, then hashed words, then hashed `metadata` values.

    Numeric columns are bucketed by order of magnitude. Null is treated as a separate value.
    """

    metadata: Sequence[str] = ()
    word_buckets: int = 2**13
    metadata_buckets: int = 2**10

    def metadata_of(self, docs: DataFrame) -> Column:
        """Return an array column of each row's metadata hash buckets."""
        buckets = []
        for name in self.metadata:
            value = docs[name]
            if dict(docs.dtypes)[name] in (
                "smallint",
                "int",
                "bigint",
                "float",
                "double",
            ):
                value = floor(asinh(value))
            buckets.append(pmod(xxhash64(lit(name), value), self.metadata_buckets))
        return array(*buckets).cast("array<int>")

    def features(self, texts: pa.Array, metadata: pa.ListArray) -> SparseFeatures:
        """Extract sparse features from full texts and their `metadata_of` buckets."""
        words = Words.of(texts, ALPHANUMERIC)
        rows = metadata.value_parent_indices().to_numpy()
        buckets = metadata.flatten().to_numpy()
        indicators = SparseFeatures(len(texts), rows, buckets, np.ones(len(rows)))
        hashed = SparseFeatures.hashed_words(words, self.word_buckets).beside(
            indicators, self.word_buckets
        )
        return SparseFeatures.dense(structure_statistics(texts, words)).beside(
            hashed, NUM_STATISTICS
        )

    def penalties(self) -> np.ndarray:
        """Return L2 penalties per feature, higher for hashed features, which are many and sparse."""
        num_hashed = self.word_buckets + self.metadata_buckets
        return np.repeat(
            [STATISTIC_PENALTY, HASHED_PENALTY], [NUM_STATISTICS, num_hashed]
        )


@dataclass(frozen=True)
class QualityClassifier:
    """Scores documents from 0 (low quality) to 1 (high quality).

    Each row is scored independently on its full text, including duplicates. Null text is treated
    as empty, and empty text is scored on metadata alone. Empty input produces empty output.
    """

    space: FeatureSpace
    machine: FactorizationMachine

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        space: FeatureSpace = FeatureSpace(),
        rank: int = 8,
        max_rows: int = MAX_TRAINING_ROWS,
        id_column: str = "doc_id",
        text: str = "text",
    ) -> Self:
        """Train on at most `max_rows` documents with `labels`, given as (id, 0 or 1).

        Only their features are collected to the driver, with at most one value per feature for
        each document. If there are no usable labels, every score is `PRESUMED_GOOD_THRESHOLD`, so
        nothing is rejected.
        """
        metadata = space.metadata_of(docs).alias("metadata")
        inputs = docs.select(
            docs[id_column].alias("id"), docs[text].alias("text"), metadata
        )
        sample = sampled_documents(inputs, sample_labels(inputs, labels, max_rows))

        def kernel(*batch: pa.Array) -> tuple:
            return space.features(*batch).to_arrow()

        features = apply_text_kernel(
            lambda: kernel, FEATURE_FIELDS, "text", col("metadata")
        )
        examples = with_struct_fields(sample, features).select(
            xxhash64("id").alias("lot"),
            "columns",
            "values",
            col("label").alias("target"),
        )
        shuffled = examples.toArrow().sort_by("lot")
        model = FactorizationMachine.fit(
            shuffled, space.penalties(), rank, PRESUMED_GOOD_THRESHOLD
        )
        return cls(space, model)

    def classify(
        self, docs: DataFrame, threshold: float = THRESHOLD, text: str = "text"
    ) -> DataFrame:
        """Add or replace the `score` and `predicted` (1 if score >= `threshold`) columns."""
        scored = with_struct_fields(docs, self._scored(docs, text))
        return scored.withColumn("predicted", (col("score") >= threshold).cast("int"))

    def keep_good(
        self, docs: DataFrame, threshold: float = THRESHOLD, text: str = "text"
    ) -> DataFrame:
        """Return the rows that score at least `threshold`, unmodified."""
        return docs.filter(self._scored(docs, text)["score"] >= threshold)

    def _scored(self, docs: DataFrame, text: str) -> Column:
        space, model = self.space, self.machine

        def kernel(*batch: pa.Array) -> list[np.ndarray]:
            return [model.probabilities(space.features(*batch))]

        return apply_text_kernel(
            lambda: kernel, "score double", text, space.metadata_of(docs)
        )


def structure_statistics(texts: pa.Array, words: Words) -> np.ndarray:
    """Measure how far each text exceeds `BYTE_CLASS_BASELINES` and `WORD_CLASS_BASELINES`."""
    offsets, data = to_utf8_buffers(texts)
    bin_indices = 256 * offsets_to_row_indices(offsets) + np.frombuffer(data, np.uint8)
    histograms = np.bincount(bin_indices, minlength=256 * len(texts)).reshape(-1, 256)
    statistics = [
        _excess(
            histograms[:, list(byte_class.encode())].sum(axis=1),
            offsets,
            PRIOR_BYTES,
            baseline,
        )
        for byte_class, baseline in BYTE_CLASS_BASELINES.items()
    ]

    row_ids = offsets_to_row_indices(words.bounds)
    hashes = words.hashes()
    sizes = words.ends - words.starts
    doubled = np.flatnonzero(
        (hashes[1:] == hashes[:-1]) & (row_ids[1:] == row_ids[:-1])
    )
    tripled = doubled[1:][np.diff(doubled) == 1]
    matches = {
        "short": sizes <= 3,
        "overlong": sizes > 20,
        "doubled": doubled,
        "tripled": tripled,
    }
    for word_class, baseline in WORD_CLASS_BASELINES.items():
        counts = np.bincount(row_ids[matches[word_class]], minlength=len(texts))
        statistics.append(_excess(counts, words.bounds, PRIOR_WORDS, baseline))
    return np.column_stack(statistics)


def _excess(
    counts: np.ndarray, offsets: np.ndarray, pseudo_count: int, baseline: float
) -> np.ndarray:
    """Return the smoothed ratio's excess over `baseline`, on a log1p scale (linear near zero)."""
    ratios = (counts + pseudo_count * baseline) / (np.diff(offsets) + pseudo_count)
    return np.log1p(np.maximum(ratios - baseline, 0) / (baseline + SMALL_SHARE))
