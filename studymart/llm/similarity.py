"""Near-duplicate criteria and clustering for a bounded batch of texts."""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from studymart.llm import set_sketch
from studymart.llm.arrays import sizes_to_offsets, concat_ranges
from studymart.llm.words import NON_SPACE, Words

# Skip exact verification if an estimate is over this many standard errors below the threshold.
ESTIMATE_MARGIN = 6


@dataclass(frozen=True)
class Similarity:
    """Matches texts whose word shingle sets have a Jaccard similarity of at least `percent`%.

    Words are split on ASCII whitespace, and only A-Z are lowercased. The number of LSH bands is
    chosen so that a pair exactly at the threshold is missed with probability at most `miss_rate`.
    """

    percent: int = 80
    shingle_words: int = 5
    band_registers: int = 6
    miss_rate: float = 1e-6

    def __post_init__(self):
        if not (0 < self.percent < 100 and 0 < self.miss_rate < 1):
            raise ValueError(
                "percent must lie between 0 and 100, and miss_rate between 0 and 1"
            )

    @property
    def bands(self) -> int:
        """The number of LSH bands."""
        collision_prob = (self.percent / 100) ** self.band_registers
        return math.ceil(math.log(self.miss_rate) / math.log1p(-collision_prob))

    @property
    def registers(self) -> int:
        """The number of registers in a sketch."""
        return self.bands * self.band_registers

    @property
    def least_estimate(self) -> float:
        """The minimum estimated similarity that qualifies a pair for exact verification."""
        threshold = self.percent / 100
        return threshold - ESTIMATE_MARGIN * math.sqrt(
            threshold * (1 - threshold) / self.registers
        )

    def sets(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's full shingle set, as a ragged array of 64-bit hashes."""
        return Words.of(texts, NON_SPACE).shingle_sets(self.shingle_words)

    def unite(self, texts: pa.Array, labels: np.ndarray) -> np.ndarray:
        """Merge the cluster labels of near-duplicates, keeping each cluster's first label.

        Every text must contain at least one word. Pairs in different clusters are filtered by LSH
        band collision, then by estimated similarity, and finally verified on their full sets.
        """
        offsets, shingles = self.sets(texts)
        sizes = np.diff(offsets)
        sketches = set_sketch.sketch(offsets, shingles, self.registers)
        band_keys = set_sketch.band_keys(sketches, self.bands)
        unique_shingles, shingle_ids = np.unique(shingles, return_inverse=True)
        last_seen_in = np.full(len(unique_shingles), -1)

        clusters = labels.copy()
        for i in range(len(texts) - 1):
            candidates = i + np.flatnonzero(clusters[i:] != clusters[i])
            candidates = candidates[(band_keys[candidates] == band_keys[i]).any(axis=1)]
            if not len(candidates):
                continue
            estimates = set_sketch.estimate_jaccard(
                sketches[i], sizes[i], sketches[candidates], sizes[candidates]
            )
            candidates = candidates[estimates >= self.least_estimate]
            last_seen_in[shingle_ids[offsets[i] : offsets[i + 1]]] = i
            is_shared = (
                last_seen_in[
                    shingle_ids[concat_ranges(offsets[candidates], sizes[candidates])]
                ]
                == i
            )
            overlap = np.diff(
                sizes_to_offsets(is_shared)[sizes_to_offsets(sizes[candidates])]
            )
            matches = candidates[
                100 * overlap >= self.percent * (sizes[i] + sizes[candidates] - overlap)
            ]
            if len(matches):
                merge_mask = np.isin(clusters, clusters[matches]) | (
                    clusters == clusters[i]
                )
                clusters[merge_mask] = clusters[merge_mask.argmax()]
        return clusters
