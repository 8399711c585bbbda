"""Wu-Manber (1994) multi-pattern search for equal-length patterns of integer symbols."""

from collections.abc import Iterator

import numpy as np

from studymart.llm.arrays import hash_rows

# Number of positions scanned by each cursor. All cursors advance in one vectorized step.
STRETCH = 256
# Number of positions searched at a time. This bounds memory, as comparing windows copies them.
SEGMENT = 2**18


class WuManber:
    """Shift and hash tables for distinct patterns, given as the rows of a matrix."""

    def __init__(self, patterns: np.ndarray):
        self._patterns = patterns
        num_patterns, self.length = patterns.shape
        self._block = min(2, self.length)

        # A shift aligns a window's final block with its rightmost occurrence in any pattern, or
        # skips the block if it never occurs. Hash collisions use the smaller shift.
        max_shift = self.length - self._block + 1
        self._shifts = np.full(
            2 ** max(16, (8 * num_patterns).bit_length()), min(max_shift, 255), np.uint8
        )
        for shift in reversed(range(max_shift)):
            end = self.length - shift
            self._shifts[self._slots(patterns[:, end - self._block : end])] = min(
                shift, 255
            )

        keys = self._bucket_keys(patterns)
        self._by_bucket = np.argsort(keys)
        self._keys = keys[self._by_bucket]

    def search(self, symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the start offset and pattern index of every match, including overlapping ones."""
        matches = [np.zeros((2, 0), np.int64)]
        if len(symbols) >= self.length:
            windows = np.lib.stride_tricks.sliding_window_view(symbols, self.length)
            for offset in range(0, len(windows), SEGMENT):
                candidates = offset + self._unskipped(
                    windows[offset : offset + SEGMENT]
                )
                matches += self._confirmed(windows, candidates)
        starts, pattern_ids = np.concatenate(matches, axis=1)
        return starts, pattern_ids

    def _confirmed(
        self, windows: np.ndarray, starts: np.ndarray
    ) -> Iterator[np.ndarray]:
        """Verify windows against their buckets' patterns; yield starts and pattern indices."""
        keys = self._bucket_keys(windows[starts])
        entry, end = (
            np.searchsorted(self._keys, keys, side) for side in ("left", "right")
        )
        pending = entry < end
        while pending.any():
            starts = starts[pending]
            entry = entry[pending]
            end = end[pending]
            pattern_ids = self._by_bucket[entry]
            is_match = (windows[starts] == self._patterns[pattern_ids]).all(axis=1)
            yield np.stack([starts[is_match], pattern_ids[is_match]])
            entry += 1
            pending = ~is_match & (entry < end)

    def _unskipped(self, windows: np.ndarray) -> np.ndarray:
        """Return the indices of candidate windows, whose final block has a shift of zero."""
        cursors = np.arange(0, len(windows), STRETCH)
        limits = np.minimum(cursors + STRETCH, len(windows))
        candidates = []
        while len(cursors):
            shifts = self._shifts[self._slots(windows[cursors, -self._block :])]
            candidates.append(cursors[shifts == 0])
            cursors = cursors + np.maximum(shifts, 1)
            in_bounds = cursors < limits
            cursors = cursors[in_bounds]
            limits = limits[in_bounds]
        return np.concatenate(candidates)

    def _slots(self, blocks: np.ndarray) -> np.ndarray:
        return hash_rows(blocks) & (len(self._shifts) - 1)

    def _bucket_keys(self, windows: np.ndarray) -> np.ndarray:
        """Hash the suffix, plus the first block to distinguish patterns with a common suffix."""
        suffix = windows[:, self.length // 2 :]
        prefix = windows[:, : self._block]
        return (hash_rows(suffix) << 16) | (hash_rows(prefix) >> 48)
