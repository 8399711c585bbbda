"""Vectorized word tokenization and shingling over the UTF-8 bytes of a batch of texts."""

from dataclasses import dataclass, replace
from typing import Self

import numpy as np
import pyarrow as pa

from studymart.llm.arrays import (
    GOLDEN_RATIO_64,
    sizes_to_offsets,
    distinct_per_row,
    mix64,
    offsets_to_row_indices,
    concat_ranges,
)

# An alphabet is a lookup table of the bytes allowed in a word. All non-ASCII bytes are allowed.
NON_SPACE = bytes(not bytes([byte]).isspace() for byte in range(256))
ALPHANUMERIC = bytes(byte > 127 or bytes([byte]).isalnum() for byte in range(256))

_LOW_BYTE_MASKS = np.array([256**count - 1 for count in range(9)], np.uint64)


def to_utf8_buffers(texts: pa.Array) -> tuple[np.ndarray, bytes]:
    """Return the offsets and concatenated bytes of `texts`, which must not contain nulls."""
    if not len(texts):
        return np.zeros(1, np.int64), b""
    binary = texts.cast(pa.large_binary())
    _, offset_buffer, data = binary.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64, len(binary) + 1, 8 * binary.offset)
    return offsets - offsets[0], data[offsets[0] : offsets[-1]].to_pybytes()


@dataclass(frozen=True)
class Words:
    """The words in a batch of texts, ASCII-lowercased and stored as byte spans of `data`.

    Text i begins at byte `origins[i]` and has the words `bounds[i]:bounds[i + 1]`.
    """

    data: bytes
    origins: np.ndarray
    bounds: np.ndarray
    starts: np.ndarray
    ends: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, alphabet: bytes) -> Self:
        """Tokenize texts into maximal runs of the bytes allowed by `alphabet`."""
        text_offsets, data = to_utf8_buffers(texts)
        in_word = np.frombuffer(data.translate(alphabet), bool)
        continues_word = np.zeros(len(data) + 1, bool)
        continues_word[1:-1] = in_word[1:] & in_word[:-1]
        continues_word[text_offsets] = False
        starts = np.flatnonzero(in_word & ~continues_word[:-1])
        ends = np.flatnonzero(in_word & ~continues_word[1:]) + 1
        return cls(
            data.lower(),
            text_offsets,
            np.searchsorted(starts, text_offsets),
            starts,
            ends,
        )

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    def stems(self, max_bytes: int) -> Self:
        """Return the words truncated to `max_bytes` bytes."""
        return replace(self, ends=np.minimum(self.ends, self.starts + max_bytes))

    def spellings(self) -> pa.Array:
        """Return the bytes of each word."""
        offsets = np.append(np.column_stack([self.starts, self.ends]), len(self.data))
        buffers = [None, pa.py_buffer(offsets), pa.py_buffer(self.data)]
        words_and_gaps = pa.Array.from_buffers(
            pa.large_binary(), len(offsets) - 1, buffers
        )
        return words_and_gaps.take(np.arange(0, len(words_and_gaps), 2))

    def hashes(self) -> np.ndarray:
        """Compute a 64-bit hash of each full word, reading it in eight-byte chunks."""
        chunks = np.ndarray(len(self.data), "<u8", self.data + bytes(8), strides=(1,))
        sizes = self.ends - self.starts
        hashes = mix64(chunks[self.starts] & _LOW_BYTE_MASKS[np.minimum(sizes, 8)])

        long_words = np.flatnonzero(sizes > 8)
        tail_counts = (sizes[long_words] - 1) // 8
        word_idx = np.repeat(long_words, tail_counts)
        offsets = 8 * concat_ranges(np.ones_like(long_words), tail_counts)
        tails = (
            chunks[self.starts[word_idx] + offsets]
            & _LOW_BYTE_MASKS[np.minimum(sizes[word_idx] - offsets, 8)]
        )
        np.add.at(hashes, word_idx, mix64(tails ^ mix64(offsets.astype(np.uint64))))
        return hashes + sizes.astype(np.uint64) * GOLDEN_RATIO_64

    def shingle_sets(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's distinct `width`-word shingles as offsets and sorted 64-bit hashes.

        A shorter text produces a single shingle of all its words, or none if it has no words.
        """
        counts, padding = self.counts, width - 1
        padded = np.zeros(len(self.starts) + padding * (len(counts) + 1), np.uint64)
        padded[
            np.arange(len(self.starts)) + padding * offsets_to_row_indices(self.bounds)
        ] = self.hashes()
        hashes = np.zeros(len(padded) - padding, np.uint64)
        for step in range(width):
            hashes = (hashes ^ (hashes >> 29)) * GOLDEN_RATIO_64 + padded[
                step : step + len(hashes)
            ]
        shingle_counts = np.maximum(counts - padding, counts > 0)
        shingle_starts = concat_ranges(
            self.bounds[:-1] + padding * np.arange(len(counts)), shingle_counts
        )
        return distinct_per_row(
            sizes_to_offsets(shingle_counts), mix64(hashes[shingle_starts])
        )[:2]


def character_index(data: bytes) -> np.ndarray:
    """Map each byte of UTF-8 text to the index of its code point."""
    return np.cumsum((np.frombuffer(data, np.uint8) & 0xC0) != 0x80) - 1
