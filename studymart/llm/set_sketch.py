"""SetSketch (Ertl, 2021): a compact, mergeable sketch for estimating set similarity.

Each element generates an exponentially distributed value per register. A register stores only the
truncated logarithm of its minimum, so the values it can represent are exponentially spaced.
"""

import numpy as np

from studymart.llm.arrays import (
    GOLDEN_RATIO_64,
    hash_rows,
    mix64,
    offsets_to_row_indices,
)

# The paper's parameters for 16-bit registers, sufficient for sets of up to 10^18 elements.
BASE, RATE, HIGHEST = 1.001, 20.0, 2**16 - 1

CHUNK_ELEMENTS = 2**18
_SIMILARITY_STEPS = 100


def sketch(offsets: np.ndarray, elements: np.ndarray, num_registers: int) -> np.ndarray:
    """Build one row of registers per set in a ragged array of 64-bit hashes (zeros if empty).

    Elements are sketched in chunks and the results merged, which bounds memory usage.
    """
    set_ids = offsets_to_row_indices(offsets)
    sketches = np.zeros((len(offsets) - 1, num_registers), np.uint16)
    for start in range(0, len(elements), CHUNK_ELEMENTS):
        chunk = slice(start, start + CHUNK_ELEMENTS)
        minima = _min_arrival_times(set_ids[chunk], elements[chunk], sketches.shape)
        register_values = np.clip(
            np.floor(1 - np.log(minima) / np.log(BASE)), 0, HIGHEST
        )
        sketches = merge(sketches, register_values.astype(np.uint16))
    return sketches


def merge(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Merge the sketches of two sets into the sketch of their union."""
    return np.maximum(left, right)


def band_keys(sketches: np.ndarray, num_bands: int) -> np.ndarray:
    """Return a signed 64-bit LSH key per sketch and band, from the band's index and registers."""
    banded = sketches.reshape(len(sketches), num_bands, -1)
    return (hash_rows(banded) + np.arange(num_bands, dtype=np.uint64)).view(np.int64)


def estimate_jaccard(
    query_sketch: np.ndarray,
    query_size: int,
    other_sketches: np.ndarray,
    other_sizes: np.ndarray,
) -> np.ndarray:
    """Return the maximum-likelihood Jaccard similarity to each other set, to the nearest 0.01.

    The likelihood uses the counts of higher, lower and equal registers, given both set sizes. This
    is more precise than the fraction of equal registers, especially when the sizes differ.
    """
    n_higher = (query_sketch > other_sketches).sum(axis=1, keepdims=True)
    n_lower = (query_sketch < other_sketches).sum(axis=1, keepdims=True)
    query_frac = (query_size / (query_size + other_sizes))[:, None]
    other_frac = 1 - query_frac
    grid = (np.arange(_SIMILARITY_STEPS) + 0.5) / _SIMILARITY_STEPS
    jaccard = np.minimum(query_frac / other_frac, other_frac / query_frac) * grid
    p_higher = _higher_register_probability(query_frac - other_frac * jaccard)
    p_lower = _higher_register_probability(other_frac - query_frac * jaccard)
    n_equal = len(query_sketch) - n_higher - n_lower
    log_likelihood = (
        n_higher * np.log(p_higher)
        + n_lower * np.log(p_lower)
        + n_equal * np.log1p(-p_higher - p_lower)
    )
    return jaccard[np.arange(len(other_sketches)), log_likelihood.argmax(axis=1)]


def _higher_register_probability(exclusive_frac: np.ndarray) -> np.ndarray:
    """Return P(a set's register is higher), given the fraction of the union exclusive to it."""
    return -np.log1p(-exclusive_frac * (BASE - 1) / BASE) / np.log(BASE)


def _min_arrival_times(
    set_ids: np.ndarray, elements: np.ndarray, shape: tuple[int, int]
) -> np.ndarray:
    """Compute the minimum arrival time for each set and register.

    Each element seeds a Poisson process whose arrivals are assigned to random registers, stopping
    once no register's minimum can decrease. A set of n elements therefore needs about n + m log m
    draws for m registers, rather than n * m.
    """
    num_registers = shape[1]
    minima = np.full(shape, np.inf)
    last_arrival = np.zeros(len(elements))
    draw_offset = 0
    while len(elements):
        num_active_sets = 1 + np.count_nonzero(np.diff(set_ids))
        num_draws = max(1, num_active_sets * num_registers // len(elements))
        bits = mix64(
            np.arange(draw_offset, draw_offset + num_draws, dtype=np.uint64)[:, None]
            * GOLDEN_RATIO_64
            + elements
        )
        gaps = np.log(((bits >> 32).view(np.int64) + 0.5) / 2**32) / (
            -RATE * num_registers
        )
        arrivals = last_arrival + (np.cumsum(gaps, axis=0) if num_draws > 1 else gaps)
        register_ids = (((bits & 0xFFFFFFFF) * num_registers) >> 32).view(np.int64)
        np.minimum.at(
            minima.reshape(-1),
            (set_ids * num_registers + register_ids).ravel(),
            arrivals.ravel(),
        )
        active = np.flatnonzero(arrivals[-1] < minima.max(axis=1)[set_ids])
        set_ids = set_ids[active]
        elements = elements[active]
        last_arrival = arrivals[-1][active]
        draw_offset += num_draws
    return minima
