"""Deterministic random draws that depend only on a seed and the row key.

Unlike `rand`, they are stable across task retries, repartitioning and changes in row order.
"""

from __future__ import annotations

import math

import numpy as np

from dwellfit.functions.sql import ident, text

DEFAULT_SEED = 42

# The increment and the two multipliers of SplitMix64 (Steele, Lea and Flood, 2014).
_INCREMENT = 0x9E3779B97F4A7C15
_FIRST_MULTIPLIER = 0xBF58476D1CE4E5B9
_SECOND_MULTIPLIER = 0x94D049BB133111EB

# Poisson(1) CDF scaled to 53 bits: a draw at or above entry i yields a count greater than i.
_POISSON_CDF_THRESHOLDS = (
    np.cumsum([1 / (math.e * math.factorial(count)) for count in range(19)]) * 2**53
).astype(np.int64)

# Lookup table from the top 12 bits of a draw to its count, or -1 where the prefix is ambiguous.
_POISSON_PREFIX_LOOKUP = _POISSON_CDF_THRESHOLDS.searchsorted(
    np.arange(2**12 + 1) << 41, side="right"
)
_POISSON_PREFIX_LOOKUP = np.where(
    np.diff(_POISSON_PREFIX_LOOKUP), -1.0, _POISSON_PREFIX_LOOKUP[:-1]
)


def random_hash_expr(key_col: str, salt: str, seed: int) -> str:
    """Return SQL for a random 64-bit hash per row. XXH64 is bijective on 64-bit integers, so keys never collide."""
    return f"xxhash64({text(salt)}, {seed}L, BIGINT({ident(key_col)}))"


def uniform(key_col: str, salt: str, seed: int) -> str:
    """Return SQL for a uniform random double in the open interval (0, 1)."""
    return f"((shiftrightunsigned({random_hash_expr(key_col, salt, seed)}, 12) + 0.5D) / {2**52}D)"


def gaussian_expr(key_col: str, salt: str, seed: int) -> str:
    """Return SQL for a standard normal draw, using the Box-Muller transform."""
    radius = uniform(key_col, f"{salt} radius", seed)
    angle = uniform(key_col, f"{salt} angle", seed)
    return f"(sqrt(-2 * ln({radius})) * cos(2 * pi() * {angle}))"


def draw_random_bits(
    keys: np.ndarray, seed: int, draw: int, num_bits: int
) -> np.ndarray:
    """Return the `draw`-th random integer below `2**num_bits` for each 64-bit key. Runs inside a task."""
    state = keys.view(np.uint64) + np.uint64(
        (seed * 2**32 + draw + 1) * _INCREMENT % 2**64
    )
    state ^= state >> np.uint64(30)
    state *= np.uint64(_FIRST_MULTIPLIER)
    state ^= state >> np.uint64(27)
    state *= np.uint64(_SECOND_MULTIPLIER)
    state >>= np.uint64(64 - num_bits)
    return state.view(np.int64)


def draw_poisson_counts(keys: np.ndarray, seed: int, draw: int) -> np.ndarray:
    """Return the `draw`-th Poisson(1) count for each 64-bit key. Runs inside a task."""
    bits = draw_random_bits(keys, seed, draw, 53)
    counts = _POISSON_PREFIX_LOOKUP.take(bits >> 41)
    ambiguous = np.flatnonzero(counts < 0)
    counts[ambiguous] = _POISSON_CDF_THRESHOLDS.searchsorted(
        bits[ambiguous], side="right"
    )
    return counts
