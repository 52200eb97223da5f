"""NumPy hash functions for random draws that must be deterministic across partitionings and task retries."""

from __future__ import annotations

import numpy as np

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
MIX_MULTIPLIERS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection on unsigned 64-bit integers."""
    values = (values ^ values >> 30) * MIX_MULTIPLIERS[0]
    values ^= values >> 27
    values *= MIX_MULTIPLIERS[1]
    values ^= values >> 31
    return values


def hash_to_uniform(*keys: int | np.ndarray) -> np.ndarray:
    """Hash integer ``keys`` to deterministic uniform values in [0, 1), using NumPy broadcasting."""
    state = np.zeros(1, np.uint64)
    for key in keys:
        state = mix64(state + GOLDEN_GAMMA + np.asarray(key).astype(np.uint64))
    return (state >> 11) / 2**53
