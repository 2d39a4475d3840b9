"""Poisson bootstrap sampling. Per-tree weights are derived from each row's hash, so no samples are stored."""

import math
from functools import cache

import numpy as np

_POISSON_CDF = np.cumsum([math.exp(-1) / math.factorial(k) for k in range(12)])
_POISSON_LOOKUP_TABLE = np.searchsorted(
    _POISSON_CDF, (np.arange(2**16) + 0.5) / 2**16
).astype(np.uint8)


def bootstrap_weights(row_hashes: np.ndarray, bootstrap_id: int) -> np.ndarray:
    """Return Poisson(1) counts that depend only on the row hash and bootstrap ID, using multiply-shift hashing."""
    lookup_indices = row_hashes.view(np.uint64) * _bootstrap_hash_multiplier(
        bootstrap_id
    )
    lookup_indices >>= np.uint64(48)
    return _POISSON_LOOKUP_TABLE.take(lookup_indices.view(np.int64))


@cache
def _bootstrap_hash_multiplier(bootstrap_id: int) -> np.uint64:
    return np.random.default_rng(bootstrap_id).integers(
        2**64, dtype=np.uint64
    ) | np.uint64(1)
