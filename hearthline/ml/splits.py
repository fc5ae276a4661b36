"""Assign rows to a holdout set or to cross-validation folds by hashing their key.

The assignment depends only on the key and the seed, so rows that share a key land in the same
split, and splits are stable across task retries and when data is added.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import floor, lit, pmod, xxhash64

SEED = 15
HOLDOUT_FRACTION = 0.25


def _hash_to_uniform(key: Column, salt: str, seed: int) -> Column:
    """Hash ``key`` to a uniform value in [0, 1). Different salts give independent values."""
    return pmod(xxhash64(lit(salt), lit(seed), key), lit(2**32)) / 2**32


def is_held_out(
    key: Column, fraction: float = HOLDOUT_FRACTION, seed: int = SEED
) -> Column:
    """Return a condition that is true for approximately ``fraction`` of the keys."""
    return _hash_to_uniform(key, "held out", seed) < fraction


def assign_fold(key: Column, num_folds: int, seed: int = SEED) -> Column:
    """Assign each key to one of ``num_folds`` roughly equal folds, numbered from 1."""
    return floor(_hash_to_uniform(key, "fold", seed) * num_folds).cast("int") + 1
