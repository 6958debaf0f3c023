"""Deterministic pseudo-random values derived from a hash of the row key.

``rand(seed)`` changes with the partitioning and may change when a lost task is retried; a hash does not.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import lit, pmod, shiftrightunsigned, xxhash64

SEED = 42


def random_long(key: Column | str, salt: str, seed: int = SEED) -> Column:
    """Return a uniformly distributed long. Different salts give independent values."""
    return xxhash64(lit(salt), lit(seed), key)


def random_below(
    bound: Column | int, key: Column | str, salt: str, seed: int = SEED
) -> Column:
    """Return a pseudo-random integer in ``[0, bound)``."""
    return pmod(random_long(key, salt, seed), lit(bound))


def random_fraction(key: Column | str, salt: str, seed: int = SEED) -> Column:
    """Return a pseudo-random double in [0, 1) with the full 53 bits of precision."""
    return shiftrightunsigned(random_long(key, salt, seed), 11) / float(2**53)
