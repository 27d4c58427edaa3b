"""Pseudo-random values hashed from row keys, so they are deterministic across retries, shuffles and reruns."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import lit, shiftrightunsigned, xxhash64

DEFAULT_SEED = 42


def random_sort_key(keys: Sequence[Column | str], seed: int, salt: str) -> Column:
    """Return a 64-bit key that sorts rows in pseudo-random order. Different salts give independent orderings.

    Distinct values of a single integer key never collide, because the hash permutes 64-bit integers.
    """
    return xxhash64(lit(f"{salt}:{seed}"), *keys)


def random_fraction(keys: Sequence[Column | str], seed: int, salt: str) -> Column:
    """Return a pseudo-random number uniformly distributed over [0, 1)."""
    return shiftrightunsigned(random_sort_key(keys, seed, salt), 11) / float(2**53)
