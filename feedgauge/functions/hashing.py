"""Stable user bucketing and deterministic random numbers derived from row keys, independent of partitioning."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    lit,
    pmod,
    shiftright,
    shiftrightunsigned,
    when,
    xxhash64,
)

# Spark's xxhash64 starts from seed 42 and uses each argument's hash as the seed for the next one.
# This number hashes to 0, so the argument after it is hashed with the standard seed.
_ZERO_SEED_PREFIX = -365884300664092260


def hash_bucket(identifier: Column | str, n_buckets: int) -> Column:
    """Return the unsigned XXH64 (seed 0) of an id's little-endian bytes, modulo ``n_buckets``.

    This is the standard hash, so other systems can reproduce the bucket assignment. The id's type
    matters: a bigint has eight bytes and an int four.
    """
    signed_hash = xxhash64(lit(_ZERO_SEED_PREFIX), identifier)
    unsigned_offset = when(signed_hash < 0, 2**64 % n_buckets).otherwise(0)
    return ((pmod(signed_hash, n_buckets) + unsigned_offset) % n_buckets).cast("int")


def random_bits(seed: int, salt: str, *key_cols: Column | str) -> Column:
    """Return 63 pseudo-random bits as a non-negative integer, deterministic across task retries."""
    return shiftrightunsigned(xxhash64(xxhash64(lit(f"{salt}:{seed}"), *key_cols)), 1)


def uniform(seed: int, salt: str, *key_cols: Column | str) -> Column:
    """Return a deterministic, uniformly distributed value in ``[0, 1)``."""
    return shiftright(random_bits(seed, salt, *key_cols), 10) / float(2**53)
