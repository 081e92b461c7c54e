"""Reproducible randomness from hashes: every draw is a function of a seed, the
row's id and a draw number, so results never depend on partitioning or row order.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_MANTISSA = 2 ** 53


def uniform(seed: int, *keys: Column, draw: int = 0) -> Column:
    """A uniform value in [0, 1) determined by (seed, draw, keys)."""
    h = F.xxhash64(F.lit(seed).cast("bigint"), F.lit(draw).cast("bigint"), *keys)
    return F.pmod(h, F.lit(_MANTISSA)).cast("double") / float(_MANTISSA)


def bucket(seed: int, key: Column, k: int) -> Column:
    """An integer in 0..k-1 determined by (seed, key)."""
    return F.pmod(F.xxhash64(F.lit(seed).cast("bigint"), key), F.lit(k)).cast("int")
