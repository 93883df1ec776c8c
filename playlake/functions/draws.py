"""Repeatable pseudo-random draws.

``F.rand(seed)`` depends on how rows are partitioned.  These draws hash the
seed, a per-column tag and a row key instead, so the same input gives the same
values on any cluster layout.  They use Spark's built-in 64-bit xxHash, which
runs inside generated code.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def seeded_hash(seed: int, tag: str, *keys: Column | str) -> Column:
    """A 64-bit hash of ``(seed, tag, keys...)``."""
    cols = [F.col(k) if isinstance(k, str) else k for k in keys]
    return F.xxhash64(F.lit(int(seed)), F.lit(tag), *cols)


def uniform_int(seed: int, tag: str, key: Column | str, low: int, high: int) -> Column:
    """A repeatable integer drawn uniformly from ``low..high`` inclusive."""
    span = high - low + 1
    return (F.pmod(seeded_hash(seed, tag, key), F.lit(span)) + F.lit(low)).cast("long")


def one_in(seed: int, tag: str, key: Column | str, n: int) -> Column:
    """True for about one key in ``n``, the same keys on every run."""
    return F.pmod(seeded_hash(seed, tag, key), F.lit(n)) == F.lit(0)
