"""Seeded, partition-independent pseudo-random numbers.

Each value is a function of (seed, key, purpose) only, so it does not change
with partitioning, row order or executor count, and any SQL engine with md5
computes the same number.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def unit_hash(seed: int, key: Column | str, purpose: str) -> Column:
    """First eight hex digits of md5('<seed>:<key>:<purpose>') divided by 2^32, in [0, 1)."""
    k = F.col(key) if isinstance(key, str) else key
    text = F.concat(F.lit(f"{seed}:"), k.cast("string"), F.lit(f":{purpose}"))
    return F.conv(F.substring(F.md5(text), 1, 8), 16, 10).cast("bigint") / F.lit(4294967296.0)
