"""Aggregate hashes for comparing groups without collecting their rows."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def set_digest(*columns: str) -> Column:
    """Aggregate a group of distinct rows into an order-independent 128-bit hash."""
    hashes = [
        F.bit_xor(F.xxhash64(F.lit(seed), *columns)).alias(f"half_{seed}")
        for seed in (0, 1)
    ]
    return F.struct(*hashes)
