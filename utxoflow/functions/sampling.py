"""Seeded sampling keys: stable under task retries and reproducible elsewhere."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def sample_key(seed: int, *cols: str) -> Column:
    """A pseudo-random order for rows; the same seed and row give the same key."""
    return F.xxhash64(F.lit(int(seed)), *[F.col(c) for c in cols])
