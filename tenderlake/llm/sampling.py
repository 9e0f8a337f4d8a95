"""Bounded samples for fitting models."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

GRAIN = 1 << 30


def about(df: DataFrame, n: int, *keys: str, seed: int = 11) -> DataFrame:
    """About ``n`` rows of ``df``, or all if there are fewer, chosen by a hash of ``keys``,
    so that they don't depend on how the rows are spread over files and tasks."""
    share = min(1.0, n / max(1, df.count()))
    return df.filter(F.pmod(F.xxhash64(F.lit(seed), *keys), F.lit(GRAIN)) < int(share * GRAIN))
