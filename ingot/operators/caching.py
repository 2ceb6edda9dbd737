"""Caching only what is known to be small.

A frame read by several later steps is worth caching when it is small; a
large one is cheaper to recompute from its (materialised) inputs than to copy
into executor memory and disk.  Callers pass a size they already know, such
as a row count from a batch list or a table.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame

# Largest frame (rows) cached for reuse within one step.
CACHE_ROWS = 50_000_000


def cache_if_small(df: DataFrame, rows: int, limit: int = CACHE_ROWS) -> DataFrame:
    """``df`` persisted to memory and disk if ``rows`` is at most ``limit``, else ``df`` unchanged."""
    if rows <= limit:
        return df.persist(StorageLevel.MEMORY_AND_DISK)
    return df


def release(df: DataFrame | None) -> None:
    """Unpersist a frame returned by :func:`cache_if_small`, whether or not it was cached."""
    if df is not None and df.is_cached:
        df.unpersist()
