"""Dimension lookups that stay balanced when one key dominates.

Sales data is skewed: one customer can place a third of all orders, one product
sit on a third of all lines.  A plain shuffle join sends every row of such a key
to one task.  :func:`skew_safe_lookup` splits the fact side instead: keys with at
least ``hot_rows`` rows are joined against a broadcast of just their dimension
rows (the number of such keys is at most rows / ``hot_rows``, so that broadcast
has a proven bound), and all other keys take an ordinary shuffle join.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A key with this many fact rows is routed through the broadcast path.
DEFAULT_HOT_ROWS = 2_000_000


def hot_keys(df: DataFrame, keys: Sequence[str], hot_rows: int) -> DataFrame:
    """Keys with at least ``hot_rows`` rows.  Counted with map-side partial
    aggregation, so a hot key costs one row per task in the shuffle."""
    return (df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_rows"))
            .filter(F.col("_rows") >= hot_rows).select(*keys))


def skew_safe_lookup(fact: DataFrame, dim: DataFrame, keys: Sequence[str], how: str = "left",
                     hot_rows: int = DEFAULT_HOT_ROWS) -> DataFrame:
    """``fact.join(dim, keys, how)`` for a ``dim`` that holds each key at most once.

    Rows whose key is NULL can never match and go down the ordinary path.
    """
    keys = list(keys)
    hot = F.broadcast(hot_keys(fact.dropna(subset=keys), keys, hot_rows))
    fact_hot = fact.join(hot, keys, "left_semi")
    fact_cold = fact.join(hot, keys, "left_anti")
    dim_hot = F.broadcast(dim.join(hot, keys, "left_semi"))
    return fact_hot.join(dim_hot, keys, how).unionByName(fact_cold.join(dim, keys, how))


# Largest dimension broadcast without a shuffle join.
DEFAULT_BROADCAST_ROWS = 1_000_000


def lookup(fact: DataFrame, dim: DataFrame, keys: Sequence[str], how: str = "left",
           broadcast_rows: int = DEFAULT_BROADCAST_ROWS, hot_rows: int = DEFAULT_HOT_ROWS) -> DataFrame:
    """Join a fact with a dimension holding each key at most once.

    The dimension is counted first (it is a materialised table, so this is a
    cheap scan); up to ``broadcast_rows`` rows it is broadcast and the fact is
    never shuffled, beyond that the join goes through :func:`skew_safe_lookup`.
    """
    if dim.count() <= broadcast_rows:
        return fact.join(F.broadcast(dim), list(keys), how)
    return skew_safe_lookup(fact, dim, keys, how, hot_rows)


# Salt buckets used when a key list is too large to broadcast.
DEFAULT_SALT_BUCKETS = 64


def keep_keys(df: DataFrame, keys: DataFrame, key: str, broadcast_rows: int = DEFAULT_BROADCAST_ROWS,
              salt_buckets: int = DEFAULT_SALT_BUCKETS, known_count: int | None = None) -> DataFrame:
    """Rows of ``df`` whose ``key`` occurs in ``keys`` (a semi-join), without ever grouping ``df`` by key.

    Typical use: the Bronze rows of the batches a run must process.  A batch is a
    whole workbook, so partitioning rows by batch id would put each workbook in
    one task.  The key list is counted first; up to ``broadcast_rows`` keys it is
    broadcast and ``df`` is filtered where it lies.  Beyond that, each row of
    ``df`` gets a salt from a hash of its own content and the key list is
    replicated once per salt value, so one key's rows spread over
    ``salt_buckets`` tasks of the shuffle join.  ``known_count`` (the number of
    distinct keys, when the caller already has it) saves the count.
    """
    distinct = keys.select(key).distinct()
    n = known_count if known_count is not None else distinct.count()
    if n <= broadcast_rows:
        return df.join(F.broadcast(distinct), key, "left_semi")
    salted = df.withColumn("_salt", F.pmod(F.xxhash64(*[F.col(f"`{c}`") for c in df.columns]), salt_buckets))
    replicated = distinct.select(key, F.explode(F.sequence(F.lit(0), F.lit(salt_buckets - 1))).alias("_salt"))
    return salted.join(replicated, [key, "_salt"], "left_semi").drop("_salt")
