"""Keep the latest row per key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def latest_first() -> list[Column]:
    """Order in which a newer Bronze row beats an older one."""
    return [F.col("_ingested_at").desc(), F.col("_batch_id").desc(), F.col("_row_no").desc()]


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column] | None = None) -> DataFrame:
    """One row per key: the first row in ``order``.

    Written as ``row_number() == 1`` so Spark plans a ``WindowGroupLimit``: each
    task keeps only its local winner per key before the shuffle, so a key re-sent
    in many batches costs one row of network traffic per task, not one per copy.
    """
    w = Window.partitionBy(*keys).orderBy(*(order or latest_first()))
    return df.withColumn("_rank", F.row_number().over(w)).filter("_rank = 1").drop("_rank")
