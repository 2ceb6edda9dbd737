"""Create the warehouse layout: an empty, typed, commented table for every table that does not exist yet.

Running it again leaves existing tables untouched; the result lists every
table, whether this run created it, and how many rows it holds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..sources.store import Store
from .dictionary import catalog, stored_table


def setup_warehouse(store: Store) -> DataFrame:
    spark = store.spark
    frames = []
    for entry in catalog():
        empty = spark.createDataFrame([], entry.schema).coalesce(1)
        if entry.versioned:
            created = not store.has(entry.store_name)
            if created:
                store.replace(entry.store_name, empty)
        else:
            created = not store._exists(store.path(entry.store_name))
            if created:
                store.append(entry.store_name, empty)
        count = stored_table(store, entry).agg(F.count(F.lit(1)).cast("bigint").alias("table_rows"))
        frames.append(count.select(F.lit(entry.layer).alias("layer"), F.lit(entry.table).alias("table_name"),
                                   F.lit(entry.description).alias("description"),
                                   F.lit(len(entry.columns)).alias("columns"), F.lit(created).alias("created"),
                                   "table_rows"))
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out
