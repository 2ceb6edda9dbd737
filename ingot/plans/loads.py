"""The load history of every warehouse table, and how fresh each table is."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..sources.store import Store
from ..specs import ENTITIES
from .silver import LEDGER, LEDGER_SCHEMA

LOADS = "_table_loads"
LOADS_SCHEMA = T.StructType([
    T.StructField("table_name", T.StringType()), T.StructField("refresh_no", T.IntegerType()),
    T.StructField("loaded_at", T.TimestampType()), T.StructField("inserted", T.LongType()),
    T.StructField("updated", T.LongType()), T.StructField("total_rows", T.LongType()),
])
# The entities whose deliveries each table is made from.
SOURCES = {
    **{e.silver_table: (name,) for name, e in ENTITIES.items()},
    "dim_customers": ("customers",), "dim_products": ("products",), "dim_shippers": ("shippers",),
    "dim_category": ("categories",), "dim_division": ("divisions",), "dim_date": ("orders",),
    "fact_orders": ("orders", "customers", "shippers"), "fact_order_lines": ("order_details", "products"),
    "fact_shipments": ("shipments", "shippers"),
}


def log_loads(store: Store, refresh_no: int, run_at: Column, loads: dict[str, tuple[int, int, int]]) -> None:
    """Add what one refresh did to some tables: rows inserted, rows updated and rows in total, by table."""
    if loads:
        rows = store.spark.createDataFrame([(name, refresh_no, *counts) for name, counts in loads.items()],
                                           "table_name string, refresh_no int, inserted bigint, updated bigint, total_rows bigint")
        store.append(LOADS, rows.withColumn("loaded_at", run_at.cast("timestamp")).select(*LOADS_SCHEMA.names).coalesce(1))


def freshness(store: Store, bronze: dict[str, DataFrame]) -> DataFrame:
    """The latest load of every table, how recent the deliveries in it are, and how many batches still wait.

    A table that was never loaded has no rows, and NULL for what its load did.
    """
    sources = store.spark.createDataFrame([(t, e) for t, entities in SOURCES.items() for e in entities], "table_name string, entity string")
    delivered = reduce(DataFrame.unionByName, [
        rows.select(F.lit(name).alias("entity"), F.col("_batch_id").alias("batch_id")).distinct() for name, rows in bronze.items()])
    cleansed = store.read_log(LEDGER, LEDGER_SCHEMA).groupBy(F.col("table_name").alias("entity"), "batch_id").agg(
        F.max("ingested_at").alias("taken_in"))
    batches = delivered.join(cleansed, ["entity", "batch_id"], "full_outer")
    state = sources.join(batches, "entity", "left").groupBy("table_name").agg(
        F.max("taken_in").alias("data_until"),
        F.count_distinct(F.when(F.col("taken_in").isNull(), F.col("batch_id"))).alias("waiting_batches"))
    latest = store.read_log(LOADS, LOADS_SCHEMA).groupBy("table_name").agg(
        F.max(F.struct("refresh_no", "loaded_at", "inserted", "updated", "total_rows")).alias("load"))
    return state.join(latest, "table_name", "left").select(
        "table_name", "load.refresh_no", "load.loaded_at", "load.inserted", "load.updated",
        F.coalesce("load.total_rows", F.lit(0).cast("bigint")).alias("total_rows"),
        F.when(F.col("load").isNotNull(), F.col("data_until")).alias("data_until"), "waiting_batches")
