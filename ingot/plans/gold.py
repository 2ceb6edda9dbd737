"""Cleansed tables -> star schema (dimensions and facts).

* Type-2 dimensions (customers, products, shippers) are versioned per Bronze
  batch ("load"): the state of a key after a load is its cleansed row so far,
  and a new version opens whenever a tracked attribute changes.  Each dimension
  keeps its own log: a load gets its number there before it is applied, and is
  marked as applied afterwards.  A log keeps the state of every key after each
  load.  The history of a key that a load touches is rebuilt from its logged
  states, so a run that stopped anywhere can be repeated, batches may arrive in
  any order, and no load reads the Bronze rows of another.
* Type-1 dimensions (category, division, date) are upserts by key.
* Facts are restated against the current dimension versions on every load:
  the rows whose cleansed row has changed since the last one, and those that
  refer to a member whose current version or cost has.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from functools import reduce

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.dates import calendar_columns, date_key
from ..operators.cleanse import accepted_rows, classify
from ..operators.dedup import latest_per_key
from ..operators.joins import keep_keys, lookup
from ..operators.merge import assert_unique_keys, enforce_not_null, load_numbers, scd2_merge, upsert
from ..sources.store import Store
from ..specs import (DIMENSIONS, ENTITIES, FACTS, UNKNOWN_SHIPPER_ID, UNKNOWN_SHIPPER_NAME, Dimension,
                     schema_of)
from ..specs import Column as SpecColumn
from .silver import LEDGER, LEDGER_SCHEMA, silver_view, stored_schema

DIM_LOADS = "_dim_loads"
DIM_LOADS_SCHEMA = T.StructType([
    T.StructField("dimension", T.StringType()), T.StructField("batch_id", T.StringType()),
    T.StructField("ingested_at", T.TimestampType()), T.StructField("load_no", T.LongType()),
    T.StructField("applied_at", T.TimestampType()),
])
FACT_LOADS = "_fact_loads"
FACT_LOADS_SCHEMA = T.StructType([
    T.StructField("fact", T.StringType()), T.StructField("loaded_at", T.TimestampType()),
    T.StructField("source_rows", T.LongType()), T.StructField("inserted", T.LongType()),
    T.StructField("updated", T.LongType()), T.StructField("total_rows", T.LongType()),
    T.StructField("source_version", T.LongType()),
])


def dim_schema(name: str) -> T.StructType:
    return schema_of(DIMENSIONS[name].columns)


def fact_schema(name: str) -> T.StructType:
    return schema_of(FACTS[name].columns)


def read_silver(store: Store, entity: str) -> DataFrame:
    e = ENTITIES[entity]
    return silver_view(store.read(e.silver_table, stored_schema(e)), e)


def read_dim(store: Store, name: str) -> DataFrame:
    return store.read(name, dim_schema(name))


def read_fact(store: Store, name: str) -> DataFrame:
    return store.read(name, fact_schema(name))


def current_rows(dim: DataFrame) -> DataFrame:
    return dim.filter(F.col("is_current"))


# ---------------------------------------------------------------------------
# Type-2 dimensions


def key_states(bronze: DataFrame, dim: Dimension, loads: DataFrame) -> DataFrame:
    """The state of every key after each of ``loads`` that it appears in.

    For a load (batch) and key, that is the accepted row with the greatest
    ``_row_no`` in that batch: batches are applied in ingestion order, so it is
    exactly the key's cleansed row after the load.
    """
    entity = ENTITIES[dim.source_entity]
    numbered = loads.select(F.col("batch_id").alias("_batch_id"), "batch_id", F.col("ingested_at").alias("load_at"), "load_no")
    rows = accepted_rows(classify(keep_keys(bronze, numbered, "_batch_id"), entity))
    last = latest_per_key(rows, [dim.natural_key, "_batch_id"], [F.col("_row_no").desc()])
    return lookup(last, numbered, ["_batch_id"], "inner").select(dim.natural_key, *dim.attributes, "load_at", "load_no", "batch_id")


def record_states(store: Store, bronze: DataFrame, dim: Dimension, loads: DataFrame) -> DataFrame:
    """Log the state of every key after each pending load, and return all logged states of the keys that these touch.

    Bronze is read for the pending loads alone; what earlier ones said about a key comes from the log, which lies in
    buckets by key.  Logging a load again replaces its states.
    """
    log, arrived, keys = f"_states/{dim.name}", f"_arrived_states/{dim.name}", [dim.natural_key]
    # Without a log, the loads already applied are read once more.
    new = key_states(bronze, dim, loads.filter("pending") if store.has(log) else loads)
    schema = new.schema
    store.replace(arrived, new)
    new = store.read(arrived, schema)
    touched = store.update(log, schema, keys, new, new.count(),
                           lambda stored, states: upsert(stored, states, [*keys, "batch_id"]).drop("_action"))
    states = store.read(log, schema, buckets=touched).join(new.select(*keys).distinct(), keys, "left_semi")
    return keep_keys(states, loads, "batch_id")


def refresh_scd2(store: Store, bronze: DataFrame, name: str, run_at: Column,
                 only_batches: DataFrame | None = None) -> dict:
    """Apply every cleansed but not yet applied load to a type-2 dimension.

    Only the buckets of the dimension that hold touched keys are written.  Returns the number of loads applied and,
    observed during that write, the new keys, expired versions and new versions of this merge.
    """
    dim = DIMENSIONS[name]
    entity = ENTITIES[dim.source_entity]
    log = store.read_log(DIM_LOADS, DIM_LOADS_SCHEMA).filter(F.col("dimension") == name)
    cleansed = (store.read_log(LEDGER, LEDGER_SCHEMA).filter(F.col("table_name") == entity.name)
                .groupBy("batch_id").agg(F.max("ingested_at").alias("ingested_at")))
    known = log.groupBy("batch_id").agg(F.min("load_no").alias("load_no"),
                                        F.max("applied_at").isNotNull().alias("applied"))
    chosen = cleansed
    if only_batches is not None:
        wanted = only_batches.select(F.col("_batch_id").alias("batch_id")).distinct()
        chosen = cleansed.join(wanted, "batch_id", "left_semi")
    unnumbered = chosen.join(known, "batch_id", "left_anti")
    last_load = log.agg(F.max("load_no")).first()[0] or 0
    # Numbers are handed out for good before any version carries them.
    store.append(f"{DIM_LOADS}/dimension={name}", load_numbers(unnumbered, last_load + 1).select(
        "batch_id", "ingested_at", "load_no", F.lit(None).cast("timestamp").alias("applied_at")).repartition(1))
    log = store.read_log(DIM_LOADS, DIM_LOADS_SCHEMA).filter(F.col("dimension") == name)
    known = log.groupBy("batch_id").agg(F.min("load_no").alias("load_no"),
                                        F.max("applied_at").isNull().alias("pending"))
    loads = cleansed.join(known, "batch_id")
    if only_batches is not None:
        loads = loads.join(wanted.withColumn("_wanted", F.lit(True)), "batch_id", "left") \
            .filter(~F.col("pending") | F.col("_wanted")).drop("_wanted")
    loads = loads.coalesce(1).persist(StorageLevel.MEMORY_AND_DISK)  # one row per batch
    try:
        n = loads.filter("pending").count()
        if n == 0:
            return {"loads": 0, "new_keys": 0, "expired": 0, "new_versions": 0}
        states = record_states(store, bronze, dim, loads)
        if name == "dim_shippers":
            states = _with_unknown_shipper(states, loads)
        schema, counts = dim_schema(name), [F.count(F.lit(1)).alias("versions"), F.count_if("is_current").alias("keys")]
        before, after = {}, Observation(f"versions_{name}")

        def merge(stored: DataFrame, states: DataFrame) -> DataFrame:
            before.update(stored.agg(*counts).first().asDict())
            merged = scd2_merge(stored, states, dim.natural_key, dim.tracked, dim.attributes, dim.surrogate_key, tie="batch_id")
            return enforce_not_null(merged.observe(after, *counts), schema)

        written = store.update(name, schema, [dim.natural_key], states, states.count(), merge)
        store.append(f"{DIM_LOADS}/dimension={name}", loads.filter("pending").select(
            "batch_id", "ingested_at", "load_no", run_at.cast("timestamp").alias("applied_at")).repartition(1))
        # Every key has one current version, and all others have expired.
        new_keys = after.get["keys"] - before["keys"] if written else 0
        new_versions = after.get["versions"] - before["versions"] - new_keys if written else 0
        return {"loads": n, "new_keys": new_keys, "expired": new_versions, "new_versions": new_versions}
    finally:
        loads.unpersist()


def versions_as_of(store: Store, at: Column) -> DataFrame:
    """The customers, products and shippers as they stood at a time: one version of each that was known by then."""
    shared = {"contact_name": "string", "division_id": "int", "city": "string", "country": "string",
              "category_id": "int", "quantity_per_unit": "int"}
    frames = []
    for name, label in (("dim_customers", "company_name"), ("dim_products", "product_name"), ("dim_shippers", "company_name")):
        dim = DIMENSIONS[name]
        valid = read_dim(store, name).filter((F.col("valid_from") <= at) & (F.col("valid_to").isNull() | (F.col("valid_to") > at)))
        frames.append(valid.select(
            F.lit(name).alias("dimension"), F.col(dim.natural_key).alias("natural_key"), F.col(dim.surrogate_key).alias("surrogate_key"),
            F.col(label).alias("name"), *[(F.col(c) if c in dim.attributes else F.lit(None)).cast(t).alias(c) for c, t in shared.items()],
            "valid_from", "valid_to", "is_current"))
    return reduce(DataFrame.unionByName, frames)


def _with_unknown_shipper(states: DataFrame, loads: DataFrame) -> DataFrame:
    """Add the Unknown member, which begins with the earliest load."""
    first = loads.orderBy("ingested_at", "batch_id").limit(1).select(
        F.lit(UNKNOWN_SHIPPER_ID).cast("int").alias("shipper_id"),
        F.lit(UNKNOWN_SHIPPER_NAME).alias("company_name"),
        F.col("ingested_at").alias("load_at"), "load_no", "batch_id")
    return states.filter(F.col("shipper_id") != UNKNOWN_SHIPPER_ID).unionByName(first)


# ---------------------------------------------------------------------------
# Type-1 dimensions


def merge_into(store: Store, name: str, source: DataFrame, keys: list[str], schema: T.StructType,
               check_keys: bool = True) -> dict:
    """Upsert ``source`` into table ``name`` and return its counts.

    ``source_rows``, ``inserted`` and ``updated`` (every matched key, changed or
    not) and ``total_rows`` are observed while the new version is written, so
    the counts cost no extra pass over the data.
    """
    if check_keys:
        assert_unique_keys(source, keys, name)
    target = store.read(name, schema)
    merged = upsert(target, source.select(*schema.fieldNames()), keys)
    obs = Observation(f"merge_{name}")
    merged = merged.observe(obs, F.count_if(F.col("_action") == "inserted").alias("inserted"),
                            F.count_if(F.col("_action") == "updated").alias("updated"),
                            F.count(F.lit(1)).alias("total_rows"))
    store.replace(name, enforce_not_null(merged.drop("_action"), schema))
    m = dict(obs.get)
    m["source_rows"] = m["inserted"] + m["updated"]
    return m


def dim_category_source(store: Store) -> DataFrame:
    return read_silver(store, "categories").select("category_id", "category_name")


def dim_division_source(store: Store) -> DataFrame:
    return read_silver(store, "divisions").select("division_id", "division_name")


def calendar(orders: DataFrame) -> DataFrame:
    """Every day from the first of the month of the earliest order to the latest order; empty without orders.

    Starting on the first of the month keeps the first (partial) month in every
    monthly report.
    """
    bounds = orders.agg(F.min("order_date").alias("lo"), F.max("order_date").alias("hi")) \
        .filter(F.col("lo").isNotNull())
    days = bounds.select(F.explode(F.sequence(F.trunc("lo", "month"), F.col("hi"),
                                              F.expr("INTERVAL 1 DAY"))).alias("d"))
    return days.select(*calendar_columns(F.col("d")))


def refresh_static_dims(store: Store) -> dict:
    """Upsert the category, division and date dimensions from the cleansed tables."""
    jobs = {
        "dim_category": lambda: merge_into(store, "dim_category", dim_category_source(store), ["category_id"],
                                           dim_schema("dim_category")),
        "dim_division": lambda: merge_into(store, "dim_division", dim_division_source(store), ["division_id"],
                                           dim_schema("dim_division")),
        "dim_date": lambda: merge_into(store, "dim_date", calendar(read_silver(store, "orders")), ["date_id"],
                                       dim_schema("dim_date"), check_keys=False),
    }
    with ThreadPoolExecutor(max_workers=len(jobs)) as pool:
        futures = {name: pool.submit(job) for name, job in jobs.items()}
        return {name: f.result() for name, f in futures.items()}


# ---------------------------------------------------------------------------
# Facts


def _shippers(store: Store) -> DataFrame:
    """Current keys of the shippers that are defined, and of the Unknown member."""
    known = read_silver(store, "shippers").select("shipper_id").union(store.spark.range(1).select(F.lit(UNKNOWN_SHIPPER_ID)))
    current = current_rows(read_dim(store, "dim_shippers")).select("shipper_id", "shipper_sk")
    return known.distinct().join(current, "shipper_id", "left")


def _with_resolved_shipper(orders: DataFrame, shippers: DataFrame) -> DataFrame:
    found = lookup(orders, shippers.select("shipper_id", F.lit(True).alias("_known")), ["shipper_id"])
    return found.withColumn("resolved_shipper_id", F.when(F.col("_known"), F.col("shipper_id")).otherwise(F.lit(UNKNOWN_SHIPPER_ID))).drop("_known")


def fact_orders_references(store: Store) -> dict[str, DataFrame]:
    """What orders refer to, by the column that does."""
    customers = current_rows(read_dim(store, "dim_customers")).select("customer_id", "customer_sk")
    shippers = _shippers(store)
    return {"customer_id": customers, "shipper_id": shippers,
            "resolved_shipper_id": shippers.withColumnRenamed("shipper_id", "resolved_shipper_id")}


def fact_orders_source(store: Store, orders: DataFrame | None = None) -> DataFrame:
    """Orders (all cleansed ones, if not given) with current customer and shipper keys; an undefined shipper maps to the Unknown member."""
    references = fact_orders_references(store)
    orders = read_silver(store, "orders") if orders is None else orders
    resolved = _with_resolved_shipper(orders, references["shipper_id"])
    out = lookup(lookup(resolved, references["customer_id"], ["customer_id"]), references["resolved_shipper_id"], ["resolved_shipper_id"])
    return out.select("order_id", "customer_sk", "shipper_sk", date_key(F.col("order_date")).alias("date_id"),
                      "order_date", "freight")


def line_measures(quantity: Column, unit_price: Column, unit_cost: Column, discount: Column) -> list[Column]:
    """Revenue, cost and margin in exact decimals, each rounded half up to decimal(12,2) once.

    Margin is computed from the unrounded revenue and cost.  Any NULL operand
    gives NULL (a NULL discount gives NULL revenue and margin but a real cost),
    and so does an amount that doesn't fit.
    """
    gross = quantity * unit_price * (F.lit(1) - discount)
    cost = quantity * unit_cost
    return [gross.try_cast("decimal(12,2)").alias("revenue"), cost.try_cast("decimal(12,2)").alias("cost"),
            (gross - cost).try_cast("decimal(12,2)").alias("margin")]


def fact_order_lines_references(store: Store) -> dict[str, DataFrame]:
    costs = read_silver(store, "products").select("product_id", "unit_cost")
    versions = current_rows(read_dim(store, "dim_products")).select("product_id", "product_sk")
    return {"product_id": costs.join(versions, "product_id", "full_outer")}


def fact_order_lines_source(store: Store, lines: DataFrame | None = None) -> DataFrame:
    lines = read_silver(store, "order_details") if lines is None else lines
    out = lookup(lines, fact_order_lines_references(store)["product_id"], ["product_id"])
    return out.select("order_id", "line_no", "product_sk", "quantity", "unit_price", "unit_cost", "discount",
                      *line_measures(F.col("quantity"), F.col("unit_price"), F.col("unit_cost"),
                                     F.col("discount")))


def fact_shipments_references(store: Store) -> dict[str, DataFrame]:
    return {"shipper_id": current_rows(read_dim(store, "dim_shippers")).select("shipper_id", "shipper_sk")}


def fact_shipments_source(store: Store, shipments: DataFrame | None = None) -> DataFrame:
    shipments = read_silver(store, "shipments") if shipments is None else shipments
    out = lookup(shipments, fact_shipments_references(store)["shipper_id"], ["shipper_id"])
    return out.select("order_id", "line_no", "shipper_sk",
                      date_key(F.col("shipment_date")).alias("shipment_date_id"), "shipment_date")


FACT_SOURCES = {
    "fact_orders": fact_orders_source,
    "fact_order_lines": fact_order_lines_source,
    "fact_shipments": fact_shipments_source,
}
FACT_REFERENCES = {
    "fact_orders": fact_orders_references,
    "fact_order_lines": fact_order_lines_references,
    "fact_shipments": fact_shipments_references,
}
# The cleansed table whose rows a fact has one row each for.
FACT_GRAIN_SOURCE = {"fact_orders": "orders", "fact_order_lines": "order_details", "fact_shipments": "shipments"}


def latest_load(store: Store, fact: str):
    """The last entry of a fact's load log, or None."""
    return store.read_log(FACT_LOADS, FACT_LOADS_SCHEMA).filter(F.col("fact") == fact).orderBy(F.desc("loaded_at")).first()


def _changed_rows(store: Store, entity: str, since: int) -> DataFrame:
    """Cleansed rows that are new or different since a version of their table; only buckets written since are read."""
    table = ENTITIES[entity].silver_table
    now, then = store.parts(table), store.parts(table, since)
    written = {b for b in now if now[b] != then.get(b)}
    schema = stored_schema(ENTITIES[entity])
    new = silver_view(store.read(table, schema, buckets=written), ENTITIES[entity])
    # Dealt out anew, a key may come from any of the earlier buckets.
    old = store.read(table, schema, since, None if written - set(then) else written)
    return new.subtract(silver_view(old, ENTITIES[entity]))


def _rows_to_restate(store: Store, name: str, since: int | None, references: dict[str, DataFrame]) -> DataFrame:
    """The cleansed rows whose fact rows the next load must write, as a stored table: all on the first load."""
    entity = FACT_GRAIN_SOURCE[name]
    if since is None:
        return read_silver(store, entity)
    rows, changed = read_silver(store, entity), _changed_rows(store, entity, since)
    keyed = _with_resolved_shipper(rows, references["shipper_id"]) if "resolved_shipper_id" in references else rows
    for key, members in references.items():
        before = store.read(f"_references/{name}/{key}", members.schema)
        moved = members.subtract(before).union(before.subtract(members)).select(key)
        if not moved.isEmpty():
            changed = changed.union(keep_keys(keyed, moved, key).select(*changed.columns))
    store.replace(f"_restated/{name}", changed.dropDuplicates(list(FACTS[name].grain)))
    return store.read(f"_restated/{name}", rows.schema)


def load_fact(store: Store, name: str, run_at: Column) -> dict:
    """Restate the rows of one fact that may have changed since its last load, and upsert them by grain key.

    Which members the load referred to is stored last, so a load that stopped is
    made up for by the next one.  ``updated`` counts every restated row that was
    there before, changed or not.
    """
    fact = FACTS[name]
    last = latest_load(store, name)
    references = FACT_REFERENCES[name](store)
    version = store.current_version(ENTITIES[FACT_GRAIN_SOURCE[name]].silver_table)
    rows = _rows_to_restate(store, name, last and last["source_version"], references)
    n_rows = rows.count()
    source = FACT_SOURCES[name](store, rows)
    schema, keys = fact_schema(name), list(fact.grain)
    assert_unique_keys(source, keys, name)
    counts = Observation(f"merge_{name}")

    def merge(stored: DataFrame, new: DataFrame) -> DataFrame:
        merged = upsert(stored, new.select(*schema.fieldNames()), keys).observe(
            counts, F.count_if(F.col("_action") == "inserted").alias("inserted"), F.count_if(F.col("_action") == "updated").alias("updated"))
        return enforce_not_null(merged.drop("_action"), schema)

    written = store.update(name, schema, keys, source, n_rows, merge)
    metrics = dict(counts.get) if written or not last else {"inserted": 0, "updated": 0}
    metrics |= {"source_rows": n_rows, "total_rows": read_fact(store, name).count()}
    for key, members in references.items():
        store.replace(f"_references/{name}/{key}", members)
    log_load(store, name, metrics, run_at, version)
    return metrics


def log_load(store: Store, fact: str, metrics: dict, run_at: Column, source_version: int | None = None) -> None:
    row = store.spark.createDataFrame(
        [(*[metrics[c] for c in ("source_rows", "inserted", "updated", "total_rows")], source_version)],
        "source_rows bigint, inserted bigint, updated bigint, total_rows bigint, source_version bigint")
    store.append(f"{FACT_LOADS}/fact={fact}", row.withColumn("loaded_at", run_at.cast("timestamp")))


# ---------------------------------------------------------------------------
# Facts defined by configuration


@dataclass(frozen=True)
class FactDefinition:
    """A fact of a user's own: where it goes, one row for what, its columns, and the query that fills it."""
    name: str
    grain: tuple[str, ...]
    columns: tuple[SpecColumn, ...]
    query: str


EMPLOYEE_SALES = FactDefinition("fact_employee_sales", ("employee_id", "date_id"), (
    SpecColumn("employee_id", "int", False, "Employee who took the orders"),
    SpecColumn("date_id", "int", False, "First day of the month as yyyyMMdd"),
    SpecColumn("order_count", "bigint", False, "Orders, with or without lines"),
    SpecColumn("total_revenue", "decimal(24,2)", True, "Summed line revenue"),
    SpecColumn("total_freight", "decimal(20,2)", True, "Summed freight"),
), """
    SELECT employee_id, year(order_date) * 10000 + month(order_date) * 100 + 1 AS date_id,
           count(*) AS order_count, sum(revenue) AS total_revenue, sum(freight) AS total_freight
    FROM silver_orders
    LEFT JOIN (SELECT order_id, sum(revenue) AS revenue FROM fact_order_lines GROUP BY order_id) USING (order_id)
    GROUP BY employee_id, date_id""")


def _query_tables(store: Store, query: str, into: str) -> None:
    """Write the result of a user's query over the warehouse's tables as table ``into``.

    The query runs in a session of its own, in which the cleansed tables, dimensions and facts are views under their names.
    """
    spark = store.spark.newSession()
    for key, value in store.spark.conf.getAll.items():
        if spark.conf.isModifiable(key):
            spark.conf.set(key, value)
    own = Store(spark, store.root)
    for entity in ENTITIES:
        read_silver(own, entity).createOrReplaceTempView(ENTITIES[entity].silver_table)
    for name in DIMENSIONS:
        read_dim(own, name).createOrReplaceTempView(name)
    for name in FACTS:
        read_fact(own, name).createOrReplaceTempView(name)
    own.replace(into, spark.sql(query))


def load_defined_fact(store: Store, fact: FactDefinition, run_at: Column) -> dict:
    """Load a fact that only its definition describes, and return the source, inserted, updated and total rows.

    The query's columns are cast to the declared types; others that it returns are dropped.  Fails before anything is
    merged if the query lacks a declared column, or if a grain key is NULL or repeated.
    """
    schema = schema_of(fact.columns)
    if not store.has(fact.name):
        store.replace(fact.name, store.spark.createDataFrame([], schema))
    _query_tables(store, fact.query, f"_queried/{fact.name}")
    found = store.read(f"_queried/{fact.name}")
    if missing := [c.name for c in fact.columns if c.name not in found.columns]:
        raise ValueError(f"{fact.name}: the query doesn't return {', '.join(missing)}")
    source = found.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema])
    metrics = merge_into(store, fact.name, source, list(fact.grain), schema)
    log_load(store, fact.name, metrics, run_at)
    return metrics


# ---------------------------------------------------------------------------
# Orders with the customer as they were


def orders_history(store: Store) -> DataFrame:
    """Every order with the customer version valid at the start of its day, instead of the current one.

    An order older than its customer's first version takes that one, with ``before_history`` set.  A customer has few
    versions, so they travel as one row: an ordinary lookup, safe for customers with very many orders, finds them.
    """
    names = [*DIMENSIONS["dim_customers"].attributes]
    version = F.struct("valid_from", "valid_to", "customer_sk", *names)
    histories = read_dim(store, "dim_customers").groupBy("customer_id").agg(F.array_sort(F.collect_list(version)).alias("versions"))
    shippers = _shippers(store)
    orders = lookup(_with_resolved_shipper(read_silver(store, "orders"), shippers),
                    shippers.withColumnRenamed("shipper_id", "resolved_shipper_id"), ["resolved_shipper_id"])
    day_start = F.timestamp_seconds(F.datediff("order_date", F.lit("1970-01-01").cast("date")).cast("bigint") * 86400)
    found = lookup(orders, histories, ["customer_id"]).withColumn("day_start", day_start)
    found = found.withColumn("before_history", F.col("day_start") < F.get("versions", F.lit(0))["valid_from"])
    valid = F.filter("versions", lambda v: (v["valid_from"] <= F.col("day_start")) & (v["valid_to"].isNull() | (F.col("day_start") < v["valid_to"])))
    found = found.withColumn("version", F.get(F.when(F.col("before_history"), F.col("versions")).otherwise(valid), F.lit(0)))
    return found.select("order_id", "customer_id", "version.customer_sk", F.col("version.valid_from").alias("customer_valid_from"), "before_history",
                        *[f"version.{c}" for c in ("company_name", "contact_name", "division_id", "city", "country")],
                        "shipper_sk", date_key(F.col("order_date")).alias("date_id"), "order_date", "freight")
