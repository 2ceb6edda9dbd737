"""Data-quality checks on the cleansed tables and the star schema.

Each check family is one aggregate per table, and all results come back as
DataFrames ``(check, table_name, subject, violations)`` or as listings of the
offending keys; nothing but those small results leaves the executors.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..operators.merge import duplicate_keys
from ..sources.store import Store
from ..specs import DIMENSIONS, ENTITIES, ENTITY_NAMES, FACTS
from .gold import current_rows, read_dim, read_fact, read_silver

# Foreign keys between the cleansed entities, as (child, column, parent, parent key).
RELATIONS = [
    ("orders", "customer_id", "customers", "customer_id"),
    ("orders", "shipper_id", "shippers", "shipper_id"),
    ("order_details", "order_id", "orders", "order_id"),
    ("order_details", "product_id", "products", "product_id"),
    ("products", "category_id", "categories", "category_id"),
    ("customers", "division_id", "divisions", "division_id"),
    ("shipments", "order_id", "orders", "order_id"),
    ("shipments", "shipper_id", "shippers", "shipper_id"),
]


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def _unpivot_counts(row: DataFrame, check: str, table: str) -> DataFrame:
    """One-row frame of counts -> rows (check, table_name, subject, violations)."""
    cols = row.columns
    return row.unpivot([], cols, "subject", "violations").select(
        F.lit(check).alias("check"), F.lit(table).alias("table_name"), "subject",
        F.col("violations").cast("bigint"))


def null_profile(store: Store) -> DataFrame:
    frames = []
    for name in ENTITY_NAMES:
        e = ENTITIES[name]
        counts = read_silver(store, name).agg(
            *[F.count_if(F.col(c).isNull()).alias(c) for c in e.required_values])
        frames.append(_unpivot_counts(counts, "null", name))
    return _union(frames)


def _child_key_counts(store: Store, child: str, col: str) -> DataFrame:
    """Rows per child key value.  Counting first (with map-side partial aggregation) means a key
    that holds a third of the child rows reaches the parent join as a single row."""
    return read_silver(store, child).groupBy(F.col(col).alias("key_value")).agg(F.count(F.lit(1)).alias("rows"))


def _missing_parents(store: Store, child: str, col: str, parent: str, pkey: str) -> DataFrame:
    """Child key values (NULL included) absent from the parent's keys, with their row counts."""
    parents = read_silver(store, parent).select(F.col(pkey).alias("key_value")).distinct()
    return _child_key_counts(store, child, col).join(parents, "key_value", "left_anti")


def orphan_rows(store: Store) -> DataFrame:
    """Child rows without a parent (a NULL child key counts as an orphan)."""
    frames = []
    for child, col, parent, pkey in RELATIONS:
        n = _missing_parents(store, child, col, parent, pkey).agg(
            F.coalesce(F.sum("rows"), F.lit(0)).alias("violations"))
        frames.append(n.select(F.lit("orphan").alias("check"), F.lit(child).alias("table_name"),
                               F.lit(col).alias("subject"), F.col("violations").cast("bigint")))
    return _union(frames)


def domain_checks(store: Store) -> DataFrame:
    lines = read_silver(store, "order_details")
    counts = lines.agg(
        F.count_if((F.col("discount") < 0) | (F.col("discount") > 1)).alias("discount"),
        F.count_if(F.col("quantity") < 0).alias("quantity"),
        F.count_if(F.col("unit_price") <= 0).alias("unit_price"))
    return _unpivot_counts(counts, "domain", "order_details")


def silver_sanity_check(store: Store) -> DataFrame:
    return null_profile(store).unionByName(orphan_rows(store)).unionByName(domain_checks(store))


def orphan_keys(store: Store) -> DataFrame:
    """Distinct child key values missing from the parent, with their row counts."""
    frames = []
    for child, col, parent, pkey in RELATIONS:
        missing = _missing_parents(store, child, col, parent, pkey)
        frames.append(missing.select(F.lit(f"{child}.{col}\u2192{parent}").alias("relation"),
                                     F.col("key_value").cast("int"), F.col("rows").cast("bigint")))
    return _union(frames)


def unknown_shipper_ids(store: Store) -> DataFrame:
    known = read_silver(store, "shippers").select("shipper_id")
    frames = [read_silver(store, src).select("shipper_id").distinct().join(known, "shipper_id", "left_anti")
              .select(F.lit(src).alias("source"), F.col("shipper_id").cast("int"))
              for src in ("orders", "shipments")]
    return _union(frames)


# ---------------------------------------------------------------------------
# Star schema


def _dimension_checks(store: Store, name: str) -> DataFrame:
    d = DIMENSIONS[name]
    dim = read_dim(store, name)
    sk_dupes = duplicate_keys(dim.select(d.surrogate_key), [d.surrogate_key]).agg(
        F.count(F.lit(1)).alias("v")).select(F.lit("sk_unique").alias("check"), F.lit(d.surrogate_key)
                                             .alias("subject"), "v")
    multi_current = duplicate_keys(current_rows(dim).select(d.natural_key), [d.natural_key]).agg(
        F.count(F.lit(1)).alias("v")).select(F.lit("single_current").alias("check"),
                                             F.lit(d.natural_key).alias("subject"), "v")
    validity = dim.agg(
        F.count_if(~F.col("is_current") & F.col("valid_to").isNull()).alias("expired_without_end"),
        F.count_if(F.col("is_current") & F.col("valid_to").isNotNull()).alias("current_with_end"),
        F.count_if(~F.col("is_current") & (F.col("valid_from") >= F.col("valid_to"))).alias("invalid_validity"))
    validity = validity.unpivot([], validity.columns, "check", "v").select(
        "check", F.when(F.col("check") == "invalid_validity", F.lit("valid_from"))
        .otherwise(F.lit("valid_to")).alias("subject"), "v")
    return sk_dupes.unionByName(multi_current).unionByName(validity).select(
        "check", F.lit(name).alias("table_name"), "subject", F.col("v").cast("bigint").alias("violations"))


def calendar_gaps(dates: DataFrame) -> DataFrame:
    """Consecutive calendar dates more than one day apart.

    The calendar holds one row per day of the order history (a few thousand
    rows), so a single ordered window over it is cheap.
    """
    w = Window.orderBy("full_date")
    gaps = dates.select(F.datediff(F.lead("full_date").over(w), F.col("full_date")).alias("gap"))
    return gaps.agg(F.count_if(F.col("gap") > 1).alias("violations"))


def grain_duplicates(store: Store) -> DataFrame:
    frames = []
    for name, fact in FACTS.items():
        dupes = duplicate_keys(read_fact(store, name).select(*fact.grain), list(fact.grain))
        line_no = F.col("line_no") if "line_no" in fact.grain else F.lit(None).cast("int")
        frames.append(dupes.select(F.lit(name).alias("fact"), F.col("order_id").cast("int"),
                                   line_no.cast("int").alias("line_no"), F.col("n").cast("bigint")))
    return _union(frames)


def fact_order_reconcile(store: Store) -> DataFrame:
    # Both counts in one aggregate over the tagged union of the two key columns.
    tagged = (read_fact(store, "fact_orders").select(F.lit(True).alias("_fact"))
              .unionByName(read_silver(store, "orders").select(F.lit(False).alias("_fact"))))
    counts = tagged.agg(F.count_if("_fact").alias("fact_count"), F.count_if(~F.col("_fact")).alias("silver_count"))
    return counts.select(
        F.col("fact_count").cast("bigint"), F.col("silver_count").cast("bigint"),
        (F.col("fact_count") - F.col("silver_count")).cast("bigint").alias("row_diff"))


def gold_sanity_check(store: Store) -> DataFrame:
    frames = [_dimension_checks(store, n) for n in ("dim_customers", "dim_products", "dim_shippers")]
    frames.append(calendar_gaps(read_dim(store, "dim_date")).select(
        F.lit("calendar_gaps").alias("check"), F.lit("dim_date").alias("table_name"),
        F.lit("full_date").alias("subject"), F.col("violations").cast("bigint")))
    # A handful of shipper keys carry every order: count per key first, then look the keys up.
    per_key = read_fact(store, "fact_orders").groupBy("shipper_sk").agg(F.count(F.lit(1)).alias("n"))
    shippers = read_dim(store, "dim_shippers").select("shipper_sk", F.lit(True).alias("_known")).distinct()
    ship = per_key.join(shippers, "shipper_sk", "left").agg(
        F.coalesce(F.sum(F.when(F.col("shipper_sk").isNotNull() & F.col("_known").isNull(), F.col("n"))),
                   F.lit(0)).alias("shipper_dangling"),
        F.coalesce(F.sum(F.when(F.col("shipper_sk").isNull(), F.col("n"))), F.lit(0)).alias("shipper_null"))
    frames.append(ship.unpivot([], ship.columns, "check", "violations").select(
        "check", F.lit("fact_orders").alias("table_name"), F.lit("shipper_sk").alias("subject"),
        F.col("violations").cast("bigint")))
    for name, fact in FACTS.items():
        n = duplicate_keys(read_fact(store, name).select(*fact.grain), list(fact.grain)).agg(
            F.count(F.lit(1)).alias("violations"))
        frames.append(n.select(F.lit("grain_unique").alias("check"), F.lit(name).alias("table_name"),
                               F.lit(",".join(fact.grain)).alias("subject"), F.col("violations").cast("bigint")))
    rec = fact_order_reconcile(store).select(
        F.lit("reconcile").alias("check"), F.lit("fact_orders").alias("table_name"),
        F.lit("order_id").alias("subject"), F.abs("row_diff").cast("bigint").alias("violations"))
    frames.append(rec)
    return _union(frames)


def shipment_dates_outside_calendar(store: Store) -> DataFrame:
    dates = read_dim(store, "dim_date").select(F.col("date_id").alias("shipment_date_id"))
    month = (F.year("shipment_date") * 10000 + F.month("shipment_date") * 100 + 1).cast("int")
    # Lines per shipment day first: the calendar lookup then sees one row per day, however busy the day.
    per_day = read_fact(store, "fact_shipments").groupBy("shipment_date_id", month.alias("shipment_month_id")) \
        .agg(F.count(F.lit(1)).alias("n"))
    outside = per_day.join(dates, "shipment_date_id", "left_anti")
    return outside.groupBy("shipment_month_id").agg(F.sum("n").cast("bigint").alias("lines"))


def dimension_merge_summary(store: Store) -> DataFrame:
    frames = []
    for name in ("dim_customers", "dim_products", "dim_shippers"):
        d = DIMENSIONS[name]
        dim = read_dim(store, name)
        extra = 1 if name == "dim_shippers" else 0
        tagged = (dim.select(d.natural_key, "is_current", F.lit(True).alias("_dim"))
                  .unionByName(read_silver(store, d.source_entity).select(
                      d.natural_key, F.lit(None).cast("boolean").alias("is_current"), F.lit(False).alias("_dim"))))
        in_dim = F.col("_dim")
        stats = tagged.agg(
            (F.count_if(~in_dim) + extra).alias("source_rows"),
            F.count_distinct(F.when(in_dim, F.col(d.natural_key))).alias("new_keys"),
            F.count_if(in_dim & ~F.col("is_current")).alias("expired"),
            F.count_if(in_dim).alias("total_rows"),
            F.count_if(in_dim & F.col("is_current")).alias("current_rows"))
        frames.append(stats.select(
            F.lit(name).alias("dimension"), F.col("source_rows").cast("bigint"),
            F.col("new_keys").cast("bigint"), F.col("expired").cast("bigint"),
            (F.col("total_rows") - F.col("new_keys")).cast("bigint").alias("new_versions"),
            F.col("total_rows").cast("bigint"), F.col("current_rows").cast("bigint"),
            (F.col("expired") != (F.col("total_rows") - F.col("new_keys"))).alias("imbalance")))
    return _union(frames)
