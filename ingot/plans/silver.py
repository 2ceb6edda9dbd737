"""Bronze -> cleansed (Silver) tables.

One cleansing run of one entity:

1. pick the Bronze batches the ledger has not seen (so reruns and restarts
   never process a batch twice);
2. classify every row once (typed values, missing values, cast failures) and
   keep that frame for the rest of the run;
3. put the rejected rows into the quarantine (a rerun replaces, never repeats,
   them);
4. keep the latest accepted row per key and upsert it into the cleansed table,
   of which only the buckets with such keys are written anew;
5. record per-batch counts, then, last, the ledger rows that mark the batches
   as done.

The cleansed table keeps three lineage columns (``_batch_id``,
``_ingested_at``, ``_row_no``) next to the typed columns so that every count in
the ledger can be derived from the table itself; :func:`silver_view` hides them.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.casts import typed
from ..operators.cleanse import CAST_FAILURE, MISSING_VALUE, accepted_rows, classify, quarantine_records, raw_if_rejected
from ..operators.caching import cache_if_small, release
from ..operators.dedup import latest_per_key
from ..operators.joins import keep_keys, lookup
from ..sources.store import Store
from ..specs import ENTITIES, LEDGER_COLUMNS, QUARANTINE_COLUMNS, Entity, schema_of

LEDGER = "_silver_ledger"
QUARANTINE = "_quarantine"

LINEAGE = [T.StructField("_batch_id", T.StringType()), T.StructField("_ingested_at", T.TimestampType()),
           T.StructField("_row_no", T.LongType())]
LINEAGE_NAMES = [f.name for f in LINEAGE]

# The ledger also keeps each batch's funnel counts next to the columns users see.
FUNNEL_COUNTS = ["input_rows", "missing_value", "cast_failure", "accepted"]
LEDGER_SCHEMA = T.StructType(schema_of(LEDGER_COLUMNS).fields + [
    T.StructField(c, T.LongType(), True, {"comment": "Funnel count of the batch"}) for c in FUNNEL_COUNTS])
QUARANTINE_SCHEMA = schema_of(QUARANTINE_COLUMNS)
# Each entity has a quarantine of its own, in buckets by these keys: as many files as its rows need, however many batches there are.
QUARANTINE_KEYS = ["batch_id", "row_no"]


def stored_schema(entity: Entity) -> T.StructType:
    """Cleansed columns plus lineage, as stored."""
    return T.StructType(entity.silver_schema().fields + LINEAGE)


def silver_view(df: DataFrame, entity: Entity) -> DataFrame:
    """The cleansed table as users see it: typed columns only, in spec order."""
    return df.select(*[c.name for c in entity.columns])


def pending_batch_list(bronze: DataFrame, ledger: DataFrame, table_name: str,
                       only_batches: DataFrame | None = None) -> DataFrame:
    """``(_batch_id, ingested_at, input_rows)`` of the Bronze batches still to cleanse.

    These are the batches the ledger does not list as done, whenever they were ingested.
    Computed from the batch column alone with map-side partial aggregation, so it
    costs one narrow scan and a shuffle of one row per batch and task.
    """
    batches = bronze.groupBy("_batch_id").agg(F.max("_ingested_at").alias("ingested_at"),
                                               F.count(F.lit(1)).alias("input_rows"))
    done = ledger.filter(F.col("table_name") == table_name).select(F.col("batch_id").alias("_batch_id"))
    batches = batches.join(done, "_batch_id", "left_anti")
    if only_batches is not None:
        batches = batches.join(only_batches.select("_batch_id").distinct(), "_batch_id", "left_semi")
    return batches


def candidates(classified: DataFrame, entity: Entity) -> DataFrame:
    """Accepted rows with their lineage, in the stored layout."""
    return accepted_rows(classified).select(*[c.name for c in entity.columns], *LINEAGE_NAMES)


def merge_latest(target: DataFrame, accepted: DataFrame, entity: Entity) -> DataFrame:
    """Upsert by key where the newest row wins, by its lineage.

    Deduplicating the new rows and merging them into the table is one window
    over both: the latest row per key by ``_ingested_at``, ``_batch_id`` and
    ``_row_no``.  Batches normally arrive in ingestion order, so this is the
    classic "source overwrites target" upsert; comparing lineage keeps it right
    when an older batch is cleansed after a newer one.  Nothing is deleted, and a
    rejected row can never displace an accepted one because it is not a
    candidate.  One shuffle of both sides by key.
    """
    return latest_per_key(target.unionByName(accepted.select(*target.columns)), list(entity.keys))


@dataclass
class CleansingResult:
    """What one run did to a cleansed table; ``updated`` counts the keys that had a row and got a newer one."""

    entity: str
    batches: int
    inserted: int = 0
    updated: int = 0
    total_rows: int = 0


def log_path(log: str, entity: str) -> str:
    """Each entity's part of a shared log lives in a folder of its own, so cleansing runs of
    different entities can write concurrently without touching each other's files."""
    return f"{log}/table_name={entity}"


def read_quarantine(store: Store, names=tuple(ENTITIES)) -> DataFrame:
    """All rejected rows of some entities."""
    stored = T.StructType([f for f in QUARANTINE_SCHEMA if f.name != "table_name"])
    frames = [store.read(log_path(QUARANTINE, name), stored).withColumn("table_name", F.lit(name)) for name in names]
    return reduce(DataFrame.unionByName, frames).select(*[c for c in stored.fieldNames() if c != "batch_id"], "table_name", "batch_id")


def _quarantine(store: Store, entity: Entity, rejected: DataFrame, n_rows: int) -> None:
    """Put rejected rows into the quarantine, in place of the same rows from a run that was stopped.

    ``n_rows`` is at least their number.
    """
    name = log_path(QUARANTINE, entity.name)
    is_new = not store.has(name)

    def merge(stored: DataFrame, new: DataFrame) -> DataFrame:
        if not is_new:
            new = stored.join(new.select(*QUARANTINE_KEYS), QUARANTINE_KEYS, "left_anti").unionByName(new)
        return new.repartition(*QUARANTINE_KEYS)

    schema = T.StructType([f for f in QUARANTINE_SCHEMA if f.name != "table_name"])
    store.update(name, schema, QUARANTINE_KEYS, rejected.select(*schema.fieldNames()), n_rows, merge)


def cleanse_entity(store: Store, bronze: DataFrame, entity: Entity, run_at: Column,
                   only_batches: DataFrame | None = None) -> CleansingResult:
    """Run one cleansing pass of ``entity`` over its pending Bronze batches.

    ``only_batches`` (a frame with a ``_batch_id`` column) restricts the run to
    some batches, e.g. everything ingested before a cutoff.
    """
    ledger = store.read_log(LEDGER, LEDGER_SCHEMA)
    # One row per batch fits in one partition; in as many as a shuffle has, each use of the list would run a task for every one.
    batches = pending_batch_list(bronze, ledger, entity.name, only_batches).coalesce(1).persist(StorageLevel.MEMORY_AND_DISK)
    classified = None
    try:
        size = batches.agg(F.count(F.lit(1)).alias("n"), F.sum("input_rows").alias("rows")).first()
        n_batches = size["n"]
        if n_batches == 0:
            return CleansingResult(entity.name, 0)
        pending = keep_keys(bronze, batches, "_batch_id", known_count=n_batches)
        # Classification is a narrow projection that both writes below reuse.  A run of bounded size keeps
        # it cached; a large backlog recomputes it instead of caching a second copy of Bronze.
        classified = cache_if_small(raw_if_rejected(classify(pending, entity), entity), size["rows"])

        _quarantine(store, entity, quarantine_records(classified, entity, run_at), size["rows"])

        n_before = store.read(entity.silver_table, stored_schema(entity)).count()
        touched = store.update(entity.silver_table, stored_schema(entity), entity.keys, candidates(classified, entity),
                               size["rows"], lambda stored, new: merge_latest(stored, new, entity))

        # Per-batch counts come from the small outputs just written, not from another pass over the input.
        rejected = (keep_keys(read_quarantine(store, [entity.name])
                              .select(F.col("batch_id").alias("_batch_id"), "error_type"),
                              batches, "_batch_id", known_count=n_batches)
                    .groupBy("_batch_id").agg(
                        F.count_if(F.col("error_type") == MISSING_VALUE).alias("missing_value"),
                        F.count_if(F.col("error_type") == CAST_FAILURE).alias("cast_failure")))
        silver = store.read(entity.silver_table, stored_schema(entity), buckets=touched)
        merged = (keep_keys(silver.select("_batch_id"), batches, "_batch_id", known_count=n_batches)
                  .groupBy("_batch_id").agg(F.count(F.lit(1)).alias("rows_merged")))
        counts = batches.join(merged, "_batch_id", "left").join(rejected, "_batch_id", "left").fillna(
            0, ["rows_merged", "missing_value", "cast_failure"])
        ledger_rows = counts.select(
            F.col("_batch_id").alias("batch_id"), "ingested_at", run_at.cast("timestamp").alias("processed_at"),
            F.col("rows_merged").cast("bigint"), F.lit("SUCCESS").alias("status"),
            F.col("input_rows").cast("bigint"), F.col("missing_value").cast("bigint"),
            F.col("cast_failure").cast("bigint"),
            (F.col("input_rows") - F.col("missing_value") - F.col("cast_failure")).cast("bigint").alias("accepted"))
        # The ledger is written last: a batch counts as done only once everything above is committed.
        won = Observation(f"merged_{entity.name}")
        store.append(log_path(LEDGER, entity.name), ledger_rows.observe(won, F.sum("rows_merged").alias("rows")).repartition(1))
        n_after = store.read(entity.silver_table, stored_schema(entity)).count()
        inserted = n_after - n_before
        return CleansingResult(entity.name, n_batches, inserted, won.get["rows"] - inserted, n_after)
    finally:
        batches.unpersist()
        release(classified)


def quarantine_resolution(store: Store) -> DataFrame:
    """What has become of every rejected row: whether its record is in the cleansed table, and from which delivery.

    ``UNIDENTIFIED``: the row's key can't be read.  ``MISSING``: no row with this key was ever accepted.  ``STALE``: the
    accepted row is older, so a correction was lost.  ``REPLACED``: a later row with this key was accepted.
    """
    rejected = read_quarantine(store)
    times = store.read_log(LEDGER, LEDGER_SCHEMA).groupBy("table_name", "batch_id").agg(F.max("ingested_at").alias("ingested_at"))
    frames = []
    for entity in ENTITIES.values():
        keys = [(c.name, typed(F.get_json_object("raw_data", f"$.{c.name}"), c.spark_type)) for c in entity.columns if c.name in entity.keys]
        own = rejected.filter(F.col("table_name") == entity.name).select("table_name", "batch_id", "row_no", "error_type", *[k.alias(n) for n, k in keys])
        own = lookup(own, times.filter(F.col("table_name") == entity.name).drop("table_name"), ["batch_id"])
        accepted = store.read(entity.silver_table, stored_schema(entity)).select(
            *entity.keys, F.struct("_ingested_at", "_batch_id", "_row_no").alias("accepted"))
        joined = own.join(accepted, list(entity.keys), "left")
        known = reduce(lambda a, b: a & b, [F.col(k).isNotNull() for k in entity.keys])
        status = (F.when(~known, "UNIDENTIFIED").when(F.col("accepted").isNull(), "MISSING")
                  .when(F.col("accepted") < F.struct("ingested_at", "batch_id", "row_no"), "STALE").otherwise("REPLACED"))
        frames.append(joined.select("table_name", "batch_id", "row_no", "error_type",
                                    F.when(known, F.array(*entity.keys)).alias("key_values"), status.alias("status")))
    return reduce(DataFrame.unionByName, frames)


def funnel(store: Store, entities=None) -> DataFrame:
    """Per entity: input rows = missing values + cast failures + duplicates + merged rows."""
    names = entities or sorted(ENTITIES)
    log = store.read_log(LEDGER, LEDGER_SCHEMA).groupBy("table_name").agg(
        F.sum("input_rows").alias("input_rows"), F.sum("missing_value").alias("missing_value"),
        F.sum("cast_failure").alias("cast_failure"), F.sum("accepted").alias("accepted"))
    merged = None
    for name in names:
        e = ENTITIES[name]
        part = store.read(e.silver_table, stored_schema(e)).agg(F.count(F.lit(1)).alias("merged")) \
            .select(F.lit(name).alias("table_name"), "merged")
        merged = part if merged is None else merged.unionByName(part)
    out = merged.join(log, "table_name", "left").select(
        "table_name",
        *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)
          for c in ("input_rows", "missing_value", "cast_failure", "accepted")],
        F.col("merged").cast("bigint").alias("merged"))
    out = out.withColumn("duplicates", (F.col("accepted") - F.col("merged")).cast("bigint"))
    return out.select(
        "table_name", "input_rows", "missing_value", "cast_failure", "duplicates", "merged",
        (F.col("input_rows") - F.col("missing_value") - F.col("cast_failure") - F.col("duplicates")
         - F.col("merged")).cast("bigint").alias("unbalanced"))
