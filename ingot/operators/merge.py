"""Upserts and type-2 history on plain Parquet.

Neither operator mutates anything: each returns the new contents of the target
table plus an ``_action`` column, and the caller writes it as a new table
version.  Both are one shuffle join keyed on the natural key, so they scale
with the cluster and never collect keys on the driver.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

INSERTED = "inserted"
UPDATED = "updated"
KEPT = "kept"


def _null_safe_equal(keys: Sequence[str], left: str, right: str) -> Column:
    cond = None
    for k in keys:
        c = F.col(f"{left}.{k}") == F.col(f"{right}.{k}")
        cond = c if cond is None else cond & c
    return cond


def upsert(target: DataFrame, source: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Type-1 merge: a matched key takes all of the source's columns (even NULLs),
    a new key is inserted, nothing is deleted.

    Returns the merged table with ``_action`` (inserted, updated or kept).  Every
    match counts as updated, changed or not.  The source must hold each key once;
    see :func:`assert_unique_keys`.
    """
    cols = source.columns
    t = target.select(*cols, F.lit(True).alias("_in_target")).alias("t")
    s = source.select(*cols, F.lit(True).alias("_in_source")).alias("s")
    joined = t.join(s, _null_safe_equal(keys, "t", "s"), "full_outer")
    from_source = F.col("s._in_source").isNotNull()
    out = [F.when(from_source, F.col(f"s.{c}")).otherwise(F.col(f"t.{c}")).alias(c) for c in cols]
    action = (F.when(from_source & F.col("t._in_target").isNotNull(), F.lit(UPDATED))
              .when(from_source, F.lit(INSERTED)).otherwise(F.lit(KEPT)))
    return joined.select(*out, action.alias("_action"))


def duplicate_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keys occurring more than once, with their count ``n``; NULL keys count as keys."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias("n")).filter("n > 1")


def assert_unique_keys(df: DataFrame, keys: Sequence[str], what: str) -> None:
    """Raise when a merge source repeats a key or has a NULL key.

    One aggregate over the key columns only; just two numbers reach the driver.
    """
    null_key = F.lit(False)
    for k in keys:
        null_key = null_key | F.col(k).isNull()
    stats = (df.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"), F.max(null_key).alias("null_key"))
             .agg(F.count_if(F.col("n") > 1).alias("repeated"), F.count_if("null_key").alias("nulls"))
             .first())
    if stats["repeated"] or stats["nulls"]:
        raise ValueError(f"{what}: {stats['repeated']} repeated and {stats['nulls']} NULL keys in the merge source")



# ---------------------------------------------------------------------------
# Type-2 history


def load_numbers(batches: DataFrame, first_load_no: Column | int = 1) -> DataFrame:
    """Number loads (batches) in ingestion order: ``(batch_id, ingested_at, load_no)``.

    The input has one row per batch, i.e. per landed workbook, so the global
    ordering runs over a few thousand rows even for a very large warehouse.
    """
    w = Window.orderBy("ingested_at", "batch_id")
    return batches.select(
        "batch_id", "ingested_at",
        (F.row_number().over(w) - 1 + first_load_no).cast("bigint").alias("load_no"))


def surrogate_key(load_no: Column, natural_key: Column) -> Column:
    """Surrogate key of the version a load opened for a natural key.

    A key opens at most one version per load, so ``(load_no, key)`` is unique;
    packing the two into one bigint gives distinct values without any global
    ranking of versions, the same value on every replay, and values that are
    never reused because load numbers only grow.
    """
    return (load_no * F.lit(4294967296) + (natural_key.cast("bigint") + F.lit(2147483648))).cast("bigint")


def scd2_merge(dim: DataFrame, states: DataFrame, key: str, tracked: Sequence[str], attributes: Sequence[str],
               sk: str, tie: str = "load_no") -> DataFrame:
    """Apply a sequence of loads to a type-2 dimension.

    ``states`` holds one row per key and load: ``key``, the attributes,
    ``load_no`` and ``load_at`` (the load's timestamp; ``tie`` orders loads of the
    same time).  ``dim`` is the current dimension (possibly empty).  From its
    first given state on, a key's history is rebuilt, so the states must be
    complete from there; earlier versions stay.  Passing all states of a key
    therefore takes in loads that arrive late, and repeating a load changes
    nothing.  The version before and the given states are laid out in load order; a state whose tracked columns equal the
    previous one's (NULL equals NULL) continues that version, any other state
    opens a new version.  Opening a version closes the previous one with the same
    timestamp, so validity intervals are contiguous ``[valid_from, valid_to)``.
    Changes to untracked attributes do not open a version, and keys absent from a
    load keep their state.

    Returns the whole new dimension with ``_action``: ``kept`` (untouched),
    ``expired`` (closed by this merge), ``new_key`` or ``new_version``.
    """
    cols = [sk, key, *attributes, "valid_from", "valid_to", "is_current"]
    since = states.groupBy(key).agg(F.min("load_at").alias("_since"))
    kept = dim.join(since, key, "left").filter(F.col("_since").isNull() | (F.col("valid_from") < F.col("_since")))
    continued = F.col("_since").isNotNull() & (F.col("valid_to").isNull() | (F.col("valid_to") >= F.col("_since")))
    history = kept.filter(~continued).select(*cols, F.lit(KEPT).alias("_action"))
    current = kept.filter(continued).select(
        F.col(sk), F.col(key), *[F.col(a) for a in attributes], F.col("valid_from").alias("load_at"),
        F.lit(None).cast("bigint").alias("load_no"), F.lit(None).cast(states.schema[tie].dataType).alias("_tie"),
        F.lit(0).alias("_phase"))
    incoming = states.select(
        F.lit(None).cast("bigint").alias(sk), F.col(key), *[F.col(a) for a in attributes],
        F.col("load_at"), F.col("load_no"), F.col(tie).alias("_tie"), F.lit(1).alias("_phase"))
    laid_out = current.unionByName(incoming)
    order = Window.partitionBy(key).orderBy("_phase", "load_at", "_tie")
    prev = [F.lag(F.col(c)).over(order).alias(f"_prev_{c}") for c in tracked]
    first = F.lag(F.lit(1)).over(order).isNull()
    flagged = laid_out.select("*", first.alias("_first"), *prev)
    starts = F.col("_first")
    for c in tracked:
        starts = starts | ~F.col(c).eqNullSafe(F.col(f"_prev_{c}"))
    versions = flagged.filter(starts).select(sk, key, *attributes, "load_at", "load_no", "_tie", "_phase")
    nxt = Window.partitionBy(key).orderBy("_phase", "load_at", "_tie")
    versions = versions.withColumn("valid_to", F.lead("load_at").over(nxt))
    is_old = F.col("_phase") == 0
    action = (F.when(is_old & F.col("valid_to").isNull(), F.lit(KEPT))
              .when(is_old, F.lit("expired"))
              .when(F.lag(F.lit(1)).over(nxt).isNull(), F.lit("new_key"))
              .otherwise(F.lit("new_version")))
    merged = versions.select(
        F.when(is_old, F.col(sk)).otherwise(surrogate_key(F.col("load_no"), F.col(key))).alias(sk),
        F.col(key), *[F.col(a) for a in attributes],
        F.col("load_at").alias("valid_from"), F.col("valid_to"),
        F.col("valid_to").isNull().alias("is_current"),
        action.alias("_action"))
    return history.unionByName(merged)


def enforce_not_null(df: DataFrame, schema) -> DataFrame:
    """Fail the write when a NOT NULL column of ``schema`` holds a NULL.

    Parquet does not enforce nullability, so every non-nullable column is
    wrapped in a check that raises inside the task; the job then fails before
    its output is committed and readers keep the previous table version.
    """
    cols = []
    for f in schema.fields:
        c = F.col(f.name)
        if not f.nullable:
            c = F.when(c.isNull(), F.raise_error(F.lit(f"NULL in NOT NULL column {f.name}"))).otherwise(c)
        cols.append(c.alias(f.name))
    return df.select(*cols)
