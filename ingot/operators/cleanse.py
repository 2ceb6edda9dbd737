"""Cleansing operators: conform, validate, cast and classify Bronze rows.

The whole validation of one entity is a single narrow projection over the Bronze
scan: every row gets its typed values, its raw text, a status (accepted,
``MISSING_VALUE`` or ``CAST_FAILURE``) and the list of failing columns.  All
outputs of a cleansing run (quarantine, deduplicated rows, ledger, funnel) are
derived from that one classified frame, so Bronze is scanned once per run.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.casts import typed
from ..specs import AUDIT_NAMES, Entity

MISSING_VALUE = "MISSING_VALUE"
CAST_FAILURE = "CAST_FAILURE"

RAW_PREFIX = "_raw_"


def raw_name(column: str) -> str:
    return RAW_PREFIX + column


def conform_columns(bronze: DataFrame, entity: Entity) -> DataFrame:
    """Rename source headers to cleansed names and keep only known columns plus audit columns.

    A header that never arrived (an optional column left out of every file so far)
    reads as NULL instead of failing the projection.  Headers the entity does not
    know (schema drift) are dropped here; they stay in Bronze.
    """
    present = set(bronze.columns)
    cols = [(F.col(f"`{c.header}`") if c.header in present else F.lit(None).cast("string")).alias(c.name)
            for c in entity.columns]
    audit = [F.col(a) for a in AUDIT_NAMES]
    return bronze.select(*cols, *audit)


def _null_columns(values: dict[str, Column], names: list[str]) -> Column:
    """Names (in spec order) of the given columns that are NULL, as an array without gaps."""
    if not names:
        return F.array().cast("array<string>")
    return F.array_compact(F.array(*[F.when(values[n].isNull(), F.lit(n)) for n in names]))


def classify(bronze: DataFrame, entity: Entity) -> DataFrame:
    """Typed, raw and status columns for every Bronze row of ``entity``.

    Output columns: the cleansed columns (typed), ``_raw_<name>`` for each of
    them (text as sent), the four audit columns, ``_error_type`` (NULL when
    accepted) and ``_missing_columns``.  A required cell that is NULL before the
    cast is a missing value; one that only becomes NULL through the cast is a cast
    failure.  Blank text is a value, not a NULL.
    """
    conformed = conform_columns(bronze, entity)
    # Each cast is evaluated once: typed and raw values first, the checks then refer to them.
    typed_and_raw = conformed.select(
        *[typed(F.col(c.name), c.spark_type).alias(c.name) for c in entity.columns],
        *[F.col(c.name).alias(raw_name(c.name)) for c in entity.columns],
        *[F.col(a) for a in AUDIT_NAMES])
    raw = {c.name: F.col(raw_name(c.name)) for c in entity.columns}
    cast = {c.name: F.col(c.name) for c in entity.columns}
    required = entity.required_values
    before = _null_columns(raw, required)
    after = _null_columns(cast, required)
    any_before = F.lit(False)
    any_after = F.lit(False)
    for n in required:
        any_before = any_before | raw[n].isNull()
        any_after = any_after | cast[n].isNull()
    error = F.when(any_before, F.lit(MISSING_VALUE)).when(any_after, F.lit(CAST_FAILURE))
    failing = F.when(any_before, before).when(any_after, after)
    return typed_and_raw.select("*", error.alias("_error_type"), failing.alias("_missing_columns"))


def raw_if_rejected(classified: DataFrame, entity: Entity) -> DataFrame:
    """``classified`` with the text as sent for rejected rows alone, as nothing reads that of others: about half the size."""
    rejected = F.col("_error_type").isNotNull()
    return classified.withColumns({raw_name(c.name): F.when(rejected, F.col(raw_name(c.name))) for c in entity.columns})


def accepted_rows(classified: DataFrame) -> DataFrame:
    return classified.filter(F.col("_error_type").isNull())


def rejected_rows(classified: DataFrame) -> DataFrame:
    return classified.filter(F.col("_error_type").isNotNull())


def quarantine_records(classified: DataFrame, entity: Entity, rejected_at: Column) -> DataFrame:
    """One quarantine record per rejected Bronze row.

    ``raw_data`` is the row's raw cells under their cleansed names plus its
    source file, as JSON, so a fix can be made at the source.
    """
    payload = F.struct(*[F.col(raw_name(c.name)).alias(c.name) for c in entity.columns],
                       F.col("_source_file"))
    return rejected_rows(classified).select(
        F.lit(entity.name).alias("table_name"),
        F.col("_batch_id").alias("batch_id"),
        F.col("_row_no").alias("row_no"),
        F.col("_error_type").alias("error_type"),
        F.col("_missing_columns").alias("missing_columns"),
        F.to_json(payload).alias("raw_data"),
        rejected_at.cast("timestamp").alias("rejected_at"),
    )
