"""Recognise workbook sheets by their headers and judge each workbook.

A sheet belongs to an entity when its headers include all of the entity's
required headers (exact text; order and extra headers do not matter).  Header
sets are compared with an equi-join on the header text against the small spec
table, then counted per sheet and entity, so no sheet is ever compared with
every entity pairwise and the work grows only with the number of headers.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..specs import ENTITIES, ENTITY_NAMES

MATCHED = "MATCHED"
UNMATCHED = "UNMATCHED"
AMBIGUOUS = "AMBIGUOUS"

AMBIGUOUS_SHEET = "AMBIGUOUS_SHEET"
DUPLICATE_ENTITY = "DUPLICATE_ENTITY"
MISSING_ENTITY = "MISSING_ENTITY"
UNREADABLE = "UNREADABLE"

LANDING_FOLDER = "landing"
WORKBOOK_SUFFIX = ".xlsx"


def header_specs(spark: SparkSession) -> DataFrame:
    """One row per entity and header: ``(entity, header, required, n_required)``.  A fixed, tiny table."""
    rows = []
    for name in ENTITY_NAMES:
        e = ENTITIES[name]
        n = len(e.required_headers)
        rows += [(name, c.header, c.header_required, n) for c in e.columns]
    return spark.createDataFrame(rows, "entity string, header string, required boolean, n_required int")


def scan_landing(files: DataFrame, ledger: DataFrame | None = None) -> DataFrame:
    """Workbooks waiting in the landing folder itself (not subfolders), by exact ``.xlsx`` suffix.

    Lock files, empty and corrupt files are listed too; they fail later and get a
    ledger row like any other file.  Files already in the file ledger are skipped.
    """
    scanned = files.filter((F.col("folder") == LANDING_FOLDER) & F.col("file_name").endswith(WORKBOOK_SUFFIX))
    if ledger is not None:
        scanned = scanned.join(ledger.select("file_id"), "file_id", "left_anti")
    return scanned


def _sheet_headers(sheets: DataFrame) -> DataFrame:
    return sheets.select("file_id", "sheet_no", F.explode(F.array_distinct("headers")).alias("header"))


def _entity_hits(sheets: DataFrame, specs: DataFrame) -> DataFrame:
    """Per sheet and entity sharing at least one required header: how many it has."""
    required = F.broadcast(specs.filter("required").select("entity", "header", "n_required"))
    return (_sheet_headers(sheets).join(required, "header")
            .groupBy("file_id", "sheet_no", "entity", "n_required")
            .agg(F.count(F.lit(1)).alias("hits")))


def route_sheets(sheets: DataFrame, specs: DataFrame) -> DataFrame:
    """``(file_id, sheet_no, sheet_name, status, entity, candidates)`` for every sheet."""
    hits = _entity_hits(sheets, specs)
    matches = (hits.filter(F.col("hits") == F.col("n_required"))
               .groupBy("file_id", "sheet_no").agg(F.array_sort(F.collect_list("entity")).alias("candidates")))
    j = sheets.select("file_id", "sheet_no", "sheet_name").join(matches, ["file_id", "sheet_no"], "left")
    cands = F.coalesce(F.col("candidates"), F.array().cast("array<string>"))
    n = F.size(cands)
    status = F.when(n == 1, F.lit(MATCHED)).when(n == 0, F.lit(UNMATCHED)).otherwise(F.lit(AMBIGUOUS))
    return j.select("file_id", "sheet_no", "sheet_name", status.alias("status"),
                    F.when(n == 1, cands[0]).alias("entity"), cands.alias("candidates"))


def diagnose_sheets(sheets: DataFrame, routed: DataFrame, specs: DataFrame) -> DataFrame:
    """For unmatched sheets: each entity with some but not all required headers, and the ones missing."""
    unmatched = routed.filter(F.col("status") == UNMATCHED).select("file_id", "sheet_no", "sheet_name")
    near = _entity_hits(sheets, specs).filter((F.col("hits") > 0) & (F.col("hits") < F.col("n_required")))
    required = specs.filter("required").groupBy("entity").agg(F.collect_list("header").alias("required"))
    j = (unmatched.join(near, ["file_id", "sheet_no"])
         .join(F.broadcast(required), "entity")
         .join(sheets.select("file_id", "sheet_no", "headers"), ["file_id", "sheet_no"]))
    return j.select("file_id", "sheet_no", "sheet_name", "entity",
                    F.array_sort(F.array_except("required", "headers")).alias("missing"))


def schema_drift(sheets: DataFrame, routed: DataFrame, specs: DataFrame) -> DataFrame:
    """Headers of uniquely matched sheets that the entity's spec does not know."""
    matched = routed.filter(F.col("status") == MATCHED).select("file_id", "sheet_no", "entity")
    known = F.broadcast(specs.select("entity", "header"))
    headers = _sheet_headers(sheets).join(matched, ["file_id", "sheet_no"])
    return headers.join(known, ["entity", "header"], "left_anti").select("file_id", "sheet_no", "entity", "header")


def workbook_verdicts(files: DataFrame, routed: DataFrame) -> DataFrame:
    """Accept a workbook only if every entity has exactly one sheet and no sheet is ambiguous.

    Walking sheets in order, the first ambiguous sheet or the first sheet whose
    entity an earlier sheet already matched decides the reason; otherwise missing
    entities reject the file; a file without readable sheets is unreadable.
    """
    per_entity = Window.partitionBy("file_id", "entity").orderBy("sheet_no")
    matched = routed.filter(F.col("status") == MATCHED).withColumn("_nth", F.row_number().over(per_entity))
    firsts = matched.groupBy("file_id").agg(
        F.min(F.when(F.col("_nth") > 1, F.col("sheet_no"))).alias("first_duplicate"),
        F.collect_set("entity").alias("entities"))
    ambiguous = routed.filter(F.col("status") == AMBIGUOUS).groupBy("file_id").agg(
        F.min("sheet_no").alias("first_ambiguous"))
    readable = routed.groupBy("file_id").agg(F.count(F.lit(1)).alias("sheets"))
    j = (files.select("file_id", "file_name").join(readable, "file_id", "left")
         .join(firsts, "file_id", "left").join(ambiguous, "file_id", "left"))
    all_entities = F.array(*[F.lit(n) for n in ENTITY_NAMES])
    missing = F.array_sort(F.array_except(all_entities, F.coalesce(F.col("entities"),
                                                                   F.array().cast("array<string>"))))
    amb, dup = F.col("first_ambiguous"), F.col("first_duplicate")
    reason = (F.when(F.col("sheets").isNull(), F.lit(UNREADABLE))
              .when(amb.isNotNull() & (dup.isNull() | (amb <= dup)), F.lit(AMBIGUOUS_SHEET))
              .when(dup.isNotNull(), F.lit(DUPLICATE_ENTITY))
              .when(F.size(missing) > 0, F.lit(MISSING_ENTITY)))
    return j.select("file_id", "file_name", reason.isNull().alias("accepted"), reason.alias("reason"),
                    F.when(reason == MISSING_ENTITY, missing).otherwise(F.array().cast("array<string>"))
                    .alias("missing_entities"))


def file_outcomes(verdicts: DataFrame) -> DataFrame:
    """processed / failed per file, and the run status shared by all rows.

    The status is one aggregate joined back on a constant, so the verdicts are
    never collected.
    """
    outcome = F.when(F.col("accepted"), F.lit("processed")).otherwise(F.lit("failed"))
    tagged = verdicts.select("file_id", "file_name", outcome.alias("outcome"), "reason")
    status = tagged.agg(F.count_if(F.col("outcome") == "failed").alias("_failed")).select(
        F.when(F.col("_failed") == 0, F.lit("SUCCESS"))
        .otherwise(F.lit("PARTIAL_FAILURE")).alias("run_status"), F.lit(1).alias("_one"))
    return (tagged.withColumn("_one", F.lit(1)).join(F.broadcast(status), "_one").drop("_one")
            .select("file_id", "file_name", "outcome", "reason", "run_status"))
