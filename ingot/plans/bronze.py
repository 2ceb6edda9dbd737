"""Landing zone -> Bronze: file outcomes, Bronze appends, compaction and layer reports."""

from __future__ import annotations

import re
from functools import reduce

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..operators import routing
from ..operators.joins import keep_keys
from ..sources.store import Store
from ..specs import AUDIT_COLUMNS, AUDIT_NAMES, ENTITIES, ENTITY_NAMES, FILE_LEDGER_COLUMNS, schema_of
from .silver import LEDGER, LEDGER_SCHEMA

FILE_LEDGER = "_file_ledger"
FILE_LEDGER_SCHEMA = schema_of(FILE_LEDGER_COLUMNS)

# Cell texts that stand for a missing value.
NULL_TOKENS = ("", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND", "1.#QNAN", "<NA>", "N/A", "NA",
               "NULL", "NaN", "None", "n/a", "nan", "null")
# Target size of a compacted Parquet file.
TARGET_FILE_BYTES = 128 * 1024 * 1024


class AllFilesFailed(RuntimeError):
    """Every scanned file failed; the outcomes were recorded before this was raised."""


def batch_id_of(files: DataFrame) -> Column:
    """A batch id derived from the file's location, landing time and content hash.

    The same file re-sent unchanged gets the same id, so replaying it cannot
    create a second batch; a changed file gets a new one.
    """
    h = F.sha2(F.concat_ws("|", F.col("folder"), F.col("file_name"), F.col("landed_at").cast("string"),
                           F.col("content_sha")), 256)
    return F.concat_ws("-", F.substring(h, 1, 8), F.substring(h, 9, 4), F.substring(h, 13, 4),
                       F.substring(h, 17, 4), F.substring(h, 21, 12))


def record_file_outcomes(store: Store, landed_files: DataFrame, sheets: DataFrame, run_at: Column) -> DataFrame:
    """Judge every newly scanned workbook, record it in the file ledger and return the outcomes.

    One bad file never stops the others.  Files in the ledger are not scanned
    again.  The outcomes come back in every case; a load job passes them to
    :func:`require_a_loaded_file`.  With nothing to scan, no rows come back.
    """
    ledger = store.read_log(FILE_LEDGER, FILE_LEDGER_SCHEMA)
    scanned = routing.scan_landing(landed_files, ledger)
    specs = routing.header_specs(store.spark)
    scanned_sheets = sheets.join(scanned.select("file_id"), "file_id", "left_semi")
    routed = routing.route_sheets(scanned_sheets, specs)
    outcomes = routing.file_outcomes(routing.workbook_verdicts(scanned, routed)).persist(
        StorageLevel.MEMORY_AND_DISK)
    rows = outcomes.join(scanned.select("file_id", batch_id_of(scanned).alias("_bid")), "file_id").select(
        "file_id", "file_name", "outcome", "reason",
        F.when(F.col("outcome") == "processed", F.col("_bid")).alias("batch_id"),
        run_at.cast("timestamp").alias("recorded_at"))
    store.append(FILE_LEDGER, rows.select(*FILE_LEDGER_SCHEMA.fieldNames()))
    return outcomes


def require_a_loaded_file(outcomes: DataFrame) -> None:
    """Raise :class:`AllFilesFailed` if files were scanned and none could be loaded."""
    if not outcomes.isEmpty() and outcomes.filter("outcome = 'processed'").isEmpty():
        raise AllFilesFailed("no scanned file could be loaded; see the file ledger")


# ---------------------------------------------------------------------------


def layer_summary(bronze: dict[str, DataFrame]) -> DataFrame:
    """Per Bronze table: all rows, rows of the latest batch, and distinct natural-key values.

    The latest batch is the one with the greatest ingestion time over all eight
    tables (ties: greatest batch id).  Keys are compared as text, NULL counting
    as one value.
    """
    batches = reduce(lambda a, b: a.unionByName(b),
                     [bronze[n].select("_ingested_at", "_batch_id").distinct() for n in ENTITY_NAMES])
    latest = batches.agg(F.max(F.struct("_ingested_at", "_batch_id")).alias("m")).select(
        F.col("m._batch_id").alias("_latest"))
    frames = []
    for name in ENTITY_NAMES:
        e = ENTITIES[name]
        t = bronze[name]
        key = F.struct(*[F.col(f"`{h}`") if h in t.columns else F.lit(None).cast("string")
                         for h in e.key_headers])
        j = t.join(F.broadcast(latest), t["_batch_id"] == latest["_latest"], "left")
        frames.append(j.agg(F.count(F.lit(1)).alias("total_rows"),
                            F.count_if(F.col("_latest").isNotNull()).alias("latest_batch_rows"),
                            F.count_distinct(key).alias("distinct_keys"))
                      .select(F.lit(e.bronze_table).alias("table_name"),
                              *[F.col(c).cast("bigint") for c in ("total_rows", "latest_batch_rows",
                                                                   "distinct_keys")]))
    return reduce(lambda a, b: a.unionByName(b), frames)


def _folder_bytes(store: Store, path: str) -> int:
    p = store._Path(path)
    return int(store._fs.getContentSummary(p).getLength())


def compact_table(store: Store, name: str, target_file_bytes: int = TARGET_FILE_BYTES) -> int:
    """Rewrite a versioned table into files of about ``target_file_bytes``; returns the file count.

    ``coalesce`` merges input partitions without a shuffle, and the rewrite is a
    new table version, so readers switch to the compacted files atomically.
    Rows, values and copies are unchanged, and compacting again changes nothing.
    """
    folders = store.parts(name).values()
    if not folders:
        raise FileNotFoundError(name)
    size = sum(_folder_bytes(store, folder) for folder in folders)
    files = max(1, -(-size // target_file_bytes))
    store.replace(name, store.read(name).coalesce(files))
    return files


def sheet_headers_by_batch(bronze: DataFrame, files: DataFrame, sheets: DataFrame, entity: str) -> DataFrame:
    """``_batch_id, headers``: the headers that each batch's sheet of ``entity`` carried, as recorded when it landed.

    A batch whose workbook isn't recorded counts as carrying the declared headers.
    """
    specs = routing.header_specs(bronze.sparkSession)
    matched = routing.route_sheets(sheets, specs).filter(F.col("entity") == entity).join(sheets.select("file_id", "sheet_no", "headers"), ["file_id", "sheet_no"])
    named = matched.join(files.select("file_id", F.col("file_name").alias("_source_file"), "landed_at"), "file_id")
    # A name that was sent more than once stands for its latest workbook.
    latest = named.groupBy("_source_file").agg(F.max_by("headers", F.struct("landed_at", "file_id", "sheet_no")).alias("headers"))
    batches = bronze.groupBy("_batch_id").agg(F.max("_source_file").alias("_source_file"))
    declared = F.array(*map(F.lit, ENTITIES[entity].headers))
    return batches.join(latest, "_source_file", "left").select("_batch_id", F.array_sort(F.array_distinct(F.coalesce("headers", declared))).alias("headers"))


def append_with_widening(store: Store, bronze: DataFrame, batches: DataFrame, name: str) -> DataFrame:
    """Append ``bronze`` to the table ``name``, each batch with only the columns that its sheet carried.

    ``batches`` has each ``_batch_id`` with its ``headers``.  Batches with the same headers are written together, so the
    number of writes is that of the different layouts, however many batches there are.  New headers widen the table; rows
    of other batches read NULL there.
    """
    audit = [c for c in AUDIT_NAMES if c in bronze.columns]
    store.replace(f"_layouts/{name}", batches)
    batches = store.read(f"_layouts/{name}")
    carried = set()
    for layout in batches.select("headers").distinct().collect():
        headers = [c for c in bronze.columns if c in layout["headers"]]
        carried |= set(headers)
        own = batches.filter(F.col("headers") == F.array(*map(F.lit, layout["headers"])))
        rows = keep_keys(bronze, own, "_batch_id").select(*[F.col(f"`{c}`") for c in headers + audit])
        store.append(name, rows)
    widened = store.spark.read.option("mergeSchema", "true").parquet(store.path(name))
    return widened.select(*[F.col(f"`{c}`") for c in bronze.columns if c in carried or c in audit])


# ---------------------------------------------------------------------------
# Workbooks -> Bronze


def list_landing(store: Store, landing_dir: str) -> DataFrame:
    """The files lying directly in the landing folder: ``(file_id, file_name, folder, landed_at, size_bytes)``.

    Listed through the file system, not a file source, so empty files are seen
    too; only names and sizes pass through the driver.  A file is the same only
    while its name, time and size are: a corrected workbook under an old name is
    a new file.
    """
    path = store._Path(landing_dir)
    fs = path.getFileSystem(store.spark.sparkContext._jsc.hadoopConfiguration())
    rows = []
    if fs.exists(path):
        for st in fs.listStatus(path):
            if st.isFile():
                name = st.getPath().getName()
                rows.append((name, "landing", st.getModificationTime(), st.getLen()))
    files = store.spark.createDataFrame(rows, "file_name string, folder string, mtime bigint, size_bytes bigint")
    return files.select(F.xxhash64("file_name", "mtime", "size_bytes").alias("file_id"), "file_name", "folder",
                        F.timestamp_millis("mtime").alias("landed_at"), "size_bytes")


def new_landing_files(store: Store, landing_dir: str) -> DataFrame:
    """The workbooks of a landing folder that the file ledger doesn't list, with their ``content``; only they are opened."""
    ledger = store.read_log(FILE_LEDGER, FILE_LEDGER_SCHEMA)
    files = routing.scan_landing(list_landing(store, landing_dir), ledger)
    names = [row["file_name"] for row in files.filter("size_bytes > 0").select("file_name").collect()]
    literal = [f"{landing_dir.rstrip('/')}/" + re.sub(r"([\[\]{}*?\\])", r"\\\1", name) for name in names]
    if not literal:
        return files.withColumn("content", F.lit(b""))
    raw = store.spark.read.format("binaryFile").load(literal)
    content = raw.select(F.url_decode(F.regexp_extract("path", r"[^/]+$", 0)).alias("file_name"), "content")
    return files.join(content, "file_name", "left")


def _distinct_headers(headers: str) -> Column:
    """A sheet's headers with a name for every column: blank and repeated ones get their column number."""
    def named(header: Column, i: Column) -> Column:
        number = (i + 1).cast("string")
        return (F.when(F.coalesce(F.trim(header), F.lit("")) == "", F.concat(F.lit("column_"), number))
                .when(F.array_position(headers, header) <= i, F.concat(header, F.lit("_"), number)).otherwise(header))
    return F.transform(headers, named)


def ingest_workbooks(spark, store: Store, files: DataFrame, run_at: Column,
                     bronze_prefix: str = "bronze", null_tokens=NULL_TOKENS) -> DataFrame:
    """Load every new workbook of ``files`` into the eight Bronze tables; return the file ledger.

    ``files`` has ``file_id, file_name, folder, landed_at, content``.  Each new
    file is decoded once, in its own task; its sheets are routed to entities by
    header; accepted files become one batch each, whose rows are written to the
    Bronze table of their entity under the sheet's own headers (new headers widen
    the table), stamped with source file, sheet row, ingestion time and batch id.
    Rejected and unreadable files only get a ledger row.  A batch's rows replace
    those that an interrupted run left, and the ledger is written last, so such a
    run is simply repeated.  Cells whose text is one of ``null_tokens`` are loaded
    as NULL.  Raises :class:`AllFilesFailed`, after recording the outcomes, if no
    file could be loaded.
    """
    from pyspark import cloudpickle

    from ..sources import workbook
    # The decoder travels with the task, so executors need no installed copy of this package.
    cloudpickle.register_pickle_by_value(workbook)
    new = routing.scan_landing(files, store.read_log(FILE_LEDGER, FILE_LEDGER_SCHEMA))
    store.replace("_landed", new.select("file_id", "file_name", "folder", "landed_at", F.sha2("content", 256).alias("content_sha")))
    landed = store.read("_landed")
    if landed.isEmpty():
        return store.read_log(FILE_LEDGER, FILE_LEDGER_SCHEMA).limit(0)
    content = new.select(F.col("file_id").cast("string").alias("path"), F.coalesce("content", F.lit(b"")).alias("content"))
    cells = content.repartition("path").mapInPandas(workbook.decoder(frozenset(null_tokens)), workbook.OUTPUT_SCHEMA)
    store.replace("_landed_cells", cells.withColumn("file_id", F.col("path").cast("bigint")))
    decoded = store.read("_landed_cells")

    sheets = decoded.filter(F.col("kind") == "sheet").select(
        "file_id", "sheet_no", "sheet_name", F.col("cells").alias("headers"))
    routed = routing.route_sheets(sheets, routing.header_specs(spark))
    outcomes = routing.file_outcomes(routing.workbook_verdicts(landed, routed))
    accepted = outcomes.filter(F.col("outcome") == "processed").join(landed, ["file_id", "file_name"])
    # One batch per accepted file, ordered by landing time so later files win ties within a run.
    order = Window.orderBy("landed_at", "file_name", "file_id")
    batches = accepted.select("file_id", batch_id_of(accepted).alias("_batch_id"), (
        run_at.cast("timestamp") + F.make_dt_interval(secs=F.row_number().over(order).cast("decimal(18,6)") / 1000000))
        .alias("_ingested_at"))
    matched = (routed.filter(F.col("status") == routing.MATCHED)
               .join(sheets.select("file_id", "sheet_no", _distinct_headers("headers").alias("headers")), ["file_id", "sheet_no"])
               .join(batches, "file_id"))
    sheet_headers = matched.select("entity", F.explode("headers").alias("h")).distinct().collect()
    rows = decoded.filter(F.col("kind") == "row").select("file_id", "sheet_no", "row_no", "cells").join(
        landed.select("file_id", "file_name"), "file_id")
    for name in ENTITY_NAMES:
        e = ENTITIES[name]
        extra = sorted({r["h"] for r in sheet_headers if r["entity"] == name} - set(e.headers))
        part = rows.join(matched.filter(F.col("entity") == name), ["file_id", "sheet_no"])
        columns = [F.when(F.array_position("headers", h) > 0,
                          F.try_element_at("cells", F.array_position("headers", h).cast("int"))).alias(h)
                   for h in e.headers + extra]
        table = part.select(*columns, F.col("file_name").alias("_source_file"), F.col("row_no").alias("_row_no"),
                            "_ingested_at", "_batch_id")
        store.overwrite_partitions(f"{bronze_prefix}/{e.bronze_table}", table, ["_batch_id"])
    ledger_rows = outcomes.join(batches, "file_id", "left").select(
        "file_id", "file_name", "outcome", "reason", F.col("_batch_id").alias("batch_id"),
        run_at.cast("timestamp").alias("recorded_at"))
    store.append(FILE_LEDGER, ledger_rows)
    require_a_loaded_file(outcomes)
    return store.read_log(FILE_LEDGER, FILE_LEDGER_SCHEMA)


def read_ingested_bronze(spark, store: Store, bronze_prefix: str = "bronze") -> dict[str, DataFrame]:
    """The Bronze tables written by :func:`ingest_workbooks`, widened to every header seen so far.

    They hold the batches that the file ledger marks as processed.  A file gets there once all its sheets are written, so
    rows that a stopped load left behind stay unseen until it is repeated, which replaces them.
    """
    processed = store.read_log(FILE_LEDGER, FILE_LEDGER_SCHEMA).filter("outcome = 'processed'").select(
        F.col("batch_id").alias("_batch_id")).distinct()
    n_processed = processed.count()
    out = {}
    for name in ENTITY_NAMES:
        e = ENTITIES[name]
        folder = f"{bronze_prefix}/{e.bronze_table}"
        if any(child.startswith("_batch_id=") for child in store._children(store.path(folder))):
            rows = spark.read.option("mergeSchema", "true").parquet(store.path(folder))
            out[name] = keep_keys(rows, processed, "_batch_id", known_count=n_processed).select(*rows.columns)
        else:
            headers = [T.StructField(h, T.StringType()) for h in e.headers]
            out[name] = spark.createDataFrame([], T.StructType(headers + schema_of(AUDIT_COLUMNS).fields))
    return out


def loaded_rows(store: Store, bronze: dict[str, DataFrame]) -> DataFrame:
    """For each processed file and entity: its rows in Bronze, and how often the cleansing ledger lists its batch."""
    files = store.read_log(FILE_LEDGER, FILE_LEDGER_SCHEMA).filter("outcome = 'processed'").select(
        "file_id", "batch_id", F.explode(F.array(*map(F.lit, ENTITY_NAMES))).alias("entity"))
    rows = reduce(DataFrame.unionByName, [
        table.groupBy(F.col("_batch_id").alias("batch_id")).agg(F.count(F.lit(1)).alias("bronze_rows")).withColumn("entity", F.lit(name))
        for name, table in bronze.items()])
    cleansed = store.read_log(LEDGER, LEDGER_SCHEMA).groupBy("batch_id", F.col("table_name").alias("entity")).agg(
        F.count(F.lit(1)).alias("ledger_rows"))
    found = files.join(rows, ["batch_id", "entity"], "left").join(cleansed, ["batch_id", "entity"], "left")
    return found.fillna(0, ["bronze_rows", "ledger_rows"]).select("file_id", "entity", "bronze_rows", "ledger_rows")
