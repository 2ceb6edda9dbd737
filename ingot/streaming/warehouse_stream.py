"""The whole warehouse refresh as a stream over landed Bronze batches.

Each trigger takes in all batches that have arrived since the last one: it
cleanses them, versions the dimensions with them, restates the facts and
rebuilds the marts.  A backlog so costs one refresh, not one per batch.  Batches of files whose
workbook was rejected never reach the feed.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import routing
from ..plans.warehouse import Warehouse
from ..sources.tables import read_bronze, read_table
from ..specs import ENTITY_NAMES
from .silver_stream import feed_stream, publish_batches

FEED = "_feed_warehouse"


def accepted_batches(spark: SparkSession, source_dir: str, bronze: dict[str, DataFrame]) -> DataFrame:
    """Bronze rows (batch id and time) whose workbook the landing checks accepted."""
    files = read_table(spark, source_dir, "landed_files")
    sheets = read_table(spark, source_dir, "sheet_layouts").dropDuplicates(["file_id", "sheet_no"])
    scanned = routing.scan_landing(files)
    routed = routing.route_sheets(sheets.join(scanned.select("file_id"), "file_id", "left_semi"),
                                  routing.header_specs(spark))
    ok = routing.workbook_verdicts(scanned, routed).filter("accepted").select(
        F.col("file_name").alias("_source_file"))
    rows = reduce(lambda a, b: a.unionByName(b),
                  [bronze[n].select("_batch_id", "_ingested_at", "_source_file") for n in ENTITY_NAMES])
    return rows.join(ok, "_source_file", "left_semi").select("_batch_id", "_ingested_at")


def refresh_as_stream(spark: SparkSession, source_dir: str, wh: Warehouse, checkpoint: str) -> None:
    bronze = read_bronze(spark, source_dir)
    publish_batches(wh.store, FEED, accepted_batches(spark, source_dir, bronze))

    def handle(batch: DataFrame, epoch_id: int) -> None:
        wh.refresh(bronze, only_batches=batch.select("_batch_id").distinct())

    q = (feed_stream(spark, wh.store.path(FEED)).writeStream
         .foreachBatch(handle).option("checkpointLocation", checkpoint)
         .trigger(availableNow=True).start())
    q.awaitTermination()
