"""The warehouse refresh: Bronze -> cleansed tables -> dimensions -> facts -> marts.

Every step reads what earlier steps committed, so a stopped run can simply be
started again: cleansing skips batches its ledger lists, dimensions skip loads
their log lists, and facts and marts are restated in full.
"""

from __future__ import annotations

import datetime as dt
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.store import Store
from ..specs import ENTITIES, ENTITY_NAMES
from . import bronze, gold, loads, marts, published, silver

SCD2_DIMENSIONS = ("dim_customers", "dim_products", "dim_shippers")
# Independent tables of one step are processed as concurrent Spark jobs; each writes only its own folders.
CONCURRENT_JOBS = 8
# Log of complete refreshes: how many batches of the cleansing ledger each covered, and which Bronze files it saw.
REFRESHES = "_refreshes"
REFRESHES_SCHEMA = "batches bigint, files string"
FACT_NAMES = ("fact_orders", "fact_order_lines", "fact_shipments")


def clock(at: dt.datetime | None = None) -> Column:
    """The run's timestamp, read once on the driver so every row of a run carries the same value."""
    at = at or dt.datetime.now(dt.timezone.utc)
    return F.lit(at).cast("timestamp")


def _concurrently(fn, items):
    """Run ``fn`` over ``items`` as concurrent Spark jobs and return the results in order."""
    items = list(items)
    if len(items) <= 1:
        return [fn(i) for i in items]
    with ThreadPoolExecutor(max_workers=min(CONCURRENT_JOBS, len(items))) as pool:
        return list(pool.map(fn, items))


@dataclass
class RefreshReport:
    cleansed_batches: dict[str, int] = field(default_factory=dict)
    dimension_loads: dict[str, dict] = field(default_factory=dict)
    static_dimensions: dict[str, dict] = field(default_factory=dict)
    facts: dict[str, dict] = field(default_factory=dict)
    marts_rebuilt: bool = False

    @property
    def had_work(self) -> bool:
        return any(self.cleansed_batches.values()) or any(d["loads"] for d in self.dimension_loads.values())


class Warehouse:
    """A warehouse rooted in one folder of shared storage."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        self.store = Store(spark, root)

    # -- steps ---------------------------------------------------------------
    def cleanse(self, bronze: dict[str, DataFrame], run_at: Column, entities=ENTITY_NAMES,
                only_batches: DataFrame | None = None) -> dict[str, int]:
        return {r.entity: r.batches for r in self._cleanse(bronze, run_at, entities, only_batches)}

    def _cleanse(self, bronze, run_at, entities, only_batches) -> list[silver.CleansingResult]:
        return _concurrently(lambda name: silver.cleanse_entity(self.store, bronze[name], ENTITIES[name], run_at, only_batches), entities)

    def version_dimensions(self, bronze: dict[str, DataFrame], run_at: Column, names=SCD2_DIMENSIONS,
                           only_batches: DataFrame | None = None) -> dict[str, dict]:
        def one(name):
            entity = gold.DIMENSIONS[name].source_entity
            return name, gold.refresh_scd2(self.store, bronze[entity], name, run_at, only_batches)
        return dict(_concurrently(one, names))

    def load_facts(self, run_at: Column, names=FACT_NAMES) -> dict[str, dict]:
        return dict(_concurrently(lambda name: (name, gold.load_fact(self.store, name, run_at)), names))

    def load_workbooks(self, files: DataFrame, run_at: Column, earlier: dict[str, DataFrame] | None = None) -> dict[str, DataFrame]:
        """Ingest new workbooks and return the Bronze tables, together with those that were loaded elsewhere."""
        bronze.ingest_workbooks(self.spark, self.store, files, run_at)
        loaded = bronze.read_ingested_bronze(self.spark, self.store)
        return {n: t.unionByName(earlier[n], allowMissingColumns=True) if earlier else t for n, t in loaded.items()}

    # -- the whole refresh ---------------------------------------------------
    def refresh(self, bronze: dict[str, DataFrame], at: dt.datetime | None = None,
                only_batches: DataFrame | None = None, files: str | None = None) -> RefreshReport:
        """Run every step in order; stop at once if the last refresh that ended has seen every batch.

        ``files`` stands for the files behind ``bronze`` (see :func:`ingot.sources.tables.file_state`).  While it stays
        the same, no Bronze row is read to find that nothing has arrived.

        A refresh that was stopped is completed by the next one, whatever step it had reached.
        """
        run_at = clock(at)
        if only_batches is None and self._is_complete(bronze, files):
            return RefreshReport({n: 0 for n in bronze}, {n: {"loads": 0, "new_keys": 0, "expired": 0, "new_versions": 0}
                                                          for n in SCD2_DIMENSIONS})
        report = RefreshReport()
        refresh_no = self.store.read_log(REFRESHES, REFRESHES_SCHEMA).count() + 1
        cleansed = self._cleanse(bronze, run_at, ENTITY_NAMES, only_batches)
        report.cleansed_batches = {r.entity: r.batches for r in cleansed}
        loads.log_loads(self.store, refresh_no, run_at, {
            ENTITIES[r.entity].silver_table: (r.inserted, r.updated, r.total_rows) for r in cleansed if r.batches})
        report.dimension_loads = self.version_dimensions(bronze, run_at, only_batches=only_batches)
        report.static_dimensions = gold.refresh_static_dims(self.store)
        report.facts = self.load_facts(run_at)
        if report.had_work or any(m["source_rows"] for m in report.facts.values()):
            versioned = {name: (m["new_keys"] + m["new_versions"], m["expired"], gold.read_dim(self.store, name).count())
                         for name, m in report.dimension_loads.items()}
            others = {name: (m["inserted"], m["updated"], m["total_rows"]) for name, m in (report.static_dimensions | report.facts).items()}
            loads.log_loads(self.store, refresh_no, run_at, versioned | others)
        marts.rebuild_marts(self.store)
        published.keep_current(self.store)
        report.marts_rebuilt = True
        self._log_refresh(self.store.read_log(silver.LEDGER, silver.LEDGER_SCHEMA).count(), files)
        return report

    def _log_refresh(self, batches: int, files: str | None) -> None:
        self.store.append(REFRESHES, self.spark.createDataFrame([(batches, files)], REFRESHES_SCHEMA).coalesce(1))

    def _is_complete(self, bronze: dict[str, DataFrame], files: str | None) -> bool:
        """Whether the last complete refresh covered all cleansed batches, and no others have arrived.

        Bronze is looked at only if its files have changed since.
        """
        ledger = self.store.read_log(silver.LEDGER, silver.LEDGER_SCHEMA)
        log = self.store.read_log(REFRESHES, REFRESHES_SCHEMA)
        covered, seen = log.agg(F.max("batches"), F.max(F.struct("batches", F.expr(f"files = '{files}'").alias("same")))["same"]).first()
        if covered is None or covered != ledger.count():
            return False
        if seen:
            return True
        arrived = reduce(DataFrame.unionByName, [
            bronze[name].select(F.lit(name).alias("table_name"), F.col("_batch_id").alias("batch_id")).distinct()
            for name in bronze])
        complete = arrived.join(ledger, ["table_name", "batch_id"], "left_anti").isEmpty()
        if complete and files:
            self._log_refresh(covered, files)
        return complete
