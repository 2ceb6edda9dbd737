"""Named queries over a folder of landing-zone extracts.

Every function takes ``(spark, source_dir)`` and returns a DataFrame.  Queries
over the warehouse first refresh the session's warehouse over that folder (in a
run folder of its own under the shared checkpoint folder) with the batches that
have arrived since the last query, then read the committed tables.  Queries
that exercise a particular run sequence (restarts, repeated loads, streams)
build a warehouse of their own.
"""

from __future__ import annotations

import datetime as dt
import threading
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .operators import routing
from .operators.duplicates import duplicate_groups
from .plans import bronze as bronze_plans
from .plans import checks, forecast, gold, loads, marts, published, restatements, silver
from .plans.dictionary import data_dictionary as _data_dictionary
from .plans.setup import setup_warehouse
from .plans.warehouse import Warehouse, clock
from .session import new_run_folder
from .sources.store import Store
from .sources.tables import file_state, read_bronze, read_table
from .specs import ENTITIES

_lock = threading.Lock()
_roots: dict[tuple[str, str], str] = {}


def warehouse(spark: SparkSession, source_dir: str) -> Warehouse:
    """The session's warehouse over ``source_dir``, refreshed: batches that have arrived since are taken in."""
    key = (spark.sparkContext.applicationId, source_dir.rstrip("/"))
    with _lock:
        if key not in _roots:
            _roots[key] = new_run_folder(spark, "warehouse")
        wh = Warehouse(spark, _roots[key])
        wh.refresh(read_bronze(spark, source_dir), files=file_state(spark, source_dir))
        return wh


def _store(spark, source_dir) -> Store:
    return warehouse(spark, source_dir).store


# -- cleansed tables ------------------------------------------------------------

def _silver(entity: str):
    def query(spark: SparkSession, source_dir: str) -> DataFrame:
        return gold.read_silver(_store(spark, source_dir), entity)
    query.__name__ = f"silver_{entity}"
    query.__doc__ = f"The cleansed {entity} table after cleansing every Bronze batch."
    return query


silver_orders = _silver("orders")
silver_order_details = _silver("order_details")
silver_shipments = _silver("shipments")
silver_customers = _silver("customers")
silver_products = _silver("products")
silver_categories = _silver("categories")
silver_divisions = _silver("divisions")
silver_shippers = _silver("shippers")


def silver_quarantine(spark, source_dir):
    q = silver.read_quarantine(_store(spark, source_dir))
    return q.select("table_name", "batch_id", "row_no", "error_type", "missing_columns", "raw_data", "rejected_at")


def silver_batch_ledger(spark, source_dir):
    return _store(spark, source_dir).read_log(silver.LEDGER, silver.LEDGER_SCHEMA).select(
        "table_name", "batch_id", "ingested_at", "processed_at", "rows_merged", "status")


def silver_funnel(spark, source_dir):
    return silver.funnel(_store(spark, source_dir))


def quarantine_by_reason(spark, source_dir):
    q = silver_quarantine(spark, source_dir)
    return (q.groupBy("table_name", "batch_id", "error_type", "missing_columns")
            .agg(F.count(F.lit(1)).cast("bigint").alias("rejected_rows"),
                 F.get_json_object(F.first("raw_data"), "$._source_file").alias("source_file"))
            .select("table_name", "batch_id", "source_file", "error_type", "missing_columns", "rejected_rows"))


def quarantine_resolution(spark, source_dir):
    """Which rejected rows still matter."""
    return silver.quarantine_resolution(_store(spark, source_dir))


def _batch_times(bronze: DataFrame) -> list:
    """Ingestion times of the batches of one Bronze table (one row per batch), in order."""
    return [r[0] for r in bronze.groupBy("_batch_id").agg(F.max("_ingested_at").alias("t"))
            .orderBy("t").select("t").collect()]


def _middle_cutoff(bronze: DataFrame):
    times = _batch_times(bronze)
    return times[(len(times) - 1) // 2] if times else None


def silver_orders_resume(spark, source_dir, cutoff=None):
    """Cleanse orders up to ``cutoff``, stop, then resume: equals one full run."""
    bronze = read_bronze(spark, source_dir)
    orders = bronze["orders"]
    cutoff = cutoff if cutoff is not None else _middle_cutoff(orders)
    wh = Warehouse(spark, new_run_folder(spark, "orders-resume"))
    e = ENTITIES["orders"]
    if cutoff is not None:
        first = orders.filter(F.col("_ingested_at") <= F.lit(cutoff)).select("_batch_id").distinct()
        silver.cleanse_entity(wh.store, orders, e, clock(), only_batches=first)
    silver.cleanse_entity(wh.store, orders, e, clock())
    silver.cleanse_entity(wh.store, orders, e, clock())  # nothing pending: a no-op
    return gold.read_silver(wh.store, "orders")


# -- dimensions and facts ----------------------------------------------------

def _table(name, reader):
    def query(spark: SparkSession, source_dir: str) -> DataFrame:
        return reader(_store(spark, source_dir), name)
    query.__name__ = name
    return query


dim_customers = _table("dim_customers", gold.read_dim)
dim_products = _table("dim_products", gold.read_dim)
dim_shippers = _table("dim_shippers", gold.read_dim)
dim_category = _table("dim_category", gold.read_dim)
dim_division = _table("dim_division", gold.read_dim)
dim_date = _table("dim_date", gold.read_dim)
fact_orders = _table("fact_orders", gold.read_fact)
fact_order_lines = _table("fact_order_lines", gold.read_fact)
fact_shipments = _table("fact_shipments", gold.read_fact)


def dim_customers_resume(spark, source_dir, cutoff=None):
    """Version customers up to ``cutoff``, stop, restart with the rest, then once more with nothing new."""
    bronze = read_bronze(spark, source_dir)
    customers = bronze["customers"]
    cutoff = cutoff if cutoff is not None else _middle_cutoff(customers)
    wh = Warehouse(spark, new_run_folder(spark, "customers-resume"))
    if cutoff is not None:
        first = customers.filter(F.col("_ingested_at") <= F.lit(cutoff)).select("_batch_id").distinct()
        wh.cleanse(bronze, clock(), ["customers"], first)
        wh.version_dimensions(bronze, clock(), ["dim_customers"], first)
    for _ in range(2):
        wh.cleanse(bronze, clock(), ["customers"])
        wh.version_dimensions(bronze, clock(), ["dim_customers"])
    return gold.read_dim(wh.store, "dim_customers")


def dimension_versions_as_of(spark, source_dir, at: str = "2024-01-01T00:00:00Z"):
    """The type-2 dimensions as they stood at a time."""
    return gold.versions_as_of(_store(spark, source_dir), F.lit(at).cast("timestamp"))


def fact_orders_history(spark, source_dir):
    """Orders with the customer version that was valid when they were placed."""
    return gold.orders_history(_store(spark, source_dir))


def fact_employee_sales(spark, source_dir):
    """Monthly sales per employee: a fact that only its definition describes."""
    store = _store(spark, source_dir)
    gold.load_defined_fact(store, gold.EMPLOYEE_SALES, clock())
    return store.read(gold.EMPLOYEE_SALES.name)


def dimension_merge_summary(spark, source_dir):
    return checks.dimension_merge_summary(_store(spark, source_dir))


def fact_load_summary(spark, source_dir):
    """Load each fact twice into an empty table from the refreshed warehouse and report both loads."""
    base = warehouse(spark, source_dir)
    wh = Warehouse(spark, new_run_folder(spark, "fact-loads"))
    rows = []
    for name in gold.FACTS:
        source = gold.FACT_SOURCES[name](base.store)
        for load_no in (1, 2):
            m = gold.merge_into(wh.store, name, source, list(gold.FACTS[name].grain), gold.fact_schema(name))
            rows.append((name, load_no, m["source_rows"], m["inserted"], m["updated"], m["total_rows"]))
    return spark.createDataFrame(rows, "fact string, load_no int, source_rows bigint, inserted bigint, "
                                       "updated bigint, total_rows bigint")


# -- marts and views -----------------------------------------------------------

def sales_by_month(spark, source_dir):
    return _store(spark, source_dir).read(marts.SALES_BY_MONTH)


def customer_growth_by_month(spark, source_dir):
    return _store(spark, source_dir).read(marts.CUSTOMER_GROWTH)


def _mart(spark, source_dir):
    s = _store(spark, source_dir)
    return s, s.read(marts.SALES_BY_MONTH)


def sales_yoy(spark, source_dir):
    """Monthly revenue against the same month a year earlier."""
    _, sbm = _mart(spark, source_dir)
    return marts.sales_yoy(sbm)


def sales_margin_tracking(spark, source_dir):
    """Monthly gross and net margin with percentages of revenue."""
    s, sbm = _mart(spark, source_dir)
    return marts.sales_margin_tracking(sbm, gold.read_fact(s, "fact_orders"))


def sales_by_region_product_line(spark, source_dir):
    """Monthly revenue and margin by division and category."""
    _, sbm = _mart(spark, source_dir)
    return marts.sales_by_region_product_line(sbm)


def sales_by_customer(spark, source_dir):
    """Monthly revenue, margin and distinct orders per customer version."""
    s, sbm = _mart(spark, source_dir)
    return marts.sales_by_customer(sbm, gold.read_fact(s, "fact_orders"))


def sales_by_product(spark, source_dir):
    """Monthly revenue, margin and margin percentage per product version, from the facts."""
    s = _store(spark, source_dir)
    return marts.sales_by_product(gold.read_fact(s, "fact_order_lines"), gold.read_fact(s, "fact_orders"))


def avg_revenue_per_transaction_customer(spark, source_dir):
    """Monthly revenue per distinct order and per distinct customer."""
    s, sbm = _mart(spark, source_dir)
    return marts.avg_revenue_per_transaction_customer(sbm, gold.read_fact(s, "fact_orders"))


def customer_growth_ytd_vs_lytd(spark, source_dir):
    """Year-to-date new customers against the same month a year earlier."""
    return marts.customer_growth_ytd_vs_lytd(_store(spark, source_dir).read(marts.CUSTOMER_GROWTH))


def sales_by_country_month(spark, source_dir):
    s = _store(spark, source_dir)
    return marts.sales_by_country_month(s.read(marts.SALES_BY_MONTH), gold.read_dim(s, "dim_customers"))


def active_customers_approx(spark, source_dir):
    return marts.active_customers_approx(_store(spark, source_dir).read(marts.SALES_BY_MONTH))


def customer_first_month(spark, source_dir):
    return marts.customer_first_month(_store(spark, source_dir).read(marts.SALES_BY_MONTH))


def customer_retention_cohorts(spark, source_dir):
    return marts.customer_retention_cohorts(_store(spark, source_dir).read(marts.SALES_BY_MONTH))


def shipping_lead_time_by_month(spark, source_dir):
    """How fast and how completely orders ship."""
    store = _store(spark, source_dir)
    return marts.shipping_lead_time_by_month(*[gold.read_silver(store, e) for e in ("orders", "order_details", "shipments")])


def products_bought_together(spark, source_dir):
    return marts.products_bought_together(gold.read_silver(_store(spark, source_dir), "order_details"))


def product_demand_forecast(spark, source_dir, start: dt.date = dt.date(2024, 10, 1)):
    """Units of each product that customers will order in the three months from ``start`` on."""
    store = _store(spark, source_dir)
    return forecast.product_demand_forecast(gold.read_silver(store, "orders"), gold.read_silver(store, "order_details"), start)


def revenue_restatements(spark, source_dir):
    """How every delivery changed the monthly revenue that was reported before it."""
    bronze = read_bronze(spark, source_dir)
    return restatements.revenue_restatements(bronze["orders"], bronze["order_details"])


def marts_rebuild(spark, source_dir):
    """Rebuild both marts over the refreshed warehouse and list what was published, with row counts."""
    s = _store(spark, source_dir)
    marts.rebuild_marts(s)
    marts.publish_views(s)
    published = {marts.SALES_BY_MONTH: s.read(marts.SALES_BY_MONTH),
                 marts.CUSTOMER_GROWTH: s.read(marts.CUSTOMER_GROWTH), **marts.views(s)}
    frames = [df.agg(F.count(F.lit(1)).alias("rows")).select(
        F.lit(name).alias("name"), F.lit("table" if name in (marts.SALES_BY_MONTH, marts.CUSTOMER_GROWTH)
                                         else "view").alias("kind"), F.col("rows").cast("bigint"))
        for name, df in published.items()]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def _ingested_before(bronze: dict[str, DataFrame], day: str) -> DataFrame:
    """The batches of all Bronze tables that were ingested before a day (UTC) began."""
    start = F.lit(f"{day}T00:00:00Z").cast("timestamp")
    return reduce(DataFrame.unionByName, [t.filter(F.col("_ingested_at") < start).select("_batch_id").distinct() for t in bronze.values()])


def published_views(spark, source_dir, day: str = "2024-01-01", database: str = "sales"):
    """Publish the sales views over the batches ingested before ``day``, refresh the warehouse with all others, and list
    the views as another session sees them."""
    bronze = read_bronze(spark, source_dir)
    wh = Warehouse(spark, new_run_folder(spark, "published"))
    wh.refresh(bronze, only_batches=_ingested_before(bronze, day))
    published.publish(wh.store, database)
    wh.refresh(bronze)
    return published.listing(spark.newSession(), database)


def warehouse_freshness(spark, source_dir, days=("2023-01-01", "2024-01-01")):
    """Refresh a warehouse once for each day, with the batches ingested before it, and report how fresh its tables are."""
    bronze = read_bronze(spark, source_dir)
    wh = Warehouse(spark, new_run_folder(spark, "freshness"))
    for day in days:
        wh.refresh(bronze, only_batches=_ingested_before(bronze, day))
    return loads.freshness(wh.store, bronze)


# -- checks --------------------------------------------------------------------

def silver_sanity_check(spark, source_dir):
    return checks.silver_sanity_check(_store(spark, source_dir))


def gold_sanity_check(spark, source_dir):
    return checks.gold_sanity_check(_store(spark, source_dir))


def customer_duplicates(spark, source_dir):
    """Customers entered more than once under different ids, with their groups."""
    return duplicate_groups(gold.read_silver(_store(spark, source_dir), "customers"), "customer_id", "company_name", "country")


def unknown_shipper_ids(spark, source_dir):
    return checks.unknown_shipper_ids(_store(spark, source_dir))


def fact_grain_duplicates(spark, source_dir):
    return checks.grain_duplicates(_store(spark, source_dir))


def fact_order_reconcile(spark, source_dir):
    return checks.fact_order_reconcile(_store(spark, source_dir))


def orphan_keys(spark, source_dir):
    return checks.orphan_keys(_store(spark, source_dir))


def shipment_dates_outside_calendar(spark, source_dir):
    return checks.shipment_dates_outside_calendar(_store(spark, source_dir))


# -- landing zone and Bronze ---------------------------------------------------

def _scanned(spark, source_dir):
    return routing.scan_landing(read_table(spark, source_dir, "landed_files"))


def _sheets(spark, source_dir):
    return read_table(spark, source_dir, "sheet_layouts").dropDuplicates(["file_id", "sheet_no"])


def _routed(spark, source_dir):
    sheets = _sheets(spark, source_dir).join(_scanned(spark, source_dir).select("file_id"), "file_id", "left_semi")
    return sheets, routing.route_sheets(sheets, routing.header_specs(spark))


def landing_scan(spark, source_dir):
    """Workbooks a Bronze load must pick up, checked against the file ledger of a fresh landing run."""
    ledger = Store(spark, new_run_folder(spark, "landing")).read_log(bronze_plans.FILE_LEDGER,
                                                                      bronze_plans.FILE_LEDGER_SCHEMA)
    files = routing.scan_landing(read_table(spark, source_dir, "landed_files"), ledger)
    return files.select("file_id", "file_name", "landed_at")


def sheet_routing(spark, source_dir):
    return _routed(spark, source_dir)[1]


def sheet_diagnostics(spark, source_dir):
    sheets, routed = _routed(spark, source_dir)
    return routing.diagnose_sheets(sheets, routed, routing.header_specs(spark))


def schema_drift(spark, source_dir):
    sheets, routed = _routed(spark, source_dir)
    return routing.schema_drift(sheets, routed, routing.header_specs(spark))


def workbook_verdicts(spark, source_dir):
    _, routed = _routed(spark, source_dir)
    return routing.workbook_verdicts(_scanned(spark, source_dir), routed)


def file_outcomes(spark, source_dir):
    """Record every scanned file in a file ledger of a fresh landing run and return the outcomes."""
    return bronze_plans.record_file_outcomes(
        Store(spark, new_run_folder(spark, "landing")), read_table(spark, source_dir, "landed_files"),
        _sheets(spark, source_dir), clock())


def bronze_ingest(spark, source_dir):
    """Load the delivered workbooks into a fresh Bronze layer and return its file ledger."""
    return bronze_plans.ingest_workbooks(spark, Store(spark, new_run_folder(spark, "bronze-ingest")),
                                         read_table(spark, source_dir, "landed_workbooks"), clock())


class Stopped(RuntimeError):
    """A load was stopped on purpose."""


class StoppingStore(Store):
    """A store that fails after a number of writes, as if the job had been killed there."""

    def __init__(self, spark: SparkSession, root: str, writes: int):
        super().__init__(spark, root)
        self.writes_left = writes

    def _write(self, method, *args):
        if self.writes_left == 0:
            raise Stopped(f"stopped before writing {args[0]}")
        self.writes_left -= 1
        return method(*args)

    def replace(self, *args):
        return self._write(super().replace, *args)

    def overwrite_partitions(self, *args):
        return self._write(super().overwrite_partitions, *args)

    def append(self, *args):
        return self._write(super().append, *args)


def bronze_ingest_resume(spark, source_dir, writes: int = 5):
    """Stop a workbook load after some of its writes (by default between two entity tables), cleanse, then load and
    cleanse again; every processed file ends up in Bronze and in the cleansing ledger once."""
    files = read_table(spark, source_dir, "landed_workbooks")
    wh = Warehouse(spark, new_run_folder(spark, "ingest-resume"))
    try:
        bronze_plans.ingest_workbooks(spark, StoppingStore(spark, wh.root, writes), files, clock())
    except Stopped:
        wh.cleanse(bronze_plans.read_ingested_bronze(spark, wh.store), clock())
    bronze = wh.load_workbooks(files, clock())
    wh.cleanse(bronze, clock())
    return bronze_plans.loaded_rows(wh.store, bronze)


def bronze_layer_summary(spark, source_dir):
    return bronze_plans.layer_summary(read_bronze(spark, source_dir))


def compact_order_lines(spark, source_dir):
    """Compact a copy of the order-details Bronze table and return the compacted table."""
    store = Store(spark, new_run_folder(spark, "compaction"))
    store.replace("bronze_order_details", read_table(spark, source_dir, "bronze_order_details"))
    bronze_plans.compact_table(store, "bronze_order_details")
    return store.read("bronze_order_details")


def bronze_schema_widening(spark, source_dir):
    """Append the customer batches to a fresh Bronze table, each with only the headers that its sheet carried when
    it landed, and return the widened table."""
    customers = read_table(spark, source_dir, "bronze_customers")
    batches = bronze_plans.sheet_headers_by_batch(customers, read_table(spark, source_dir, "landed_files"), _sheets(spark, source_dir), "customers")
    return bronze_plans.append_with_widening(Store(spark, new_run_folder(spark, "widening")), customers, batches, "bronze_customers")


def warehouse_setup(spark, source_dir):
    """Complete the layout of the warehouse refreshed from ``source_dir``: tables it already holds are left
    as they are, missing ones (such as an empty workbook Bronze layer) are created empty."""
    return setup_warehouse(_store(spark, source_dir))


def data_dictionary(spark, source_dir):
    """Every table of the warehouse refreshed from ``source_dir``, Bronze read from the extracts themselves."""
    return _data_dictionary(spark, _store(spark, source_dir), read_bronze(spark, source_dir))


def warehouse_refresh(spark, source_dir):
    """Load the delivered workbooks on top of the Bronze tables and run the whole refresh on a new warehouse, twice:
    the second run finds nothing pending and stops."""
    wh = Warehouse(spark, new_run_folder(spark, "refresh"))
    bronze = wh.load_workbooks(read_table(spark, source_dir, "landed_workbooks"), clock(), read_bronze(spark, source_dir))
    reports = [("first", wh.refresh(bronze)), ("second", wh.refresh(bronze))]
    rows = []
    for run, r in reports:
        for name, n in r.cleansed_batches.items():
            rows.append((run, "cleanse", name, n))
        for name, m in r.dimension_loads.items():
            for k in ("loads", "new_keys", "expired", "new_versions"):
                rows.append((run, f"version.{k}", name, m[k]))
        for name, m in list(r.static_dimensions.items()) + list(r.facts.items()):
            for k in ("inserted", "updated", "total_rows"):
                rows.append((run, f"load.{k}", name, m[k]))
        rows.append((run, "marts", "rebuilt", int(r.marts_rebuilt)))
    return spark.createDataFrame(rows, "run string, step string, target string, count bigint")


def warehouse_stream_refresh(spark, source_dir):
    from .streaming.warehouse_stream import refresh_as_stream
    wh = Warehouse(spark, new_run_folder(spark, "stream-refresh"))
    refresh_as_stream(spark, source_dir, wh, f"{wh.root}/_checkpoints/refresh")
    return wh.store.read(marts.SALES_BY_MONTH)
