"""Run sequences: restarts, replays and streams end where one full run ends."""

import pytest
from pyspark.sql import functions as F

from compare import spark_rows
from ingot import queries
from ingot.plans.warehouse import Warehouse, clock
from ingot.session import new_run_folder
from ingot.sources.tables import read_bronze


def _times(spark, small_dir, table):
    return queries._batch_times(read_bronze(spark, small_dir)[table])


def test_orders_resume_equals_full_run_for_any_cutoff(spark, small_dir):
    full = spark_rows(queries.silver_orders(spark, small_dir))
    times = _times(spark, small_dir, "orders")
    for cutoff in (times[0].replace(year=1990), times[0], times[-1]):
        assert spark_rows(queries.silver_orders_resume(spark, small_dir, cutoff)) == full


def test_customer_history_resume_equals_full_run(spark, small_dir):
    cols = ["customer_id", "company_name", "contact_name", "division_id", "city", "country", "valid_from",
            "valid_to", "is_current"]
    full = spark_rows(queries.dim_customers(spark, small_dir), cols)
    times = _times(spark, small_dir, "customers")
    for cutoff in (times[0], times[len(times) // 2]):
        resumed = queries.dim_customers_resume(spark, small_dir, cutoff)
        assert spark_rows(resumed, cols) == full
        assert resumed.select("customer_sk").distinct().count() == resumed.count()


def test_second_refresh_is_a_no_op(spark, small_dir):
    wh = Warehouse(spark, new_run_folder(spark, "replay"))
    bronze = read_bronze(spark, small_dir)
    wh.refresh(bronze)
    before = {n: spark_rows(wh.store.read(n)) for n in ("silver_orders", "dim_customers", "fact_order_lines",
                                                        "sales_by_month")}
    report = wh.refresh(bronze)
    assert not report.had_work and not report.marts_rebuilt
    assert {n: spark_rows(wh.store.read(n)) for n in before} == before


def test_funnel_balances_and_facts_are_unique(spark, small_dir):
    funnel = queries.silver_funnel(spark, small_dir)
    assert funnel.filter(F.col("unbalanced") != 0).count() == 0
    assert queries.fact_grain_duplicates(spark, small_dir).count() == 0
    assert queries.gold_sanity_check(spark, small_dir).filter("violations <> 0").count() == 0


def test_compaction_keeps_rows(spark, small_dir):
    raw = spark.read.parquet(f"{small_dir}/bronze_order_details.parquet")
    assert spark_rows(queries.compact_order_lines(spark, small_dir)) == spark_rows(raw)


def test_a_stream_takes_in_its_backlog_with_one_refresh(spark, small_dir, monkeypatch):
    from ingot.streaming.warehouse_stream import refresh_as_stream
    taken_in = []
    monkeypatch.setattr(Warehouse, "refresh", lambda self, bronze, only_batches: taken_in.append(only_batches.count()))
    wh = Warehouse(spark, new_run_folder(spark, "stream-backlog"))
    for _ in range(2):
        refresh_as_stream(spark, small_dir, wh, f"{wh.root}/_checkpoints/refresh")
    assert len(taken_in) == 1 and taken_in[0] > 1


def test_stream_refresh_equals_batch_refresh(spark, small_dir):
    from ingot.streaming.warehouse_stream import refresh_as_stream
    wh = Warehouse(spark, new_run_folder(spark, "stream-refresh"))
    refresh_as_stream(spark, small_dir, wh, f"{wh.root}/_checkpoints/refresh")
    cols = ["date_id", "division_id", "category_id", "total_revenue", "total_cost", "total_margin"]
    assert spark_rows(wh.store.read("sales_by_month"), cols) == spark_rows(
        queries.sales_by_month(spark, small_dir), cols)


def test_batches_are_cleansed_in_whatever_order_they_arrive(spark, small_dir):
    from ingot.plans import silver
    from ingot.specs import ENTITIES
    orders = read_bronze(spark, small_dir)["orders"]
    wh = Warehouse(spark, new_run_folder(spark, "late-orders"))
    newest = orders.orderBy(F.col("_ingested_at").desc(), F.col("_batch_id").desc()).limit(1).select("_batch_id")
    assert silver.cleanse_entity(wh.store, orders, ENTITIES["orders"], clock(), newest).batches == 1
    assert silver.cleanse_entity(wh.store, orders, ENTITIES["orders"], clock()).batches > 0
    assert spark_rows(queries.gold.read_silver(wh.store, "orders")) == spark_rows(
        queries.silver_orders(spark, small_dir))


VERSION = ["customer_id", "company_name", "contact_name", "division_id", "city", "country", "valid_from", "valid_to",
           "is_current"]


def _customers(wh):
    return queries.gold.read_dim(wh.store, "dim_customers")


def test_dimension_run_killed_before_its_log_can_be_repeated(spark, small_dir, monkeypatch):
    bronze = read_bronze(spark, small_dir)
    wh = Warehouse(spark, new_run_folder(spark, "killed"))
    wh.cleanse(bronze, clock(), ["customers"])
    append, written = wh.store.append, []

    def killed(name, df, partition_by=None):
        written.append(name)
        if len(written) == 2:  # the load numbers are written, the versions too, the loads aren't marked as applied
            raise KeyboardInterrupt
        append(name, df, partition_by)

    monkeypatch.setattr(wh.store, "append", killed)
    with pytest.raises(KeyboardInterrupt):
        wh.version_dimensions(bronze, clock(), ["dim_customers"])
    monkeypatch.undo()
    before = _customers(wh)
    assert before.count() > 0
    before = spark_rows(before)
    wh.version_dimensions(bronze, clock(), ["dim_customers"])
    after = _customers(wh)
    assert spark_rows(after) == before
    assert after.select("customer_sk").distinct().count() == after.count()
    assert spark_rows(after, VERSION) == spark_rows(queries.dim_customers(spark, small_dir), VERSION)


def test_dimension_is_the_same_when_batches_arrive_newest_first(spark, small_dir):
    bronze = read_bronze(spark, small_dir)
    wh = Warehouse(spark, new_run_folder(spark, "newest-first"))
    batches = bronze["customers"].groupBy("_batch_id").agg(F.max("_ingested_at").alias("at")).orderBy(F.col("at").desc()).collect()
    totals = {"new_keys": 0, "expired": 0, "new_versions": 0}
    for batch in batches:
        only = spark.createDataFrame([(batch["_batch_id"],)], "_batch_id string")
        wh.cleanse(bronze, clock(), ["customers"], only)
        report = wh.version_dimensions(bronze, clock(), ["dim_customers"], only)["dim_customers"]
        totals = {k: n + report[k] for k, n in totals.items()}
    dim = _customers(wh)
    assert spark_rows(dim, VERSION) == spark_rows(queries.dim_customers(spark, small_dir), VERSION)
    assert dim.select("customer_sk").distinct().count() == dim.count()
    assert totals == {"new_keys": dim.select("customer_id").distinct().count(), "expired": dim.filter("not is_current").count(),
                      "new_versions": dim.filter("not is_current").count()}


def test_queries_take_in_batches_that_arrived_since(spark, small_dir, tmp_path):
    from ingot.specs import ENTITIES
    for e in ENTITIES.values():
        table = spark.read.parquet(f"{small_dir}/{e.bronze_table}.parquet")
        if e.name == "orders":
            first = table.agg(F.min("_ingested_at")).first()[0]
            late, table = table.filter(F.col("_ingested_at") > F.lit(first)), table.filter(F.col("_ingested_at") <= F.lit(first))
        table.write.parquet(str(tmp_path / f"{e.bronze_table}.parquet"))
    before = queries.silver_orders(spark, str(tmp_path)).count()
    late.write.mode("append").parquet(str(tmp_path / "bronze_orders.parquet"))
    after = queries.silver_orders(spark, str(tmp_path))
    assert after.count() > before
    assert spark_rows(after) == spark_rows(queries.silver_orders(spark, small_dir))


def test_a_load_needs_no_bronze_rows_of_earlier_loads(spark, small_dir, monkeypatch):
    from ingot.sources import store as stores
    monkeypatch.setattr(stores, "ROWS_PER_BUCKET", 20)
    bronze = read_bronze(spark, small_dir)
    wh = Warehouse(spark, new_run_folder(spark, "own-rows-only"))
    middle = F.lit(queries._middle_cutoff(bronze["customers"]))
    for own in (F.col("_ingested_at") <= middle, F.col("_ingested_at") > middle):
        rows = {"customers": bronze["customers"].filter(own)}
        wh.cleanse(rows, clock(), ["customers"])
        wh.version_dimensions(rows, clock(), ["dim_customers"])
    assert len(wh.store.parts("dim_customers")) > 1
    assert spark_rows(_customers(wh), VERSION) == spark_rows(queries.dim_customers(spark, small_dir), VERSION)
