"""Tables in buckets: a small change leaves most files where they are and gives the same rows as a full load."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from compare import spark_rows
from ingot.plans import gold
from ingot.plans.warehouse import Warehouse
from ingot.session import new_run_folder
from ingot.sources import store as stores
from ingot.sources.tables import read_bronze

SCHEMA = "order_id int, v string"


def _latest(stored, new):
    return new.unionByName(stored.join(new, "order_id", "left_anti"))


def test_bucket_names(spark):
    number = F.pmod(F.hash("id"), F.lit(4096))
    name = stores.bucket_of(["id"], 4096)
    assert "format_string" not in str(name)  # slow for tables of many rows
    assert spark.range(20_000).filter(name != F.format_string("%05d-of-04096", number)).isEmpty()


def test_update_writes_only_touched_buckets(spark, monkeypatch):
    monkeypatch.setattr(stores, "ROWS_PER_BUCKET", 100)
    store = stores.Store(spark, new_run_folder(spark, "buckets"))
    rows = lambda ids, v: spark.createDataFrame([(i, v) for i in ids], SCHEMA)
    schema = rows([1], "").schema
    store.update("t", schema, ["order_id"], rows(range(800), "old"), 800, _latest)
    before = store.parts("t")
    assert len(before) == 8
    assert len(store.update("t", schema, ["order_id"], rows([5], "new"), 1, _latest)) == 1
    after = store.parts("t")
    assert sum(before[b] != after[b] for b in before) == 1
    assert {r.order_id: r.v for r in store.read("t").collect()} == {i: "new" if i == 5 else "old" for i in range(800)}
    assert store.read("t", at=1).where("v = 'new'").isEmpty()
    assert store.update("t", schema, ["order_id"], rows([], "none").limit(0), 0, _latest) == []
    store.update("t", schema, ["order_id"], rows(range(800, 6000), "more"), 5200, _latest)
    assert len(store.parts("t")) == 64 and store.read("t").count() == 6000


@pytest.fixture
def small_buckets(monkeypatch):
    monkeypatch.setattr(stores, "ROWS_PER_BUCKET", 50)


def _changed(store, table, before):
    return {b for b, folder in store.parts(table).items() if before.get(b) != folder}


def test_one_changed_order_rewrites_one_bucket_and_facts_equal_a_full_load(spark, small_dir, small_buckets):
    bronze = read_bronze(spark, small_dir)
    wh = Warehouse(spark, new_run_folder(spark, "one-order"))
    wh.refresh(bronze)
    before = {t: wh.store.parts(t) for t in ("silver_orders", "silver_shipments", "fact_orders", "fact_order_lines")}
    assert len(before["fact_orders"]) > 4
    # A made-up batch: one known order sent again with another freight.
    late = bronze["orders"].where("OrderID rlike '^[0-9]+$' and CustomerID rlike '^[0-9]+$' and Freight is not null").limit(1).select(
        *[c for c in bronze["orders"].columns if not c.startswith("_") and c != "Freight"], F.lit("77.5").alias("Freight"),
        F.lit("again.xlsx").alias("_source_file"), F.lit(2).cast("bigint").alias("_row_no"),
        F.lit(dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)).alias("_ingested_at"), F.lit("again").alias("_batch_id"))
    bronze["orders"] = bronze["orders"].unionByName(late)
    report = wh.refresh(bronze)
    assert [len(_changed(wh.store, t, parts)) for t, parts in before.items()] == [1, 0, 1, 0]
    assert report.facts["fact_orders"]["updated"] == 1 and report.facts["fact_order_lines"]["source_rows"] == 0
    assert gold.read_fact(wh.store, "fact_orders").where("freight = 77.5").count() >= 1
    _equals_full_load(wh)


def _equals_full_load(wh):
    for name in gold.FACTS:
        assert spark_rows(gold.read_fact(wh.store, name)) == spark_rows(gold.FACT_SOURCES[name](wh.store)), name


def test_facts_follow_their_dimensions_batch_by_batch(spark, small_dir, small_buckets):
    bronze = read_bronze(spark, small_dir)
    wh = Warehouse(spark, new_run_folder(spark, "newest-first"))
    batches = bronze["orders"].groupBy("_batch_id").agg(F.max("_ingested_at").alias("at")).orderBy(F.desc("at")).collect()
    for batch in batches:
        wh.refresh(bronze, only_batches=spark.createDataFrame([(batch["_batch_id"],)], "_batch_id string"))
        _equals_full_load(wh)
