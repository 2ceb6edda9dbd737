"""Cleansing one entity: missing values, cast failures, copies and ties (on made-up order rows)."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from ingot.operators.cleanse import CAST_FAILURE, MISSING_VALUE, classify, quarantine_records, raw_if_rejected
from ingot.plans import silver
from ingot.plans.silver import QUARANTINE, candidates, cleanse_entity, merge_latest, read_quarantine, stored_schema
from ingot.queries import Stopped, StoppingStore
from ingot.session import new_run_folder
from ingot.sources.store import Store
from ingot.specs import ENTITIES

T1 = dt.datetime(2024, 1, 1)
T2 = dt.datetime(2024, 2, 1)
SCHEMA = ("OrderID string, OrderDate string, CustomerID string, EmployeeID string, ShipperID string, "
          "Freight string, _source_file string, _row_no bigint, _ingested_at timestamp, _batch_id string")


def _orders(spark):
    rows = [
        ("1", "2023-01-05", "10", "1", "2", "3.5", "a.xlsx", 2, T1, "b1"),
        ("2", "2023-01-06", "11", "1", "2", "free", "a.xlsx", 3, T1, "b1"),      # optional cast failure -> NULL
        ("3", "2023-01-07", None, "1", "2", "1.0", "a.xlsx", 4, T1, "b1"),       # missing customer
        ("4", "not a date", "12", "1", "2", "1.0", "a.xlsx", 5, T1, "b1"),       # cast failure
        ("5", "2023-01-08", "13", "1", "2.0", "1.0", "a.xlsx", 6, T1, "b1"),     # '2.0' is 2
        ("5", "2023-01-08", "13", "1", "2.0", "1.0", "a.xlsx", 7, T1, "b1"),     # exact copy, later row
        ("1", "2023-01-05", "10", "1", "2", "4.5", "b.xlsx", 2, T2, "b2"),       # newer batch wins
        ("2", "", "11", "1", "2", "2.0", "b.xlsx", 3, T2, "b2"),                  # blank date: cast failure
        ("6", "2023-01-09", "14", "", "2", "1.0", "b.xlsx", 4, T2, "b2"),         # blank employee: cast failure
    ]
    return spark.createDataFrame(rows, SCHEMA)


def test_the_batch_list_takes_one_partition(spark, monkeypatch):
    """However many partitions a shuffle has: otherwise every use of the list would run a task for each."""
    seen, keep_keys = [], silver.keep_keys
    monkeypatch.setattr(silver, "keep_keys", lambda rows, keys, *a, **k: seen.append(keys.rdd.getNumPartitions()) or keep_keys(rows, keys, *a, **k))
    store = Store(spark, new_run_folder(spark, "one-partition"))
    assert cleanse_entity(store, _orders(spark), ENTITIES["orders"], F.lit(T2)).batches == 2
    assert seen and set(seen) == {1}


def test_only_rejected_rows_keep_their_text(spark):
    e = ENTITIES["orders"]
    c = classify(_orders(spark), e)
    kept = raw_if_rejected(c, e)
    assert kept.where("_error_type is null and _raw_order_id is not null").isEmpty()
    assert sorted(quarantine_records(kept, e, F.lit(T2)).collect()) == sorted(quarantine_records(c, e, F.lit(T2)).collect())


def test_classification_and_winners(spark):
    e = ENTITIES["orders"]
    c = classify(_orders(spark), e)
    status = {(r["_batch_id"], r["_row_no"]): (r["_error_type"], r["_missing_columns"]) for r in c.collect()}
    assert status[("b1", 4)] == (MISSING_VALUE, ["customer_id"])
    assert status[("b1", 5)] == (CAST_FAILURE, ["order_date"])
    assert status[("b2", 3)] == (CAST_FAILURE, ["order_date"])
    assert status[("b2", 4)] == (CAST_FAILURE, ["employee_id"])
    assert status[("b1", 3)] == (None, None)
    empty = spark.createDataFrame([], stored_schema(e))
    w = {r["order_id"]: r for r in merge_latest(empty, candidates(c, e), e).collect()}
    assert sorted(w) == [1, 2, 5]
    assert str(w[1]["freight"]) == "4.50" and w[1]["_batch_id"] == "b2"
    assert w[2]["freight"] is None and w[2]["_batch_id"] == "b1"  # rejected newer row never displaces
    assert w[5]["_row_no"] == 7 and w[5]["shipper_id"] == 2


def test_quarantine_payload(spark):
    e = ENTITIES["orders"]
    q = quarantine_records(classify(_orders(spark), e), e, F.current_timestamp())
    assert q.count() == 4
    row = q.filter("row_no = 4").first()
    assert row["error_type"] == MISSING_VALUE and '"_source_file":"a.xlsx"' in row["raw_data"]


def test_a_batch_adds_one_quarantine_file_however_its_rows_are_spread(spark):
    store = Store(spark, new_run_folder(spark, "quarantine"))
    rows = spark.createDataFrame([(str(i), "no date", "10", "1", "2", "1.0", "a.xlsx", i, T1, f"b{i % 3}") for i in range(2, 62)], SCHEMA)
    cleanse_entity(store, rows.repartition(4), ENTITIES["orders"], F.current_timestamp())
    rejected = spark.read.parquet(store.path(QUARANTINE))
    assert rejected.count() == 60
    assert len(rejected.inputFiles()) == 1  # nor do more batches add files


def test_a_repeated_run_replaces_what_a_stopped_one_rejected(spark):
    store = Store(spark, new_run_folder(spark, "quarantine"))
    with pytest.raises(Stopped):  # before the ledger is written
        cleanse_entity(StoppingStore(spark, store.root, 0), _orders(spark).filter("_batch_id = 'b1'"), ENTITIES["orders"], F.current_timestamp())
    assert read_quarantine(store).count() == 2
    cleanse_entity(store, _orders(spark), ENTITIES["orders"], F.current_timestamp())
    found = {(r["table_name"], r["batch_id"], r["row_no"]) for r in read_quarantine(store).collect()}
    assert found == {("orders", "b1", 4), ("orders", "b1", 5), ("orders", "b2", 3), ("orders", "b2", 4)}
    assert read_quarantine(store).count() == 4
