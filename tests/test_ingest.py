"""Workbooks are loaded once each, whatever happened to the run before."""

import os

import pytest
from pyspark.sql import functions as F

from compare import spark_rows
from ingot import queries
from ingot.plans.bronze import FILE_LEDGER, AllFilesFailed, ingest_workbooks, read_ingested_bronze
from ingot.plans.warehouse import Warehouse, clock
from ingot.session import new_run_folder
from ingot.sources.store import Store
from ingot.specs import ENTITIES


@pytest.fixture(scope="module")
def files(spark, small_dir):
    path = os.path.join(small_dir, "landed_workbooks.parquet")
    if not os.path.exists(path):
        pytest.skip("the extract has no workbooks")
    return spark.read.parquet(path)


def _orders(spark, store):
    return read_ingested_bronze(spark, store)["orders"]


def test_killed_ingest_can_be_repeated_and_a_resent_workbook_loads(spark, files, monkeypatch):
    store = Store(spark, new_run_folder(spark, "killed-ingest"))
    append = store.append

    def killed(name, *args):
        raise KeyboardInterrupt if name == FILE_LEDGER else AssertionError(name)

    monkeypatch.setattr(store, "append", killed)
    with pytest.raises(KeyboardInterrupt):
        ingest_workbooks(spark, store, files, clock())
    monkeypatch.setattr(store, "append", append)
    cols = ["_batch_id", "_row_no", "OrderID"]
    assert _orders(spark, store).isEmpty()
    ledger = ingest_workbooks(spark, store, files, clock())
    before = spark_rows(_orders(spark, store), cols)
    unbroken = Store(spark, new_run_folder(spark, "unbroken-ingest"))
    ingest_workbooks(spark, unbroken, files, clock())
    assert before and spark_rows(_orders(spark, unbroken), cols) == before
    assert ingest_workbooks(spark, store, files, clock()).count() == 0
    # The same name again with a new id, as a corrected workbook has.
    sent = ledger.filter("outcome = 'processed'").limit(1).select("file_id")
    again = files.join(sent, "file_id", "left_semi").withColumn("file_id", F.col("file_id") + 1_000_000).withColumn("landed_at", F.expr("landed_at + interval 1 day"))
    ingest_workbooks(spark, store, again, clock())
    assert _orders(spark, store).select("_batch_id").distinct().count() == len({r[0] for r in before}) + 1


def test_run_in_which_every_file_fails_raises_after_recording_it(spark, files):
    store = Store(spark, new_run_folder(spark, "failed-ingest"))
    broken = files.filter("folder = 'landing' and file_name like '%.xlsx'").limit(2).withColumn("content", F.lit(b"made up: not a workbook"))
    with pytest.raises(AllFilesFailed):
        ingest_workbooks(spark, store, broken, clock())
    assert spark.read.parquet(store.path(FILE_LEDGER)).filter("outcome = 'failed'").count() == 2


def test_workbooks_reach_the_marts(spark, files):
    wh = Warehouse(spark, new_run_folder(spark, "workbooks-to-marts"))
    report = wh.refresh(wh.load_workbooks(files, clock()))
    assert report.marts_rebuilt and wh.store.read("sales_by_month").count() > 0
    assert not wh.refresh(wh.load_workbooks(files, clock())).marts_rebuilt


def test_load_stopped_anywhere_ends_like_an_unbroken_one(spark, small_dir, files):
    unbroken = spark_rows(queries.bronze_ingest_resume(spark, small_dir, writes=99))
    assert {row[1] for row in unbroken} == set(ENTITIES) and len(unbroken) == sum(unbroken.values())
    # Every data row of a sheet is in Bronze once, and a batch with rows is in the ledger once.
    assert all(ledger_rows == min(1, bronze_rows) for _, _, bronze_rows, ledger_rows in unbroken)
    for writes in (5, 10):
        assert spark_rows(queries.bronze_ingest_resume(spark, small_dir, writes)) == unbroken


def test_nothing_of_a_half_loaded_file_is_cleansed(spark, files):
    wh = Warehouse(spark, new_run_folder(spark, "half-loaded"))
    with pytest.raises(queries.Stopped):
        ingest_workbooks(spark, queries.StoppingStore(spark, wh.root, 6), files, clock())
    assert wh.store._children(wh.store.path("bronze/bronze_customers"))
    assert not any(wh.cleanse(read_ingested_bronze(spark, wh.store), clock()).values())
