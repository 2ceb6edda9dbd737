"""Facts from a user's own query, changing sheet layouts, rejected rows that come again, and streams over split files."""

import datetime as dt
from collections import Counter
from dataclasses import replace
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from compare import spark_rows
from ingot import queries
from ingot.operators import routing
from ingot.plans import bronze as bronze_plans
from ingot.plans import gold, marts, silver
from ingot.plans.warehouse import Warehouse, clock
from ingot.session import new_run_folder
from ingot.sources.store import Store
from ingot.sources.tables import read_table
from ingot.specs import ENTITIES


def test_a_fact_needs_only_its_definition(spark, small_dir):
    store = queries.warehouse(spark, small_dir).store
    fact = replace(gold.EMPLOYEE_SALES, name="fact_by_city", grain=("city",), columns=gold.EMPLOYEE_SALES.columns[2:3] + (
        gold.SpecColumn("city", "string", False, "City"),), query="SELECT city, count(*) AS order_count, 1 AS extra FROM dim_customers GROUP BY city")
    first, second = (gold.load_defined_fact(store, fact, clock()) for _ in range(2))
    assert first["inserted"] == first["total_rows"] == second["updated"] == second["total_rows"] > 0 and not second["inserted"]
    before = spark_rows(store.read("fact_by_city"))
    assert set(store.read("fact_by_city").columns) == {"order_count", "city"}
    for query, complaint in [("SELECT city FROM dim_customers", "order_count"), ("SELECT 'x' AS city, 1 AS order_count FROM dim_customers", "repeated"),
                             ("SELECT string(NULL) AS city, 1 AS order_count", "NULL")]:
        with pytest.raises(ValueError, match=complaint):
            gold.load_defined_fact(store, replace(fact, query=query), clock())
    assert spark_rows(store.read("fact_by_city")) == before
    assert gold.latest_load(store, "fact_by_city")["updated"] == second["updated"]


def test_outcomes_come_back_when_every_file_failed(spark, small_dir):
    files = read_table(spark, small_dir, "landed_files")
    store = Store(spark, new_run_folder(spark, "all-failed"))
    no_sheets = read_table(spark, small_dir, "sheet_layouts").limit(0)
    outcomes = bronze_plans.record_file_outcomes(store, files, no_sheets, clock())
    assert {(r.outcome, r.run_status) for r in outcomes.collect()} == {("failed", "PARTIAL_FAILURE")}
    with pytest.raises(bronze_plans.AllFilesFailed):
        bronze_plans.require_a_loaded_file(outcomes)
    assert routing.scan_landing(files, store.read_log(bronze_plans.FILE_LEDGER, bronze_plans.FILE_LEDGER_SCHEMA)).isEmpty()


def test_sheets_widen_the_table_by_their_headers(spark, small_dir):
    customers = read_table(spark, small_dir, "bronze_customers")
    widened = queries.bronze_schema_widening(spark, small_dir)
    assert spark_rows(widened, customers.columns) == spark_rows(customers)
    # Made-up extract in which no customer has an e-mail address, in two layouts of three batches.
    known = [c for c in customers.columns if c not in ("Email", "Fax")]
    rows = customers.select(*known, F.lit(None).cast("string").alias("Fax"), F.lit(None).cast("string").alias("Email")).limit(30).withColumn("_batch_id", F.concat(F.lit("b"), F.col("_row_no") % 3))
    headers = [c for c in known if not c.startswith("_")]
    layouts = spark.createDataFrame([("b0", headers), ("b1", headers), ("b2", headers + ["Fax"])], "_batch_id string, headers array<string>")
    store = Store(spark, new_run_folder(spark, "layouts"))
    found = bronze_plans.append_with_widening(store, rows, layouts, "customers")
    assert "Fax" in found.columns and "Email" not in found.columns and found.count() == rows.count()


def test_a_later_valid_row_replaces_rejected_ones(spark, small_dir):
    wh, e = Warehouse(spark, new_run_folder(spark, "resolution")), ENTITIES["order_details"]
    # Made-up order lines: key, quantity and batch; the quantity "?" is rejected.
    sent = [("1", "1", "5", "a"), ("1", "1", "?", "b"), ("2", "1", "?", "a"), ("x", "1", "5", "a"), ("3", "1", "?", "a"), ("3", "1", "4", "b")]
    rows = lambda sent: spark.createDataFrame(
        [(o, n, "7", q, "2.5", None, "f", i, dt.datetime(2024, 1, ord(b) - 96, tzinfo=dt.timezone.utc), b) for i, (o, n, q, b) in enumerate(sent, 2)],
        "OrderID string, LineNo string, ProductID string, Quantity string, UnitPrice string, Discount string, _source_file string, _row_no bigint, _ingested_at timestamp, _batch_id string")
    status = lambda: {r.row_no: (r.key_values, r.status) for r in silver.quarantine_resolution(wh.store).collect()}
    silver.cleanse_entity(wh.store, rows(sent), e, clock())
    assert status() == {3: ([1, 1], "STALE"), 4: ([2, 1], "MISSING"), 5: (None, "UNIDENTIFIED"), 6: ([3, 1], "REPLACED")}
    silver.cleanse_entity(wh.store, rows(sent + [("1", "1", "9", "c"), ("2", "1", "9", "c")]), e, clock())
    assert {k: s for k, (_, s) in status().items()} == {3: "REPLACED", 4: "REPLACED", 5: "UNIDENTIFIED", 6: "REPLACED"}


def test_pairs_of_large_baskets_equal_brute_force(spark):
    # Made-up orders; the first is larger than a share, and a product is on two of its lines.
    lines = [(1, p % 40) for p in range(45)] + [(2, 3), (2, 5), (3, 5), (4, 5), (4, 39)]
    found = marts.products_bought_together(spark.createDataFrame(lines, "order_id int, product_id int"), basket_share=7).collect()
    baskets = [{p for o, p in lines if o == order} for order in (1, 2, 3, 4)]
    each, pairs = Counter(p for b in baskets for p in b), Counter(c for b in baskets for c in combinations(sorted(b), 2))
    assert {(r.product_a, r.product_b): (r.orders_together, r.orders_a, r.orders_b, r.lift) for r in found} == {
        (a, b): (n, each[a], each[b], n * 4 / (each[a] * each[b])) for (a, b), n in pairs.items()} and len(found) == len(pairs)


def test_cohorts_agree_with_customer_growth(spark, small_dir):
    cohorts = queries.customer_retention_cohorts(spark, small_dir).collect()
    growth = {r.date_id: r for r in queries.customer_growth_by_month(spark, small_dir).collect()}
    active = Counter()
    for r in cohorts:
        month = r.cohort_date_id // 10000 * 12 + r.cohort_date_id // 100 % 100 - 1 + r.months_since
        active[month // 12 * 10000 + (month % 12 + 1) * 100 + 1] += r.active_customers
        if not r.months_since:
            assert r.active_customers == r.cohort_customers == growth[r.cohort_date_id].new_customers
    assert active == {m: r.active_customers for m, r in growth.items()}


def test_an_unchanged_extract_is_not_read_again(spark, small_dir, monkeypatch):
    wh = queries.warehouse(spark, small_dir)
    monkeypatch.setattr(Warehouse, "cleanse", None)
    unread = {"orders": spark.range(1).select(F.raise_error(F.lit("Bronze was read")).alias("_batch_id"))}
    assert not wh.refresh(unread, files=queries.file_state(spark, small_dir)).had_work
