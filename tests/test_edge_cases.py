"""Hand-made edge cases: a fully rejected batch, a month without sales, a dimension with planted defects."""

import datetime as dt
from decimal import Decimal

from ingot.plans import checks, marts, silver
from ingot.plans.gold import dim_schema
from ingot.plans.warehouse import clock
from ingot.session import new_run_folder
from ingot.sources.store import Store
from ingot.specs import ENTITIES

SCHEMA = ("ShipperID string, CompanyName string, _source_file string, _row_no bigint, _ingested_at timestamp, "
          "_batch_id string")


def test_fully_rejected_batch_gets_a_ledger_row_with_nothing_merged(spark):
    # Made-up shipper rows: the second batch lacks every key.
    rows = [("1", "Alpha", "a.xlsx", 2, dt.datetime(2024, 1, 1), "b1"),
            (None, "Beta", "b.xlsx", 2, dt.datetime(2024, 2, 1), "b2"),
            (None, "Gamma", "b.xlsx", 3, dt.datetime(2024, 2, 1), "b2")]
    store = Store(spark, new_run_folder(spark, "rejected"))
    silver.cleanse_entity(store, spark.createDataFrame(rows, SCHEMA), ENTITIES["shippers"], clock())
    ledger = {r["batch_id"]: r for r in store.read_log(silver.LEDGER, silver.LEDGER_SCHEMA).collect()}
    assert ledger["b2"]["rows_merged"] == 0 and ledger["b2"]["missing_value"] == 2
    assert ledger["b1"]["rows_merged"] == 1
    funnel = silver.funnel(store, ["shippers"]).first()
    assert (funnel["input_rows"], funnel["missing_value"], funnel["merged"], funnel["unbalanced"]) == (3, 2, 1, 0)


def test_missing_month_has_no_prior_year_and_later_months_line_up(spark):
    sbm = spark.createDataFrame(
        [(20210101, 1, Decimal("10.00")), (20210201, 1, Decimal("20.00")), (20210401, 1, Decimal("40.00")),
         (20220101, 1, Decimal("11.00")), (20220301, 1, Decimal("33.00")), (20220401, 1, Decimal("44.00"))],
        "date_id int, customer_sk bigint, total_revenue decimal(14,2)")
    yoy = {r["date_id"]: r for r in marts.sales_yoy(sbm).collect()}
    assert yoy[20220301]["last_year_revenue"] is None and yoy[20220301]["yoy_pct_change"] is None
    assert yoy[20220401]["last_year_revenue"] == Decimal("40.00")
    assert yoy[20220401]["yoy_pct_change"] == Decimal("10.00")
    assert yoy[20220101]["yoy_pct_change"] == Decimal("10.00")


def test_each_dimension_check_counts_its_planted_row(spark):
    t = dt.datetime
    rows = [
        (1, 10, "A", t(2024, 1, 1), t(2024, 2, 1), False),
        (2, 10, "B", t(2024, 2, 1), None, True),
        (2, 11, "C", t(2024, 1, 1), None, True),       # surrogate key used twice
        (3, 12, "D", t(2024, 1, 1), None, True),
        (4, 12, "E", t(2024, 2, 1), None, True),        # two current versions of key 12
        (5, 13, "F", t(2024, 1, 1), None, False),       # expired without an end
        (6, 14, "G", t(2024, 1, 1), t(2024, 2, 1), True),  # current with an end
        (7, 15, "H", t(2024, 3, 1), t(2024, 2, 1), False),  # ends before it starts
    ]
    store = Store(spark, new_run_folder(spark, "broken-dim"))
    store.replace("dim_shippers", spark.createDataFrame(rows, dim_schema("dim_shippers")))
    found = {r["check"]: r["violations"] for r in checks._dimension_checks(store, "dim_shippers").collect()}
    assert found == {"sk_unique": 1, "single_current": 1, "expired_without_end": 1, "current_with_end": 1,
                     "invalid_validity": 1}
    days = spark.createDataFrame([(dt.date(2024, 1, 1),), (dt.date(2024, 1, 2),), (dt.date(2024, 1, 5),)],
                                 "full_date date")
    assert checks.calendar_gaps(days).first()["violations"] == 1
