"""What operators of the warehouse rely on: lasting views, and a true account of loads and waiting batches."""

import pytest
from pyspark.sql import functions as F

from compare import spark_rows
from ingot import queries
from ingot.plans import loads, published
from ingot.sources.tables import read_bronze
from ingot.specs import ENTITIES


def test_published_views_equal_the_queries_of_their_names(spark, small_dir):
    listed = {r["view_name"]: r for r in queries.published_views(spark, small_dir, database="sales_test").collect()}
    assert set(listed) == set(published.VIEWS) and all(r["comment"] for r in listed.values())
    other = spark.newSession()
    for name, row in listed.items():
        expected = getattr(queries, name)(spark, small_dir)
        columns = [c for c in expected.columns if not c.endswith("_sk")]
        found = other.table(f"sales_test.{name}")
        assert found.columns == expected.columns
        assert spark_rows(found, columns) == spark_rows(expected, columns), name
        assert (row["row_count"], row["latest_date_id"]) == tuple(expected.agg(F.count(F.lit(1)), F.max("date_id")).first())


@pytest.mark.parametrize("x, y, expected", [("1", "3", "33.33"), ("-1", "8", "-12.50"), ("0.005", "1", "1.00"), ("2", "3", "66.67"),
                                            ("1", "0", None), ("NULL", "3", None), ("-2", "-3", "66.67"), ("1", "-800", "-0.13")])
def test_percentages_in_views_round_half_up_once(spark, x, y, expected):
    row = spark.sql(f"SELECT {published._pct('x', 'y')} AS p FROM (SELECT CAST({x} AS DECIMAL(24,2)) AS x, CAST({y} AS DECIMAL(24,2)) AS y)").first()
    assert (row["p"] if row["p"] is None else str(row["p"])) == expected


def test_freshness_tells_loads_and_waiting_batches(spark, small_dir):
    found = {r["table_name"]: r for r in queries.warehouse_freshness(spark, small_dir).collect()}
    assert set(found) == set(loads.SOURCES)
    bronze = read_bronze(spark, small_dir)
    for table, entities in loads.SOURCES.items():
        batches = {(r[0], r[1].isoformat()) for e in entities for r in bronze[e].select("_batch_id", "_ingested_at").distinct().collect()}
        taken = [at for _, at in batches if at < "2024-01-01"]
        row = found[table]
        assert row["waiting_batches"] == len({b for b, at in batches if at >= "2024-01-01"}), table
        assert (row["data_until"] and row["data_until"].isoformat()) == max(taken, default=None), table
        if table.startswith("silver_"):
            assert row["refresh_no"] == (None if not taken else 2 if max(taken) >= "2023-01-01" else 1), table
        if row["refresh_no"] == 1:
            assert row["inserted"] == row["total_rows"] and row["updated"] == 0


def test_second_load_counts_new_and_known_keys_apart(spark, small_dir):
    found = {r["table_name"]: r for r in queries.warehouse_freshness(spark, small_dir).collect()}
    orders = read_bronze(spark, small_dir)["orders"]
    from ingot.operators.cleanse import accepted_rows, classify
    accepted = accepted_rows(classify(orders, ENTITIES["orders"]))
    keys = lambda condition: {r[0] for r in accepted.filter(condition).select("order_id").collect()}
    first, second = keys("_ingested_at < '2023-01-01'"), keys("_ingested_at >= '2023-01-01' and _ingested_at < '2024-01-01'")
    row = found["silver_orders"]
    assert (row["inserted"], row["updated"], row["total_rows"]) == (len(second - first), len(second & first), len(first | second))
