"""Duplicate customers and the demand forecast."""

import datetime as dt
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from compare import spark_rows
from ingot import queries
from ingot.operators.duplicates import connected_groups, duplicate_groups
from ingot.plans import gold
from ingot.plans.forecast import product_demand_forecast


def _one_edit(a: str, b: str) -> bool:
    a, b = sorted((a, b), key=len)
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) <= 1
    return any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def test_duplicates_equal_brute_force(spark):
    # Made-up customer names: spelling differences, chains, repeated letters, and names with nothing in them.
    names = ["Acme Ltd", "ACME  ltd", "Acme Ltd.", "Acne Ltd.", "Acne Lt", "aab", "ab", "aabb", "x", "y", "", "  ", None, "\U0001f600a", "\U0001f600b", "ba", "Other & Sons"]
    rows = [(i, n, c) for i, (n, c) in enumerate(((n, c) for c in ("DE", " d e", "FR", None, "") for n in names), 1)]
    clean = lambda t: "".join((t or "").lower().split())
    group = {i: i for i, *_ in rows}
    for (i, a, c), (j, b, d) in combinations(rows, 2):
        if clean(a) and clean(b) and clean(c) and clean(c) == clean(d) and _one_edit(clean(a), clean(b)):
            low, high = sorted((group[i], group[j]))
            group = {k: low if g == high else g for k, g in group.items()}
    sizes = {g: list(group.values()).count(g) for g in group.values()}
    frame = spark.createDataFrame(rows, "id int, name string, country string")
    found = duplicate_groups(frame, "id", "name", "country").collect()
    assert sorted(map(tuple, found)) == sorted((i, g, sizes[g]) for i, g in group.items() if sizes[g] > 1)
    assert duplicate_groups(frame.limit(0), "id", "name", "country").count() == 0


def test_groups_reach_over_long_chains(spark):
    order = [(i * 37) % 101 for i in range(101)]
    links = spark.createDataFrame([*zip(order, order[1:]), (200, 201)], "a int, b int")
    assert {tuple(r) for r in connected_groups(links).collect()} == {(i, 0) for i in range(101)} | {(200, 200), (201, 200)}


@pytest.mark.parametrize("start", [dt.date(2024, 4, 1), dt.date(2024, 7, 1), dt.date(2024, 10, 1)])
def test_forecast_beats_last_year_and_reads_no_later_orders(spark, odd_dir, start):
    store = queries.warehouse(spark, odd_dir).store
    orders, lines = (gold.read_silver(store, e).cache() for e in ("orders", "order_details"))
    found = product_demand_forecast(orders, lines, start)
    months = lambda n: F.add_months(F.lit(start), n)
    sold = lambda low, high: {r.product_id: r.n for r in lines.join(orders, "order_id").where((F.col("order_date") >= low) & (F.col("order_date") < high))
                              .groupBy("product_id").agg(F.sum("quantity").alias("n")).collect()}
    real, before = sold(F.lit(start), months(3)), sold(months(-12), months(-9))
    rows = found.collect()
    assert all(r.last_year_quantity == before.get(r.product_id, 0) for r in rows) and {r.product_id for r in rows} == set(sold(F.lit("1900-01-01"), F.lit(start)))
    off = lambda column: sum(abs(r[column] - real.get(r.product_id, 0)) for r in rows)
    assert off("forecast_quantity") <= 0.9 * off("last_year_quantity")
    early = orders.where(F.col("order_date") < F.lit(start))
    assert spark_rows(product_demand_forecast(early, lines, start)) == spark_rows(found)


def test_forecast_with_little_history(spark):
    # Made-up orders: three months of one product.
    orders = spark.createDataFrame([(i, dt.date(2024, i, 5)) for i in (1, 2, 3)], "order_id int, order_date date")
    lines = spark.createDataFrame([(i, 7, 10) for i in (1, 2, 3)], "order_id int, product_id int, quantity int")
    assert [tuple(r) for r in product_demand_forecast(orders, lines, dt.date(2024, 4, 1)).collect()] == [(7, 30.0, 0)]
    assert product_demand_forecast(orders, lines, dt.date(2024, 1, 1)).collect() == []
