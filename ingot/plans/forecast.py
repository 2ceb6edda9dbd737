"""Demand for products in coming months."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# How much a month counts against the month after it when a product's share of all sales is estimated.
DECAY = 0.97


def product_demand_forecast(orders: DataFrame, lines: DataFrame, start: dt.date, months: int = 3, decay: float = DECAY) -> DataFrame:
    """Units of each product expected to be ordered in the ``months`` months from ``start``, a month's first day, on.

    Single products sell too unevenly to carry a season or a trend of their own.  So all products together give the total,
    as the mean of two estimates: the units of the same months a year earlier, times the growth of the last twelve months
    over the twelve before, and the units of the latest months.  With less than two years of history, only the second is
    used.  Each product gets its share of past sales, in which recent months count more.  Only orders before ``start`` are
    read.
    ``last_year_quantity`` has the product's own units of the same months a year earlier.
    """
    first = F.lit(start)
    dated = lines.select("order_id", "product_id", "quantity").join(orders.where(F.col("order_date") < first).select("order_id", "order_date"), "order_id")
    age = (F.year(first) - F.year("order_date")) * 12 + F.month(first) - F.month("order_date")  # 1 for the month before
    units = dated.groupBy("product_id", age.alias("age")).agg(F.sum("quantity").alias("units"))
    within = lambda low, high: F.coalesce(F.sum(F.when(F.col("age").between(low, high), F.col("units"))), F.lit(0))
    products = units.groupBy("product_id").agg(
        F.greatest(F.sum(F.col("units") * F.pow(F.lit(decay), F.col("age") - 1)), F.lit(0.0)).alias("weight"),
        within(13 - months, 12).alias("last_year_quantity"), within(1, 12).alias("recent"), within(13, 24).alias("earlier"),
        within(1, months).alias("latest"), F.max("age").alias("oldest"))
    total = products.agg(*[F.sum(c).alias(c) for c in ("weight", "last_year_quantity", "recent", "earlier", "latest")], F.max("oldest").alias("oldest")).first()
    expected = max(total["latest"], 0) * months / min(months, total["oldest"]) if total["weight"] else 0.0
    if total["weight"] and total["last_year_quantity"] > 0 and total["earlier"] > 0:
        expected = (expected + total["last_year_quantity"] * max(total["recent"], 0) / total["earlier"]) / 2
    share = F.col("weight") / (total["weight"] or 1.0)
    return products.select("product_id", (share * expected).alias("forecast_quantity"), F.col("last_year_quantity").cast("bigint"))
