"""How reported revenue changed with every delivery."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.dates import month_key
from ..operators.cleanse import accepted_rows, classify
from ..operators.dedup import latest_per_key
from ..specs import ENTITIES
from .gold import line_measures


def _versions(bronze: DataFrame, name: str) -> DataFrame:
    """Every state that a cleansed row has had: from one load that sent the key to the next that did."""
    keys = list(ENTITIES[name].keys)
    rows = latest_per_key(accepted_rows(classify(bronze, ENTITIES[name])), [*keys, "_ingested_at", "_batch_id"], [F.col("_row_no").desc()])
    rows = rows.withColumn("since", F.struct("_ingested_at", "_batch_id"))
    return rows.withColumn("until", F.lead("since").over(Window.partitionBy(*keys).orderBy("since")))


def revenue_restatements(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Each month's revenue before and after every load of ``bronze_orders`` and ``bronze_order_details`` that changed it.

    A line counts while both it and its order have a cleansed row.  Each such stretch adds its revenue to the order's month
    at the load that begins it and takes it away at the load that ends it, so a month's revenue after a load is the sum of
    all changes so far.  History is read once, and no load's state is ever built as a whole.
    """
    revenue = line_measures(F.col("quantity"), F.col("unit_price"), F.lit(None).cast("decimal(10,4)"), F.col("discount"))[0]
    heads = _versions(orders, "orders").select("order_id", month_key(F.col("order_date")).alias("date_id"), F.col("since").alias("o_since"), F.col("until").alias("o_until"))
    sold = _versions(lines, "order_details").select("order_id", revenue, "since", "until").where("revenue IS NOT NULL")
    both = sold.join(heads, "order_id").select("date_id", "revenue", F.greatest("since", "o_since").alias("since"), F.least("until", "o_until").alias("until"))
    both = both.where("until IS NULL OR since < until")
    change = lambda load, sign: F.struct(F.col(load).alias("load"), (F.col("revenue") * sign).cast("decimal(13,2)").alias("amount"), F.lit(sign).alias("lines"))
    changes = both.select("date_id", F.inline(F.array(change("since", 1), change("until", -1)))).where("load IS NOT NULL")
    changes = changes.groupBy("date_id", "load").agg(F.sum("amount").alias("amount"), F.sum("lines").alias("lines"))
    so_far = Window.partitionBy("date_id").orderBy("load").rowsBetween(Window.unboundedPreceding, 0)
    sums = changes.select("date_id", "load", "amount", "lines", F.sum("amount").over(so_far).alias("total"), F.sum("lines").over(so_far).alias("n"))
    sums = sums.select(F.col("load._batch_id").alias("batch_id"), F.col("load._ingested_at").alias("ingested_at"), "date_id",
                       F.when(F.col("n") > F.col("lines"), F.col("total") - F.col("amount")).cast("decimal(22,2)").alias("revenue_before"),
                       F.when(F.col("n") > 0, F.col("total")).cast("decimal(22,2)").alias("revenue_after"))
    return sums.where("NOT revenue_before <=> revenue_after").withColumn("restated", F.col("revenue_before").isNotNull())
