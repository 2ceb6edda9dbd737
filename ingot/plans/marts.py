"""Monthly marts and the sales views over the star schema.

``sales_by_month`` is the base mart: revenue, cost and margin per month,
customer version, division and category.  It is computed by aggregating early:
lines are first summed per order and product version, then per month,
customer and product, and only then joined to the (possibly large) customer
and product dimensions.  A customer with a third of all orders therefore
reaches the dimension join as a few hundred pre-aggregated rows, not as a third
of the line table.

All views are lazy DataFrames over the mart tables and facts; percentages are
exact decimals rounded half up.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.dates import month_key, year_before
from ..functions.ratios import safe_pct, safe_ratio
from ..operators.joins import lookup
from ..sources.store import Store
from .gold import current_rows, read_dim, read_fact

SALES_BY_MONTH = "sales_by_month"
CUSTOMER_GROWTH = "customer_growth_by_month"


def sales_by_month(lines: DataFrame, orders: DataFrame, customers: DataFrame, products: DataFrame) -> DataFrame:
    """Monthly sales per customer version, division and category.

    A sale line is a line whose order has a customer key and whose product key
    is set; only current dimension versions take part.
    """
    sold = lines.filter(F.col("product_sk").isNotNull()).select(
        "order_id", "product_sk", "revenue", "cost", "margin")
    # Orders are unique per order_id and lines per (order_id, line_no), so this is a balanced shuffle join.
    heads = orders.filter(F.col("customer_sk").isNotNull()).select(
        "order_id", "customer_sk", month_key(F.col("order_date")).alias("date_id"))
    per_product = (sold.join(heads, "order_id")
                   .groupBy("date_id", "customer_sk", "product_sk")
                   .agg(F.sum("revenue").alias("revenue"), F.sum("cost").alias("cost"),
                        F.sum("margin").alias("margin")))
    prod = current_rows(products).select("product_sk", "category_id")
    per_category = (lookup(per_product, prod, ["product_sk"], "inner")
                    .groupBy("date_id", "customer_sk", "category_id")
                    .agg(F.sum("revenue").alias("revenue"), F.sum("cost").alias("cost"),
                         F.sum("margin").alias("margin")))
    cust = current_rows(customers).select("customer_sk", "division_id")
    out = lookup(per_category, cust, ["customer_sk"], "inner")
    return out.select("date_id", "customer_sk", "division_id", "category_id",
                      F.col("revenue").cast("decimal(14,2)").alias("total_revenue"),
                      F.col("cost").cast("decimal(14,2)").alias("total_cost"),
                      F.col("margin").cast("decimal(14,2)").alias("total_margin"))


def customer_growth_by_month(sbm: DataFrame) -> DataFrame:
    """New, active and year-to-date new customers per month.

    The per-customer first month is a grouped minimum and the running total a
    window over at most twelve months per year, so no distinct count is needed.
    """
    monthly = sbm.select("date_id", "customer_sk").distinct()
    first = monthly.groupBy("customer_sk").agg(F.min("date_id").alias("first_date_id"))
    counts = (monthly.join(first, "customer_sk")
              .groupBy("date_id")
              .agg(F.count(F.lit(1)).alias("active_customers"),
                   F.count_if(F.col("date_id") == F.col("first_date_id")).alias("new_customers")))
    year = F.floor(F.col("date_id") / 10000)
    ytd = Window.partitionBy(year).orderBy("date_id").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return counts.select("date_id", F.col("new_customers").cast("bigint"),
                         F.col("active_customers").cast("bigint"),
                         F.sum("new_customers").over(ytd).cast("bigint").alias("ytd_customers"))


def customer_first_month(sbm: DataFrame) -> DataFrame:
    """Each customer's first month in the mart with that month's revenue."""
    per_month = sbm.groupBy("customer_sk", "date_id").agg(F.sum("total_revenue").alias("revenue"))
    w = Window.partitionBy("customer_sk").orderBy("date_id")
    first = per_month.withColumn("_n", F.row_number().over(w)).filter("_n = 1")
    return first.select("customer_sk", F.col("date_id").alias("first_date_id"),
                        F.col("revenue").cast("decimal(24,2)").alias("first_month_revenue"))


def customer_retention_cohorts(sbm: DataFrame) -> DataFrame:
    """How many customers of each first month still buy in every later month, and for how much.

    Rows are first summed per customer and month, so everything after that is as small as the customer list.
    """
    monthly = sbm.groupBy("customer_sk", "date_id").agg(F.sum("total_revenue").alias("revenue"))
    firsts = monthly.groupBy("customer_sk").agg(F.min("date_id").alias("cohort_date_id"))
    sizes = firsts.groupBy("cohort_date_id").agg(F.count(F.lit(1)).alias("cohort_customers"))
    active = monthly.join(firsts, "customer_sk").groupBy("cohort_date_id", "date_id").agg(
        F.count(F.lit(1)).alias("active_customers"), F.sum("revenue").cast("decimal(24,2)").alias("total_revenue"))
    months = lambda date_id: F.floor(F.col(date_id) / 10000) * 12 + F.floor(F.col(date_id) / 100) % 100
    return active.join(sizes, "cohort_date_id").select(
        "cohort_date_id", (months("date_id") - months("cohort_date_id")).cast("int").alias("months_since"), "cohort_customers",
        "active_customers", safe_pct(F.col("active_customers"), F.col("cohort_customers")).alias("retention_pct"), "total_revenue")


def shipping_lead_time_by_month(orders: DataFrame, lines: DataFrame, shipments: DataFrame) -> DataFrame:
    """How many lines of each month's orders have shipped, and after how many days, by the order's shipper.

    A shipment dated before its order is an error of the data: it is counted apart and left out of the days.
    """
    heads = orders.select("order_id", "shipper_id", "order_date", month_key(F.col("order_date")).alias("date_id"))
    shipped = shipments.select("order_id", "line_no", "shipment_date")
    found = lines.select("order_id", "line_no").join(heads, "order_id").join(shipped, ["order_id", "line_no"], "left")
    days = F.datediff("shipment_date", "order_date")
    in_order = F.when(days >= 0, days)
    return found.groupBy("date_id", "shipper_id").agg(
        F.count(F.lit(1)).alias("order_lines"), F.count("shipment_date").alias("shipped_lines"), F.count_if(days < 0).alias("dated_before_order"),
        F.avg(in_order).alias("avg_days"), F.max(in_order).alias("max_days"))


# Products of one order that a task pairs with the others.
BASKET_SHARE = 1000


def products_bought_together(lines: DataFrame, basket_share: int = BASKET_SHARE) -> DataFrame:
    """Every pair of products that share an order, how often they do, and how that compares with chance.

    An order with more than ``basket_share`` products is cut into shares.  Each share meets all products of the order in a
    task of its own, and pairs are counted there before they are shuffled.
    """
    items = lines.select("order_id", "product_id").distinct()
    n_shares = items.groupBy("order_id").agg(F.ceil(F.count(F.lit(1)) / basket_share).alias("n_shares"))
    sized = items.join(n_shares, "order_id")
    left = sized.select("order_id", F.col("product_id").alias("product_a"), F.pmod(F.xxhash64("product_id"), "n_shares").alias("share"))
    right = sized.select("order_id", F.col("product_id").alias("product_b"), F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("n_shares") - 1)).alias("share"))
    pairs = left.join(right, ["order_id", "share"]).where("product_a < product_b").groupBy("product_a", "product_b").agg(
        F.count(F.lit(1)).alias("orders_together"))
    orders = items.groupBy("product_id").agg(F.count(F.lit(1)).alias("n"))
    n_baskets = n_shares.count()
    found = lookup(lookup(pairs, orders.toDF("product_a", "orders_a"), ["product_a"]), orders.toDF("product_b", "orders_b"), ["product_b"])
    lift = F.col("orders_together").cast("double") * n_baskets / (F.col("orders_a").cast("double") * F.col("orders_b"))
    return found.select("product_a", "product_b", "orders_together", "orders_a", "orders_b", lift.alias("lift"))


def _monthly_revenue(sbm: DataFrame) -> DataFrame:
    return sbm.groupBy("date_id").agg(F.sum("total_revenue").cast("decimal(24,2)").alias("revenue"))


def sales_yoy(sbm: DataFrame) -> DataFrame:
    cur = _monthly_revenue(sbm).alias("cur")
    prev = _monthly_revenue(sbm).alias("prev")
    j = cur.join(prev, F.col("prev.date_id") == year_before(F.col("cur.date_id")), "left")
    change = (F.col("cur.revenue") - F.col("prev.revenue"))
    return j.select(F.col("cur.date_id").alias("date_id"),
                    F.col("cur.revenue").alias("current_year_revenue"),
                    F.col("prev.revenue").alias("last_year_revenue"),
                    change.cast("decimal(24,2)").alias("yoy_change"),
                    safe_pct(change, F.col("prev.revenue")).alias("yoy_pct_change"))


def _orders_by_month(orders: DataFrame) -> DataFrame:
    return orders.select("order_id", "customer_sk", "freight",
                         month_key(F.col("order_date")).alias("date_id"))


def sales_margin_tracking(sbm: DataFrame, orders: DataFrame) -> DataFrame:
    gross = sbm.groupBy("date_id").agg(
        F.sum("total_revenue").cast("decimal(24,2)").alias("total_revenue"),
        F.sum("total_cost").cast("decimal(24,2)").alias("total_cost"),
        F.sum("total_margin").cast("decimal(24,2)").alias("gross_margin"))
    freight = _orders_by_month(orders).groupBy("date_id").agg(
        F.sum("freight").cast("decimal(20,2)").alias("total_freight"))
    j = gross.join(freight, "date_id", "left")
    net = F.col("gross_margin") - F.col("total_freight")
    return j.select("date_id", "total_revenue", "total_cost", "gross_margin",
                    safe_pct(F.col("gross_margin"), F.col("total_revenue")).alias("gross_margin_pct"),
                    "total_freight", net.cast("decimal(25,2)").alias("net_margin"),
                    safe_pct(net, F.col("total_revenue")).alias("net_margin_pct"))


def sales_by_region_product_line(sbm: DataFrame) -> DataFrame:
    return sbm.groupBy("date_id", "division_id", "category_id").agg(
        F.sum("total_revenue").cast("decimal(24,2)").alias("total_revenue"),
        F.sum("total_margin").cast("decimal(24,2)").alias("total_margin"))


def sales_by_customer(sbm: DataFrame, orders: DataFrame) -> DataFrame:
    sales = sbm.groupBy("date_id", "customer_sk").agg(
        F.sum("total_revenue").cast("decimal(24,2)").alias("total_revenue"),
        F.sum("total_margin").cast("decimal(24,2)").alias("total_margin"))
    # order_id is the fact's grain, so counting rows counts distinct orders.
    counts = (_orders_by_month(orders).filter(F.col("customer_sk").isNotNull())
              .groupBy("date_id", "customer_sk").agg(F.count(F.lit(1)).cast("bigint").alias("order_count")))
    return sales.join(counts, ["date_id", "customer_sk"], "left").select(
        "date_id", "customer_sk", "total_revenue", "total_margin", "order_count")


def sales_by_product(lines: DataFrame, orders: DataFrame) -> DataFrame:
    months = orders.select("order_id", month_key(F.col("order_date")).alias("date_id"))
    sums = lines.join(months, "order_id").groupBy("date_id", "product_sk").agg(
        F.sum("revenue").alias("revenue"), F.sum("margin").alias("margin"))
    return sums.select("date_id", "product_sk",
                       F.col("revenue").cast("decimal(14,2)").alias("total_revenue"),
                       F.col("margin").cast("decimal(14,2)").alias("total_margin"),
                       safe_pct(F.col("margin"), F.col("revenue")).alias("margin_pct"))


def avg_revenue_per_transaction_customer(sbm: DataFrame, orders: DataFrame) -> DataFrame:
    sales = sbm.groupBy("date_id").agg(
        F.sum("total_revenue").cast("decimal(24,2)").alias("total_revenue"),
        F.count_distinct("customer_sk").cast("bigint").alias("total_customers"))
    counts = _orders_by_month(orders).groupBy("date_id").agg(
        F.count(F.lit(1)).cast("bigint").alias("total_orders"))
    j = sales.join(counts, "date_id", "left")
    return j.select("date_id", "total_revenue", "total_orders", "total_customers",
                    safe_ratio(F.col("total_revenue"), F.col("total_orders")).alias("avg_revenue_per_transaction"),
                    safe_ratio(F.col("total_revenue"), F.col("total_customers")).alias("avg_revenue_per_customer"))


def customer_growth_ytd_vs_lytd(growth: DataFrame) -> DataFrame:
    cur = growth.alias("cur")
    prev = growth.alias("prev")
    j = cur.join(prev, F.col("prev.date_id") == year_before(F.col("cur.date_id")), "left")
    change = F.col("cur.ytd_customers") - F.col("prev.ytd_customers")
    return j.select(F.col("cur.date_id").alias("date_id"), F.col("cur.new_customers").alias("new_customers"),
                    F.col("cur.active_customers").alias("active_customers"),
                    F.col("cur.ytd_customers").alias("ytd_customers"),
                    F.col("prev.ytd_customers").alias("lytd_customers"),
                    change.cast("bigint").alias("ytd_vs_lytd_change"),
                    safe_pct(change, F.col("prev.ytd_customers")).alias("ytd_vs_lytd_pct"))


def sales_by_country_month(sbm: DataFrame, customers: DataFrame) -> DataFrame:
    country = current_rows(customers).select("customer_sk", "country")
    j = lookup(sbm, country, ["customer_sk"], "inner")
    return j.groupBy("date_id", "country").agg(
        F.sum("total_revenue").cast("decimal(24,2)").alias("total_revenue"),
        F.sum("total_margin").cast("decimal(24,2)").alias("total_margin"),
        F.count_distinct("customer_sk").cast("bigint").alias("active_customers"))


def active_customers_approx(sbm: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct active customers per month (about 1 % error)."""
    return sbm.groupBy("date_id").agg(
        F.approx_count_distinct("customer_sk", rsd).cast("double").alias("active_customers_est"))


# ---------------------------------------------------------------------------


def rebuild_marts(store: Store) -> None:
    """Replace the two mart tables in full from the current facts and dimensions."""
    sbm = sales_by_month(read_fact(store, "fact_order_lines"), read_fact(store, "fact_orders"),
                         read_dim(store, "dim_customers"), read_dim(store, "dim_products"))
    store.replace(SALES_BY_MONTH, sbm)
    store.replace(CUSTOMER_GROWTH, customer_growth_by_month(store.read(SALES_BY_MONTH)))


def views(store: Store) -> dict[str, DataFrame]:
    """The published sales views, as lazy DataFrames over the warehouse."""
    sbm = store.read(SALES_BY_MONTH)
    growth = store.read(CUSTOMER_GROWTH)
    orders = read_fact(store, "fact_orders")
    lines = read_fact(store, "fact_order_lines")
    return {
        "sales_yoy": sales_yoy(sbm),
        "sales_margin_tracking": sales_margin_tracking(sbm, orders),
        "sales_by_region_product_line": sales_by_region_product_line(sbm),
        "sales_by_customer": sales_by_customer(sbm, orders),
        "sales_by_product": sales_by_product(lines, orders),
        "avg_revenue_per_transaction_customer": avg_revenue_per_transaction_customer(sbm, orders),
        "customer_growth_ytd_vs_lytd": customer_growth_ytd_vs_lytd(growth),
    }


def publish_views(store: Store, prefix: str = "") -> list[str]:
    """Register the sales views and the two marts as session views, so SQL users can query them by name."""
    names = []
    for name, df in {SALES_BY_MONTH: store.read(SALES_BY_MONTH), CUSTOMER_GROWTH: store.read(CUSTOMER_GROWTH),
                     **views(store)}.items():
        df.createOrReplaceTempView(prefix + name)
        names.append(prefix + name)
    return names
