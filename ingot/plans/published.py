"""The sales views under lasting names in Spark's catalog, for every session and for SQL users.

The views read the marts and facts by name.  Those names are views too, over the files of the current table version;
each refresh points them at the new ones, so the sales views stay as they are and always return current figures.  With a
shared metastore they outlive the application.
"""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from ..sources.store import Store
from ..specs import FACTS, MARTS, schema_of

# The database in which the views of a warehouse were published.
PUBLISHED = "_published"
TABLES = {**{name: schema_of(columns) for name, (_, columns) in MARTS.items()},
          **{name: schema_of(FACTS[name].columns) for name in ("fact_orders", "fact_order_lines")}}


def _quotient(x: str, y: str, factor: int, dtype: str) -> str:
    """x / y x ``factor``, rounded half up to two places once; NULL when y is 0 or NULL."""
    hundredths = f"(abs({x}) * {200 * factor} + abs({y})) div (2 * nullif(abs({y}), 0))"
    return f"CAST(if(({x} < 0) <> ({y} < 0), -1, 1) * ({hundredths}) * 0.01BD AS {dtype})"


def _pct(x: str, y: str) -> str:
    return _quotient(x, y, 100, "DECIMAL(12,2)")


_MONTH = "year(order_date) * 10000 + month(order_date) * 100 + 1"

# Comment and query of each view; {db} is the database.
VIEWS = {
    "sales_yoy": ("Monthly revenue against the same month a year earlier", f"""
        WITH monthly AS (SELECT date_id, CAST(sum(total_revenue) AS DECIMAL(24,2)) AS revenue FROM {{db}}.sales_by_month GROUP BY date_id)
        SELECT cur.date_id, cur.revenue AS current_year_revenue, prev.revenue AS last_year_revenue,
               CAST(cur.revenue - prev.revenue AS DECIMAL(24,2)) AS yoy_change,
               {_pct("(cur.revenue - prev.revenue)", "prev.revenue")} AS yoy_pct_change
        FROM monthly cur LEFT JOIN monthly prev ON prev.date_id = cur.date_id - 10000"""),
    "sales_margin_tracking": ("Monthly revenue, cost, freight, gross and net margin, with percentages of revenue", f"""
        WITH gross AS (
            SELECT date_id, CAST(sum(total_revenue) AS DECIMAL(24,2)) AS total_revenue, CAST(sum(total_cost) AS DECIMAL(24,2)) AS total_cost,
                   CAST(sum(total_margin) AS DECIMAL(24,2)) AS gross_margin
            FROM {{db}}.sales_by_month GROUP BY date_id),
        freight AS (SELECT {_MONTH} AS date_id, CAST(sum(freight) AS DECIMAL(20,2)) AS total_freight FROM {{db}}.fact_orders GROUP BY ALL)
        SELECT date_id, total_revenue, total_cost, gross_margin, {_pct("gross_margin", "total_revenue")} AS gross_margin_pct,
               total_freight, CAST(gross_margin - total_freight AS DECIMAL(25,2)) AS net_margin,
               {_pct("(gross_margin - total_freight)", "total_revenue")} AS net_margin_pct
        FROM gross LEFT JOIN freight USING (date_id)"""),
    "sales_by_region_product_line": ("Monthly revenue and margin by division and product category", """
        SELECT date_id, division_id, category_id, CAST(sum(total_revenue) AS DECIMAL(24,2)) AS total_revenue,
               CAST(sum(total_margin) AS DECIMAL(24,2)) AS total_margin
        FROM {db}.sales_by_month GROUP BY ALL"""),
    "sales_by_customer": ("Monthly revenue, margin and number of orders per customer", f"""
        WITH sales AS (
            SELECT date_id, customer_sk, CAST(sum(total_revenue) AS DECIMAL(24,2)) AS total_revenue,
                   CAST(sum(total_margin) AS DECIMAL(24,2)) AS total_margin
            FROM {{db}}.sales_by_month GROUP BY ALL),
        placed AS (SELECT {_MONTH} AS date_id, customer_sk, count(*) AS order_count FROM {{db}}.fact_orders GROUP BY ALL)
        SELECT date_id, customer_sk, total_revenue, total_margin, order_count FROM sales LEFT JOIN placed USING (date_id, customer_sk)"""),
    "sales_by_product": ("Monthly revenue, margin and margin percentage per product, straight from the facts", f"""
        WITH sold AS (
            SELECT {_MONTH} AS date_id, product_sk, sum(revenue) AS revenue, sum(margin) AS margin
            FROM {{db}}.fact_order_lines JOIN {{db}}.fact_orders USING (order_id) GROUP BY ALL)
        SELECT date_id, product_sk, CAST(revenue AS DECIMAL(14,2)) AS total_revenue, CAST(margin AS DECIMAL(14,2)) AS total_margin,
               {_pct("margin", "revenue")} AS margin_pct
        FROM sold"""),
    "avg_revenue_per_transaction_customer": ("Monthly revenue per order and per customer", f"""
        WITH sales AS (
            SELECT date_id, CAST(sum(total_revenue) AS DECIMAL(24,2)) AS total_revenue, count(DISTINCT customer_sk) AS total_customers
            FROM {{db}}.sales_by_month GROUP BY date_id),
        placed AS (SELECT {_MONTH} AS date_id, count(*) AS total_orders FROM {{db}}.fact_orders GROUP BY ALL)
        SELECT date_id, total_revenue, total_orders, total_customers,
               {_quotient("total_revenue", "total_orders", 1, "DECIMAL(24,2)")} AS avg_revenue_per_transaction,
               {_quotient("total_revenue", "total_customers", 1, "DECIMAL(24,2)")} AS avg_revenue_per_customer
        FROM sales LEFT JOIN placed USING (date_id)"""),
    "customer_growth_ytd_vs_lytd": ("New customers of the year to date against the same months a year earlier", f"""
        SELECT cur.date_id, cur.new_customers, cur.active_customers, cur.ytd_customers, prev.ytd_customers AS lytd_customers,
               cur.ytd_customers - prev.ytd_customers AS ytd_vs_lytd_change,
               {_pct("(cur.ytd_customers - prev.ytd_customers)", "prev.ytd_customers")} AS ytd_vs_lytd_pct
        FROM {{db}}.customer_growth_by_month cur
        LEFT JOIN {{db}}.customer_growth_by_month prev ON prev.date_id = cur.date_id - 10000"""),
}


def _point_at_current_versions(store: Store, database: str) -> None:
    for name, schema in TABLES.items():
        if store.read(name, schema).isEmpty():
            typed = ", ".join(f"CAST(NULL AS {f.dataType.simpleString()}) AS {f.name}" for f in schema)
            query = f"SELECT {typed} WHERE false"
        else:
            folders = [folder.removeprefix(f"{store.root}/") for folder in store.parts(name).values()]
            query = f"SELECT {', '.join(schema.names)} FROM parquet.`{store.root}/{{{','.join(folders)}}}`"
        store.spark.sql(f"CREATE OR REPLACE VIEW {database}.{name} AS {query}")


def publish(store: Store, database: str) -> None:
    """Create the sales views in ``database``, or replace them; later refreshes of the warehouse keep them current."""
    store.spark.sql(f"CREATE DATABASE IF NOT EXISTS {database} LOCATION '{store.path('_catalog')}'")
    _point_at_current_versions(store, database)
    for name, (comment, query) in VIEWS.items():
        store.spark.sql(f"CREATE OR REPLACE VIEW {database}.{name} COMMENT '{comment}' AS {query.format(db=database)}")
    store.replace(PUBLISHED, store.spark.createDataFrame([(database,)], "database string"))


def keep_current(store: Store) -> None:
    """Let the published views, if there are any, read the tables as they are now."""
    if store.has(PUBLISHED):
        database = store.read(PUBLISHED).first()["database"]
        if store.spark.catalog.databaseExists(database):
            _point_at_current_versions(store, database)


def listing(spark: SparkSession, database: str):
    """Every published view with its comment, number of rows and latest month, as ``spark`` sees it."""
    rows = []
    for name in VIEWS:
        found = spark.table(f"{database}.{name}").agg(F.count(F.lit(1)), F.max("date_id")).first()
        rows.append((name, spark.catalog.getTable(f"{database}.{name}").description, *found))
    return spark.createDataFrame(rows, "view_name string, comment string, row_count bigint, latest_date_id int")
