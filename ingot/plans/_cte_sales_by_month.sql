-- with: facts
-- The monthly mart: sale lines of orders with a customer and lines with a product, current versions only.
sales_by_month AS (
    SELECT CAST(year(o.order_date) * 10000 + month(o.order_date) * 100 + 1 AS INTEGER) AS date_id,
           c.customer_sk, c.division_id, p.category_id,
           CAST(sum(l.revenue) AS DECIMAL(14,2)) AS total_revenue,
           CAST(sum(l.cost) AS DECIMAL(14,2)) AS total_cost,
           CAST(sum(l.margin) AS DECIMAL(14,2)) AS total_margin
    FROM fact_order_lines l
    JOIN fact_orders o ON o.order_id = l.order_id
    JOIN dim_customers c ON c.customer_sk = o.customer_sk AND c.is_current
    JOIN dim_products p ON p.product_sk = l.product_sk AND p.is_current
    GROUP BY ALL
),
customer_growth_by_month AS (
    SELECT date_id, new_customers, active_customers,
           CAST(sum(new_customers) OVER (PARTITION BY date_id // 10000 ORDER BY date_id
                ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS ytd_customers
    FROM (
        SELECT m.date_id, CAST(count(*) AS BIGINT) AS active_customers,
               CAST(count(*) FILTER (WHERE m.date_id = f.first_date_id) AS BIGINT) AS new_customers
        FROM (SELECT DISTINCT date_id, customer_sk FROM sales_by_month) m
        JOIN (SELECT customer_sk, min(date_id) AS first_date_id FROM sales_by_month GROUP BY 1) f USING (customer_sk)
        GROUP BY m.date_id)
)
