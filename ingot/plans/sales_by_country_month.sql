-- with: sales_by_month
SELECT m.date_id, c.country, CAST(sum(m.total_revenue) AS DECIMAL(24,2)) AS total_revenue,
       CAST(sum(m.total_margin) AS DECIMAL(24,2)) AS total_margin,
       CAST(count(DISTINCT m.customer_sk) AS BIGINT) AS active_customers
FROM sales_by_month m JOIN dim_customers c ON c.customer_sk = m.customer_sk AND c.is_current
GROUP BY ALL
