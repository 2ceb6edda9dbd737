-- with: facts
SELECT employee_id, CAST(year(order_date) * 10000 + month(order_date) * 100 + 1 AS INTEGER) AS date_id, count(*) AS order_count,
       CAST(sum(revenue) AS DECIMAL(24,2)) AS total_revenue, CAST(sum(freight) AS DECIMAL(20,2)) AS total_freight
FROM cleansed_orders LEFT JOIN (SELECT order_id, sum(revenue) AS revenue FROM fact_order_lines GROUP BY 1) USING (order_id)
GROUP BY ALL
