-- with: sales_by_month
SELECT customer_sk, first_date_id, CAST(sum(total_revenue) AS DECIMAL(24,2)) AS first_month_revenue
FROM sales_by_month JOIN (SELECT customer_sk, min(date_id) AS first_date_id FROM sales_by_month GROUP BY 1) f
     USING (customer_sk)
WHERE date_id = first_date_id
GROUP BY ALL
