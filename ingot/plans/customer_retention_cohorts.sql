-- with: sales_by_month
monthly AS (SELECT customer_sk, date_id, sum(total_revenue) AS revenue FROM sales_by_month GROUP BY ALL),
firsts AS (SELECT customer_sk, min(date_id) AS cohort_date_id FROM monthly GROUP BY 1),
sizes AS (SELECT cohort_date_id, count(*) AS cohort_customers FROM firsts GROUP BY 1)
SELECT cohort_date_id, CAST((date_id // 10000 - cohort_date_id // 10000) * 12 + (date_id // 100) % 100 - (cohort_date_id // 100) % 100 AS INTEGER) AS months_since,
       cohort_customers, count(*) AS active_customers,
       CAST(((count(*) * 20000 + cohort_customers) // (2 * cohort_customers)) * CAST(0.01 AS DECIMAL(2,2)) AS DECIMAL(12,2)) AS retention_pct,
       CAST(sum(revenue) AS DECIMAL(24,2)) AS total_revenue
FROM monthly JOIN firsts USING (customer_sk) JOIN sizes USING (cohort_date_id)
GROUP BY cohort_date_id, date_id, cohort_customers
