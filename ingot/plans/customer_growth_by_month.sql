-- with: sales_by_month
SELECT * FROM customer_growth_by_month
