-- with: sales_by_month
SELECT * FROM sales_by_month
