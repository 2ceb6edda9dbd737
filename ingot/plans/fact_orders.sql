-- with: facts
SELECT * FROM fact_orders
