-- with: facts
SELECT * FROM fact_order_lines
