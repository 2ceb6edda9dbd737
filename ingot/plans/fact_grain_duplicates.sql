-- with: facts
SELECT 'fact_orders' AS fact, order_id, CAST(NULL AS INTEGER) AS line_no, count(*) AS n FROM fact_orders GROUP BY order_id HAVING count(*) > 1
UNION ALL SELECT 'fact_order_lines', order_id, line_no, count(*) FROM fact_order_lines GROUP BY order_id, line_no HAVING count(*) > 1
UNION ALL SELECT 'fact_shipments', order_id, line_no, count(*) FROM fact_shipments GROUP BY order_id, line_no HAVING count(*) > 1
