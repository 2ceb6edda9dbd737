-- with: cleansed_order_details
items AS (SELECT DISTINCT order_id, product_id FROM cleansed_order_details),
per_product AS (SELECT product_id, count(*) AS n FROM items GROUP BY 1)
SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS orders_together, pa.n AS orders_a, pb.n AS orders_b,
       count(*)::DOUBLE * (SELECT count(DISTINCT order_id) FROM items) / (pa.n::DOUBLE * pb.n) AS lift
FROM items a JOIN items b ON a.order_id = b.order_id AND a.product_id < b.product_id
JOIN per_product pa ON pa.product_id = a.product_id JOIN per_product pb ON pb.product_id = b.product_id
GROUP BY a.product_id, b.product_id, pa.n, pb.n
