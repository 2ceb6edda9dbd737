-- with: cleansed_categories, cleansed_customers, cleansed_divisions, cleansed_order_details, cleansed_orders, cleansed_products, cleansed_shipments, cleansed_shippers
SELECT 'orders.customer_id→customers' AS relation, customer_id AS key_value, count(*) AS rows FROM cleansed_orders
    WHERE customer_id NOT IN (SELECT customer_id FROM cleansed_customers) GROUP BY 2
UNION ALL SELECT 'orders.shipper_id→shippers', shipper_id, count(*) FROM cleansed_orders
    WHERE shipper_id NOT IN (SELECT shipper_id FROM cleansed_shippers) GROUP BY 2
UNION ALL SELECT 'order_details.order_id→orders', order_id, count(*) FROM cleansed_order_details
    WHERE order_id NOT IN (SELECT order_id FROM cleansed_orders) GROUP BY 2
UNION ALL SELECT 'order_details.product_id→products', product_id, count(*) FROM cleansed_order_details
    WHERE product_id NOT IN (SELECT product_id FROM cleansed_products) GROUP BY 2
UNION ALL SELECT 'products.category_id→categories', category_id, count(*) FROM cleansed_products
    WHERE category_id NOT IN (SELECT category_id FROM cleansed_categories) GROUP BY 2
UNION ALL SELECT 'customers.division_id→divisions', division_id, count(*) FROM cleansed_customers
    WHERE division_id NOT IN (SELECT division_id FROM cleansed_divisions) GROUP BY 2
UNION ALL SELECT 'shipments.order_id→orders', order_id, count(*) FROM cleansed_shipments
    WHERE order_id NOT IN (SELECT order_id FROM cleansed_orders) GROUP BY 2
UNION ALL SELECT 'shipments.shipper_id→shippers', shipper_id, count(*) FROM cleansed_shipments
    WHERE shipper_id NOT IN (SELECT shipper_id FROM cleansed_shippers) GROUP BY 2
