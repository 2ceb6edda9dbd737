-- with: cleansed_categories, cleansed_customers, cleansed_divisions, cleansed_order_details, cleansed_orders, cleansed_products, cleansed_shipments, cleansed_shippers
nulls AS (
    SELECT 'categories' AS t, [count(*) FILTER (WHERE category_id IS NULL), count(*) FILTER (WHERE category_name IS NULL)] AS v,
           ['category_id', 'category_name'] AS s FROM cleansed_categories
    UNION ALL SELECT 'customers', [count(*) FILTER (WHERE customer_id IS NULL), count(*) FILTER (WHERE company_name IS NULL),
           count(*) FILTER (WHERE country IS NULL), count(*) FILTER (WHERE division_id IS NULL)],
           ['customer_id', 'company_name', 'country', 'division_id'] FROM cleansed_customers
    UNION ALL SELECT 'divisions', [count(*) FILTER (WHERE division_id IS NULL), count(*) FILTER (WHERE division_name IS NULL)],
           ['division_id', 'division_name'] FROM cleansed_divisions
    UNION ALL SELECT 'order_details', [count(*) FILTER (WHERE order_id IS NULL), count(*) FILTER (WHERE line_no IS NULL),
           count(*) FILTER (WHERE product_id IS NULL), count(*) FILTER (WHERE quantity IS NULL), count(*) FILTER (WHERE unit_price IS NULL)],
           ['order_id', 'line_no', 'product_id', 'quantity', 'unit_price'] FROM cleansed_order_details
    UNION ALL SELECT 'orders', [count(*) FILTER (WHERE order_id IS NULL), count(*) FILTER (WHERE order_date IS NULL),
           count(*) FILTER (WHERE customer_id IS NULL), count(*) FILTER (WHERE employee_id IS NULL), count(*) FILTER (WHERE shipper_id IS NULL)],
           ['order_id', 'order_date', 'customer_id', 'employee_id', 'shipper_id'] FROM cleansed_orders
    UNION ALL SELECT 'products', [count(*) FILTER (WHERE product_id IS NULL), count(*) FILTER (WHERE product_name IS NULL),
           count(*) FILTER (WHERE category_id IS NULL), count(*) FILTER (WHERE unit_cost IS NULL), count(*) FILTER (WHERE unit_price IS NULL)],
           ['product_id', 'product_name', 'category_id', 'unit_cost', 'unit_price'] FROM cleansed_products
    UNION ALL SELECT 'shipments', [count(*) FILTER (WHERE order_id IS NULL), count(*) FILTER (WHERE line_no IS NULL),
           count(*) FILTER (WHERE shipper_id IS NULL), count(*) FILTER (WHERE customer_id IS NULL), count(*) FILTER (WHERE product_id IS NULL),
           count(*) FILTER (WHERE employee_id IS NULL), count(*) FILTER (WHERE shipment_date IS NULL)],
           ['order_id', 'line_no', 'shipper_id', 'customer_id', 'product_id', 'employee_id', 'shipment_date'] FROM cleansed_shipments
    UNION ALL SELECT 'shippers', [count(*) FILTER (WHERE shipper_id IS NULL), count(*) FILTER (WHERE company_name IS NULL)],
           ['shipper_id', 'company_name'] FROM cleansed_shippers
)
SELECT 'null' AS "check", t AS table_name, unnest(s) AS subject, CAST(unnest(v) AS BIGINT) AS violations FROM nulls
UNION ALL SELECT 'orphan', 'orders', 'customer_id', count(*) FROM cleansed_orders WHERE customer_id IS NULL OR customer_id NOT IN (SELECT customer_id FROM cleansed_customers)
UNION ALL SELECT 'orphan', 'orders', 'shipper_id', count(*) FROM cleansed_orders WHERE shipper_id IS NULL OR shipper_id NOT IN (SELECT shipper_id FROM cleansed_shippers)
UNION ALL SELECT 'orphan', 'order_details', 'order_id', count(*) FROM cleansed_order_details WHERE order_id IS NULL OR order_id NOT IN (SELECT order_id FROM cleansed_orders)
UNION ALL SELECT 'orphan', 'order_details', 'product_id', count(*) FROM cleansed_order_details WHERE product_id IS NULL OR product_id NOT IN (SELECT product_id FROM cleansed_products)
UNION ALL SELECT 'orphan', 'products', 'category_id', count(*) FROM cleansed_products WHERE category_id IS NULL OR category_id NOT IN (SELECT category_id FROM cleansed_categories)
UNION ALL SELECT 'orphan', 'customers', 'division_id', count(*) FROM cleansed_customers WHERE division_id IS NULL OR division_id NOT IN (SELECT division_id FROM cleansed_divisions)
UNION ALL SELECT 'orphan', 'shipments', 'order_id', count(*) FROM cleansed_shipments WHERE order_id IS NULL OR order_id NOT IN (SELECT order_id FROM cleansed_orders)
UNION ALL SELECT 'orphan', 'shipments', 'shipper_id', count(*) FROM cleansed_shipments WHERE shipper_id IS NULL OR shipper_id NOT IN (SELECT shipper_id FROM cleansed_shippers)
UNION ALL SELECT 'domain', 'order_details', 'discount', count(*) FILTER (WHERE discount < 0 OR discount > 1) FROM cleansed_order_details
UNION ALL SELECT 'domain', 'order_details', 'quantity', count(*) FILTER (WHERE quantity < 0) FROM cleansed_order_details
UNION ALL SELECT 'domain', 'order_details', 'unit_price', count(*) FILTER (WHERE unit_price <= 0) FROM cleansed_order_details
