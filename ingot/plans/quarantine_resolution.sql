-- with: cleansed_categories, cleansed_customers, cleansed_divisions, cleansed_order_details, cleansed_orders, cleansed_products, cleansed_shipments, cleansed_shippers
SELECT 'categories' AS table_name, r._batch_id AS batch_id, r._row_no AS row_no, r.error_type,
           CASE WHEN r.category_id IS NULL THEN NULL ELSE [r.category_id] END AS key_values,
           CASE WHEN r.category_id IS NULL THEN 'UNIDENTIFIED' WHEN s._row_no IS NULL THEN 'MISSING'
                WHEN (s._ingested_at, s._batch_id, s._row_no) < (r._ingested_at, r._batch_id, r._row_no) THEN 'STALE' ELSE 'REPLACED' END AS status
    FROM classified_categories r LEFT JOIN cleansed_categories s ON s.category_id = r.category_id WHERE r.error_type IS NOT NULL
UNION ALL
SELECT 'customers' AS table_name, r._batch_id AS batch_id, r._row_no AS row_no, r.error_type,
           CASE WHEN r.customer_id IS NULL THEN NULL ELSE [r.customer_id] END AS key_values,
           CASE WHEN r.customer_id IS NULL THEN 'UNIDENTIFIED' WHEN s._row_no IS NULL THEN 'MISSING'
                WHEN (s._ingested_at, s._batch_id, s._row_no) < (r._ingested_at, r._batch_id, r._row_no) THEN 'STALE' ELSE 'REPLACED' END AS status
    FROM classified_customers r LEFT JOIN cleansed_customers s ON s.customer_id = r.customer_id WHERE r.error_type IS NOT NULL
UNION ALL
SELECT 'divisions' AS table_name, r._batch_id AS batch_id, r._row_no AS row_no, r.error_type,
           CASE WHEN r.division_id IS NULL THEN NULL ELSE [r.division_id] END AS key_values,
           CASE WHEN r.division_id IS NULL THEN 'UNIDENTIFIED' WHEN s._row_no IS NULL THEN 'MISSING'
                WHEN (s._ingested_at, s._batch_id, s._row_no) < (r._ingested_at, r._batch_id, r._row_no) THEN 'STALE' ELSE 'REPLACED' END AS status
    FROM classified_divisions r LEFT JOIN cleansed_divisions s ON s.division_id = r.division_id WHERE r.error_type IS NOT NULL
UNION ALL
SELECT 'order_details' AS table_name, r._batch_id AS batch_id, r._row_no AS row_no, r.error_type,
           CASE WHEN r.order_id IS NULL OR r.line_no IS NULL THEN NULL ELSE [r.order_id, r.line_no] END AS key_values,
           CASE WHEN r.order_id IS NULL OR r.line_no IS NULL THEN 'UNIDENTIFIED' WHEN s._row_no IS NULL THEN 'MISSING'
                WHEN (s._ingested_at, s._batch_id, s._row_no) < (r._ingested_at, r._batch_id, r._row_no) THEN 'STALE' ELSE 'REPLACED' END AS status
    FROM classified_order_details r LEFT JOIN cleansed_order_details s ON s.order_id = r.order_id AND s.line_no = r.line_no WHERE r.error_type IS NOT NULL
UNION ALL
SELECT 'orders' AS table_name, r._batch_id AS batch_id, r._row_no AS row_no, r.error_type,
           CASE WHEN r.order_id IS NULL THEN NULL ELSE [r.order_id] END AS key_values,
           CASE WHEN r.order_id IS NULL THEN 'UNIDENTIFIED' WHEN s._row_no IS NULL THEN 'MISSING'
                WHEN (s._ingested_at, s._batch_id, s._row_no) < (r._ingested_at, r._batch_id, r._row_no) THEN 'STALE' ELSE 'REPLACED' END AS status
    FROM classified_orders r LEFT JOIN cleansed_orders s ON s.order_id = r.order_id WHERE r.error_type IS NOT NULL
UNION ALL
SELECT 'products' AS table_name, r._batch_id AS batch_id, r._row_no AS row_no, r.error_type,
           CASE WHEN r.product_id IS NULL THEN NULL ELSE [r.product_id] END AS key_values,
           CASE WHEN r.product_id IS NULL THEN 'UNIDENTIFIED' WHEN s._row_no IS NULL THEN 'MISSING'
                WHEN (s._ingested_at, s._batch_id, s._row_no) < (r._ingested_at, r._batch_id, r._row_no) THEN 'STALE' ELSE 'REPLACED' END AS status
    FROM classified_products r LEFT JOIN cleansed_products s ON s.product_id = r.product_id WHERE r.error_type IS NOT NULL
UNION ALL
SELECT 'shipments' AS table_name, r._batch_id AS batch_id, r._row_no AS row_no, r.error_type,
           CASE WHEN r.order_id IS NULL OR r.line_no IS NULL THEN NULL ELSE [r.order_id, r.line_no] END AS key_values,
           CASE WHEN r.order_id IS NULL OR r.line_no IS NULL THEN 'UNIDENTIFIED' WHEN s._row_no IS NULL THEN 'MISSING'
                WHEN (s._ingested_at, s._batch_id, s._row_no) < (r._ingested_at, r._batch_id, r._row_no) THEN 'STALE' ELSE 'REPLACED' END AS status
    FROM classified_shipments r LEFT JOIN cleansed_shipments s ON s.order_id = r.order_id AND s.line_no = r.line_no WHERE r.error_type IS NOT NULL
UNION ALL
SELECT 'shippers' AS table_name, r._batch_id AS batch_id, r._row_no AS row_no, r.error_type,
           CASE WHEN r.shipper_id IS NULL THEN NULL ELSE [r.shipper_id] END AS key_values,
           CASE WHEN r.shipper_id IS NULL THEN 'UNIDENTIFIED' WHEN s._row_no IS NULL THEN 'MISSING'
                WHEN (s._ingested_at, s._batch_id, s._row_no) < (r._ingested_at, r._batch_id, r._row_no) THEN 'STALE' ELSE 'REPLACED' END AS status
    FROM classified_shippers r LEFT JOIN cleansed_shippers s ON s.shipper_id = r.shipper_id WHERE r.error_type IS NOT NULL
