-- with: cleansed_categories, cleansed_customers, cleansed_divisions, cleansed_order_details, cleansed_orders, cleansed_products, cleansed_shipments, cleansed_shippers
counts AS (
    SELECT 'categories' AS table_name, (SELECT count(*) FROM classified_categories) AS input_rows,
           (SELECT count(*) FILTER (WHERE error_type = 'MISSING_VALUE') FROM classified_categories) AS missing_value,
           (SELECT count(*) FILTER (WHERE error_type = 'CAST_FAILURE') FROM classified_categories) AS cast_failure,
           (SELECT count(*) FILTER (WHERE error_type IS NULL) FROM classified_categories) AS accepted,
           (SELECT count(*) FROM cleansed_categories) AS merged
    UNION ALL SELECT 'customers', (SELECT count(*) FROM classified_customers),
           (SELECT count(*) FILTER (WHERE error_type = 'MISSING_VALUE') FROM classified_customers),
           (SELECT count(*) FILTER (WHERE error_type = 'CAST_FAILURE') FROM classified_customers),
           (SELECT count(*) FILTER (WHERE error_type IS NULL) FROM classified_customers),
           (SELECT count(*) FROM cleansed_customers)
    UNION ALL SELECT 'divisions', (SELECT count(*) FROM classified_divisions),
           (SELECT count(*) FILTER (WHERE error_type = 'MISSING_VALUE') FROM classified_divisions),
           (SELECT count(*) FILTER (WHERE error_type = 'CAST_FAILURE') FROM classified_divisions),
           (SELECT count(*) FILTER (WHERE error_type IS NULL) FROM classified_divisions),
           (SELECT count(*) FROM cleansed_divisions)
    UNION ALL SELECT 'order_details', (SELECT count(*) FROM classified_order_details),
           (SELECT count(*) FILTER (WHERE error_type = 'MISSING_VALUE') FROM classified_order_details),
           (SELECT count(*) FILTER (WHERE error_type = 'CAST_FAILURE') FROM classified_order_details),
           (SELECT count(*) FILTER (WHERE error_type IS NULL) FROM classified_order_details),
           (SELECT count(*) FROM cleansed_order_details)
    UNION ALL SELECT 'orders', (SELECT count(*) FROM classified_orders),
           (SELECT count(*) FILTER (WHERE error_type = 'MISSING_VALUE') FROM classified_orders),
           (SELECT count(*) FILTER (WHERE error_type = 'CAST_FAILURE') FROM classified_orders),
           (SELECT count(*) FILTER (WHERE error_type IS NULL) FROM classified_orders),
           (SELECT count(*) FROM cleansed_orders)
    UNION ALL SELECT 'products', (SELECT count(*) FROM classified_products),
           (SELECT count(*) FILTER (WHERE error_type = 'MISSING_VALUE') FROM classified_products),
           (SELECT count(*) FILTER (WHERE error_type = 'CAST_FAILURE') FROM classified_products),
           (SELECT count(*) FILTER (WHERE error_type IS NULL) FROM classified_products),
           (SELECT count(*) FROM cleansed_products)
    UNION ALL SELECT 'shipments', (SELECT count(*) FROM classified_shipments),
           (SELECT count(*) FILTER (WHERE error_type = 'MISSING_VALUE') FROM classified_shipments),
           (SELECT count(*) FILTER (WHERE error_type = 'CAST_FAILURE') FROM classified_shipments),
           (SELECT count(*) FILTER (WHERE error_type IS NULL) FROM classified_shipments),
           (SELECT count(*) FROM cleansed_shipments)
    UNION ALL SELECT 'shippers', (SELECT count(*) FROM classified_shippers),
           (SELECT count(*) FILTER (WHERE error_type = 'MISSING_VALUE') FROM classified_shippers),
           (SELECT count(*) FILTER (WHERE error_type = 'CAST_FAILURE') FROM classified_shippers),
           (SELECT count(*) FILTER (WHERE error_type IS NULL) FROM classified_shippers),
           (SELECT count(*) FROM cleansed_shippers)
)
SELECT table_name, input_rows, missing_value, cast_failure, accepted - merged AS duplicates, merged,
       input_rows - missing_value - cast_failure - (accepted - merged) - merged AS unbalanced
FROM counts
