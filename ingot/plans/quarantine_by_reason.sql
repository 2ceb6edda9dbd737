-- with: cleansed_categories, cleansed_customers, cleansed_divisions, cleansed_order_details, cleansed_orders, cleansed_products, cleansed_shipments, cleansed_shippers
rejected AS (
    SELECT 'categories' AS table_name, _batch_id, _source_file, error_type, missing_columns FROM classified_categories WHERE error_type IS NOT NULL
    UNION ALL SELECT 'customers', _batch_id, _source_file, error_type, missing_columns FROM classified_customers WHERE error_type IS NOT NULL
    UNION ALL SELECT 'divisions', _batch_id, _source_file, error_type, missing_columns FROM classified_divisions WHERE error_type IS NOT NULL
    UNION ALL SELECT 'order_details', _batch_id, _source_file, error_type, missing_columns FROM classified_order_details WHERE error_type IS NOT NULL
    UNION ALL SELECT 'orders', _batch_id, _source_file, error_type, missing_columns FROM classified_orders WHERE error_type IS NOT NULL
    UNION ALL SELECT 'products', _batch_id, _source_file, error_type, missing_columns FROM classified_products WHERE error_type IS NOT NULL
    UNION ALL SELECT 'shipments', _batch_id, _source_file, error_type, missing_columns FROM classified_shipments WHERE error_type IS NOT NULL
    UNION ALL SELECT 'shippers', _batch_id, _source_file, error_type, missing_columns FROM classified_shippers WHERE error_type IS NOT NULL
)
SELECT table_name, _batch_id AS batch_id, any_value(_source_file) AS source_file, error_type, missing_columns,
       count(*) AS rejected_rows
FROM rejected GROUP BY table_name, _batch_id, error_type, missing_columns
