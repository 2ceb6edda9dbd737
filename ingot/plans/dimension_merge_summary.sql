-- with: dim_customers, dim_products, dim_shippers
s AS (
    SELECT 'dim_customers' AS dimension, (SELECT count(*) FROM cleansed_customers) AS source_rows,
           count(DISTINCT customer_id) AS new_keys, count(*) FILTER (WHERE NOT is_current) AS expired,
           count(*) AS total_rows, count(*) FILTER (WHERE is_current) AS current_rows FROM dim_customers
    UNION ALL SELECT 'dim_products', (SELECT count(*) FROM cleansed_products), count(DISTINCT product_id),
           count(*) FILTER (WHERE NOT is_current), count(*), count(*) FILTER (WHERE is_current) FROM dim_products
    UNION ALL SELECT 'dim_shippers', (SELECT count(*) + 1 FROM cleansed_shippers), count(DISTINCT shipper_id),
           count(*) FILTER (WHERE NOT is_current), count(*), count(*) FILTER (WHERE is_current) FROM dim_shippers
)
SELECT dimension, source_rows, new_keys, expired, total_rows - new_keys AS new_versions, total_rows, current_rows,
       expired <> total_rows - new_keys AS imbalance
FROM s
