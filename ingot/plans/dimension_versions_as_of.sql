-- with: dim_customers, dim_products, dim_shippers
versions AS (
    SELECT 'dim_customers' AS dimension, customer_id AS natural_key, customer_sk AS surrogate_key, company_name AS name, contact_name, division_id,
           city, country, NULL::INTEGER AS category_id, NULL::INTEGER AS quantity_per_unit, valid_from, valid_to, is_current
    FROM dim_customers
    UNION ALL
    SELECT 'dim_products', product_id, product_sk, product_name, NULL, NULL, NULL, NULL, category_id, quantity_per_unit, valid_from, valid_to, is_current
    FROM dim_products
    UNION ALL
    SELECT 'dim_shippers', shipper_id, shipper_sk, company_name, NULL, NULL, NULL, NULL, NULL, NULL, valid_from, valid_to, is_current
    FROM dim_shippers)
SELECT * FROM versions
WHERE valid_from <= TIMESTAMPTZ '2024-01-01 00:00:00+00' AND coalesce(valid_to > TIMESTAMPTZ '2024-01-01 00:00:00+00', true)
