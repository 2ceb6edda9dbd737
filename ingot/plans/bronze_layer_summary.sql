WITH batches AS (
    SELECT _ingested_at, _batch_id FROM bronze_orders UNION SELECT _ingested_at, _batch_id FROM bronze_order_details
    UNION SELECT _ingested_at, _batch_id FROM bronze_shipments UNION SELECT _ingested_at, _batch_id FROM bronze_customers
    UNION SELECT _ingested_at, _batch_id FROM bronze_products UNION SELECT _ingested_at, _batch_id FROM bronze_categories
    UNION SELECT _ingested_at, _batch_id FROM bronze_divisions UNION SELECT _ingested_at, _batch_id FROM bronze_shippers
),
latest AS (SELECT _batch_id FROM batches ORDER BY _ingested_at DESC, _batch_id DESC LIMIT 1)
SELECT 'bronze_orders' AS table_name, count(*) AS total_rows,
       count(*) FILTER (WHERE _batch_id IN (SELECT _batch_id FROM latest)) AS latest_batch_rows,
       count(DISTINCT {'k': OrderID}) AS distinct_keys FROM bronze_orders
UNION ALL SELECT 'bronze_order_details', count(*), count(*) FILTER (WHERE _batch_id IN (SELECT _batch_id FROM latest)),
       count(DISTINCT {'a': OrderID, 'b': LineNo}) FROM bronze_order_details
UNION ALL SELECT 'bronze_shipments', count(*), count(*) FILTER (WHERE _batch_id IN (SELECT _batch_id FROM latest)),
       count(DISTINCT {'a': OrderID, 'b': LineNo}) FROM bronze_shipments
UNION ALL SELECT 'bronze_customers', count(*), count(*) FILTER (WHERE _batch_id IN (SELECT _batch_id FROM latest)),
       count(DISTINCT {'k': CustomerID}) FROM bronze_customers
UNION ALL SELECT 'bronze_products', count(*), count(*) FILTER (WHERE _batch_id IN (SELECT _batch_id FROM latest)),
       count(DISTINCT {'k': ProductID}) FROM bronze_products
UNION ALL SELECT 'bronze_categories', count(*), count(*) FILTER (WHERE _batch_id IN (SELECT _batch_id FROM latest)),
       count(DISTINCT {'k': CategoryID}) FROM bronze_categories
UNION ALL SELECT 'bronze_divisions', count(*), count(*) FILTER (WHERE _batch_id IN (SELECT _batch_id FROM latest)),
       count(DISTINCT {'k': DivisionID}) FROM bronze_divisions
UNION ALL SELECT 'bronze_shippers', count(*), count(*) FILTER (WHERE _batch_id IN (SELECT _batch_id FROM latest)),
       count(DISTINCT {'k': ShipperID}) FROM bronze_shippers
