-- Every orders Bronze row classified: typed cells, raw cells, and the rejection reason.
classified_orders AS (
    SELECT *,
           CASE WHEN raw_order_id IS NULL OR raw_order_date IS NULL OR raw_customer_id IS NULL OR raw_employee_id IS NULL OR raw_shipper_id IS NULL THEN 'MISSING_VALUE'
                WHEN order_id IS NULL OR order_date IS NULL OR customer_id IS NULL OR employee_id IS NULL OR shipper_id IS NULL THEN 'CAST_FAILURE' END AS error_type,
           CASE WHEN raw_order_id IS NULL OR raw_order_date IS NULL OR raw_customer_id IS NULL OR raw_employee_id IS NULL OR raw_shipper_id IS NULL THEN list_filter([CASE WHEN raw_order_id IS NULL THEN 'order_id' END, CASE WHEN raw_order_date IS NULL THEN 'order_date' END, CASE WHEN raw_customer_id IS NULL THEN 'customer_id' END, CASE WHEN raw_employee_id IS NULL THEN 'employee_id' END, CASE WHEN raw_shipper_id IS NULL THEN 'shipper_id' END], lambda x: x IS NOT NULL)
                WHEN order_id IS NULL OR order_date IS NULL OR customer_id IS NULL OR employee_id IS NULL OR shipper_id IS NULL THEN list_filter([CASE WHEN order_id IS NULL THEN 'order_id' END, CASE WHEN order_date IS NULL THEN 'order_date' END, CASE WHEN customer_id IS NULL THEN 'customer_id' END, CASE WHEN employee_id IS NULL THEN 'employee_id' END, CASE WHEN shipper_id IS NULL THEN 'shipper_id' END], lambda x: x IS NOT NULL) END AS missing_columns
    FROM (
    SELECT "OrderID" AS raw_order_id,
           "OrderDate" AS raw_order_date,
           "CustomerID" AS raw_customer_id,
           "EmployeeID" AS raw_employee_id,
           "ShipperID" AS raw_shipper_id,
           "Freight" AS raw_freight,
           CASE WHEN regexp_matches("OrderID", '^\s*[+-]?[0-9]+(\.0*)?\s*$') THEN TRY_CAST(regexp_extract("OrderID", '^\s*([+-]?[0-9]+)', 1) AS INTEGER) END AS order_id,
           TRY_CAST(NULLIF(regexp_extract("OrderDate", '^([0-9]{4}-[0-9]{2}-[0-9]{2})([ T][0-9]{1,2}:[0-9]{2}(:[0-9]{2}(\.[0-9]*)?)?)?\s*$', 1), '') AS DATE) AS order_date,
           CASE WHEN regexp_matches("CustomerID", '^\s*[+-]?[0-9]+(\.0*)?\s*$') THEN TRY_CAST(regexp_extract("CustomerID", '^\s*([+-]?[0-9]+)', 1) AS INTEGER) END AS customer_id,
           CASE WHEN regexp_matches("EmployeeID", '^\s*[+-]?[0-9]+(\.0*)?\s*$') THEN TRY_CAST(regexp_extract("EmployeeID", '^\s*([+-]?[0-9]+)', 1) AS INTEGER) END AS employee_id,
           CASE WHEN regexp_matches("ShipperID", '^\s*[+-]?[0-9]+(\.0*)?\s*$') THEN TRY_CAST(regexp_extract("ShipperID", '^\s*([+-]?[0-9]+)', 1) AS INTEGER) END AS shipper_id,
           TRY_CAST("Freight" AS DECIMAL(10,2)) AS freight,
           _source_file, _row_no, _ingested_at, _batch_id
    FROM bronze_orders)
),
-- The cleansed orders: latest accepted row per key.
cleansed_orders AS (
    SELECT order_id, order_date, customer_id, employee_id, shipper_id, freight, _batch_id, _ingested_at, _row_no
    FROM classified_orders
    WHERE error_type IS NULL
    QUALIFY row_number() OVER (PARTITION BY order_id
                               ORDER BY _ingested_at DESC, _batch_id DESC, _row_no DESC) = 1
)
