-- Every shipments Bronze row classified: typed cells, raw cells, and the rejection reason.
classified_shipments AS (
    SELECT *,
           CASE WHEN raw_order_id IS NULL OR raw_line_no IS NULL OR raw_shipper_id IS NULL OR raw_customer_id IS NULL OR raw_product_id IS NULL OR raw_employee_id IS NULL OR raw_shipment_date IS NULL THEN 'MISSING_VALUE'
                WHEN order_id IS NULL OR line_no IS NULL OR shipper_id IS NULL OR customer_id IS NULL OR product_id IS NULL OR employee_id IS NULL OR shipment_date IS NULL THEN 'CAST_FAILURE' END AS error_type,
           CASE WHEN raw_order_id IS NULL OR raw_line_no IS NULL OR raw_shipper_id IS NULL OR raw_customer_id IS NULL OR raw_product_id IS NULL OR raw_employee_id IS NULL OR raw_shipment_date IS NULL THEN list_filter([CASE WHEN raw_order_id IS NULL THEN 'order_id' END, CASE WHEN raw_line_no IS NULL THEN 'line_no' END, CASE WHEN raw_shipper_id IS NULL THEN 'shipper_id' END, CASE WHEN raw_customer_id IS NULL THEN 'customer_id' END, CASE WHEN raw_product_id IS NULL THEN 'product_id' END, CASE WHEN raw_employee_id IS NULL THEN 'employee_id' END, CASE WHEN raw_shipment_date IS NULL THEN 'shipment_date' END], lambda x: x IS NOT NULL)
                WHEN order_id IS NULL OR line_no IS NULL OR shipper_id IS NULL OR customer_id IS NULL OR product_id IS NULL OR employee_id IS NULL OR shipment_date IS NULL THEN list_filter([CASE WHEN order_id IS NULL THEN 'order_id' END, CASE WHEN line_no IS NULL THEN 'line_no' END, CASE WHEN shipper_id IS NULL THEN 'shipper_id' END, CASE WHEN customer_id IS NULL THEN 'customer_id' END, CASE WHEN product_id IS NULL THEN 'product_id' END, CASE WHEN employee_id IS NULL THEN 'employee_id' END, CASE WHEN shipment_date IS NULL THEN 'shipment_date' END], lambda x: x IS NOT NULL) END AS missing_columns
    FROM (
    SELECT "OrderID" AS raw_order_id,
           "LineNo" AS raw_line_no,
           "ShipperID" AS raw_shipper_id,
           "CustomerID" AS raw_customer_id,
           "ProductID" AS raw_product_id,
           "EmployeeID" AS raw_employee_id,
           "ShipmentDate" AS raw_shipment_date,
           CASE WHEN regexp_matches("OrderID", '^\s*[+-]?[0-9]+(\.0*)?\s*$') THEN TRY_CAST(regexp_extract("OrderID", '^\s*([+-]?[0-9]+)', 1) AS INTEGER) END AS order_id,
           CASE WHEN regexp_matches("LineNo", '^\s*[+-]?[0-9]+(\.0*)?\s*$') THEN TRY_CAST(regexp_extract("LineNo", '^\s*([+-]?[0-9]+)', 1) AS INTEGER) END AS line_no,
           CASE WHEN regexp_matches("ShipperID", '^\s*[+-]?[0-9]+(\.0*)?\s*$') THEN TRY_CAST(regexp_extract("ShipperID", '^\s*([+-]?[0-9]+)', 1) AS INTEGER) END AS shipper_id,
           CASE WHEN regexp_matches("CustomerID", '^\s*[+-]?[0-9]+(\.0*)?\s*$') THEN TRY_CAST(regexp_extract("CustomerID", '^\s*([+-]?[0-9]+)', 1) AS INTEGER) END AS customer_id,
           CASE WHEN regexp_matches("ProductID", '^\s*[+-]?[0-9]+(\.0*)?\s*$') THEN TRY_CAST(regexp_extract("ProductID", '^\s*([+-]?[0-9]+)', 1) AS INTEGER) END AS product_id,
           CASE WHEN regexp_matches("EmployeeID", '^\s*[+-]?[0-9]+(\.0*)?\s*$') THEN TRY_CAST(regexp_extract("EmployeeID", '^\s*([+-]?[0-9]+)', 1) AS INTEGER) END AS employee_id,
           TRY_CAST(NULLIF(regexp_extract("ShipmentDate", '^([0-9]{4}-[0-9]{2}-[0-9]{2})([ T][0-9]{1,2}:[0-9]{2}(:[0-9]{2}(\.[0-9]*)?)?)?\s*$', 1), '') AS DATE) AS shipment_date,
           _source_file, _row_no, _ingested_at, _batch_id
    FROM bronze_shipments)
),
-- The cleansed shipments: latest accepted row per key.
cleansed_shipments AS (
    SELECT order_id, line_no, shipper_id, customer_id, product_id, employee_id, shipment_date, _batch_id, _ingested_at, _row_no
    FROM classified_shipments
    WHERE error_type IS NULL
    QUALIFY row_number() OVER (PARTITION BY order_id, line_no
                               ORDER BY _ingested_at DESC, _batch_id DESC, _row_no DESC) = 1
)
