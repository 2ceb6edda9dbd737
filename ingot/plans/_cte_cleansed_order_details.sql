-- Every order_details Bronze row classified: typed cells, raw cells, and the rejection reason.
classified_order_details AS (
    SELECT *,
           CASE WHEN raw_order_id IS NULL OR raw_line_no IS NULL OR raw_product_id IS NULL OR raw_quantity IS NULL OR raw_unit_price IS NULL THEN 'MISSING_VALUE'
                WHEN order_id IS NULL OR line_no IS NULL OR product_id IS NULL OR quantity IS NULL OR unit_price IS NULL THEN 'CAST_FAILURE' END AS error_type,
           CASE WHEN raw_order_id IS NULL OR raw_line_no IS NULL OR raw_product_id IS NULL OR raw_quantity IS NULL OR raw_unit_price IS NULL THEN list_filter([CASE WHEN raw_order_id IS NULL THEN 'order_id' END, CASE WHEN raw_line_no IS NULL THEN 'line_no' END, CASE WHEN raw_product_id IS NULL THEN 'product_id' END, CASE WHEN raw_quantity IS NULL THEN 'quantity' END, CASE WHEN raw_unit_price IS NULL THEN 'unit_price' END], lambda x: x IS NOT NULL)
                WHEN order_id IS NULL OR line_no IS NULL OR product_id IS NULL OR quantity IS NULL OR unit_price IS NULL THEN list_filter([CASE WHEN order_id IS NULL THEN 'order_id' END, CASE WHEN line_no IS NULL THEN 'line_no' END, CASE WHEN product_id IS NULL THEN 'product_id' END, CASE WHEN quantity IS NULL THEN 'quantity' END, CASE WHEN unit_price IS NULL THEN 'unit_price' END], lambda x: x IS NOT NULL) END AS missing_columns
    FROM (
    SELECT "OrderID" AS raw_order_id,
           "LineNo" AS raw_line_no,
           "ProductID" AS raw_product_id,
           "Quantity" AS raw_quantity,
           "UnitPrice" AS raw_unit_price,
           "Discount" AS raw_discount,
           CASE WHEN regexp_matches("OrderID", '^\s*[+-]?[0-9]+(\.0*)?\s*$') THEN TRY_CAST(regexp_extract("OrderID", '^\s*([+-]?[0-9]+)', 1) AS INTEGER) END AS order_id,
           CASE WHEN regexp_matches("LineNo", '^\s*[+-]?[0-9]+(\.0*)?\s*$') THEN TRY_CAST(regexp_extract("LineNo", '^\s*([+-]?[0-9]+)', 1) AS INTEGER) END AS line_no,
           CASE WHEN regexp_matches("ProductID", '^\s*[+-]?[0-9]+(\.0*)?\s*$') THEN TRY_CAST(regexp_extract("ProductID", '^\s*([+-]?[0-9]+)', 1) AS INTEGER) END AS product_id,
           CASE WHEN regexp_matches("Quantity", '^\s*[+-]?[0-9]+(\.0*)?\s*$') THEN TRY_CAST(regexp_extract("Quantity", '^\s*([+-]?[0-9]+)', 1) AS INTEGER) END AS quantity,
           TRY_CAST("UnitPrice" AS DECIMAL(10,4)) AS unit_price,
           TRY_CAST("Discount" AS DECIMAL(3,2)) AS discount,
           _source_file, _row_no, _ingested_at, _batch_id
    FROM bronze_order_details)
),
-- The cleansed order_details: latest accepted row per key.
cleansed_order_details AS (
    SELECT order_id, line_no, product_id, quantity, unit_price, discount, _batch_id, _ingested_at, _row_no
    FROM classified_order_details
    WHERE error_type IS NULL
    QUALIFY row_number() OVER (PARTITION BY order_id, line_no
                               ORDER BY _ingested_at DESC, _batch_id DESC, _row_no DESC) = 1
)
