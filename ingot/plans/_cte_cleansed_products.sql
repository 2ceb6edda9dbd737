-- Every products Bronze row classified: typed cells, raw cells, and the rejection reason.
classified_products AS (
    SELECT *,
           CASE WHEN raw_product_id IS NULL OR raw_product_name IS NULL OR raw_category_id IS NULL OR raw_unit_cost IS NULL OR raw_unit_price IS NULL THEN 'MISSING_VALUE'
                WHEN product_id IS NULL OR product_name IS NULL OR category_id IS NULL OR unit_cost IS NULL OR unit_price IS NULL THEN 'CAST_FAILURE' END AS error_type,
           CASE WHEN raw_product_id IS NULL OR raw_product_name IS NULL OR raw_category_id IS NULL OR raw_unit_cost IS NULL OR raw_unit_price IS NULL THEN list_filter([CASE WHEN raw_product_id IS NULL THEN 'product_id' END, CASE WHEN raw_product_name IS NULL THEN 'product_name' END, CASE WHEN raw_category_id IS NULL THEN 'category_id' END, CASE WHEN raw_unit_cost IS NULL THEN 'unit_cost' END, CASE WHEN raw_unit_price IS NULL THEN 'unit_price' END], lambda x: x IS NOT NULL)
                WHEN product_id IS NULL OR product_name IS NULL OR category_id IS NULL OR unit_cost IS NULL OR unit_price IS NULL THEN list_filter([CASE WHEN product_id IS NULL THEN 'product_id' END, CASE WHEN product_name IS NULL THEN 'product_name' END, CASE WHEN category_id IS NULL THEN 'category_id' END, CASE WHEN unit_cost IS NULL THEN 'unit_cost' END, CASE WHEN unit_price IS NULL THEN 'unit_price' END], lambda x: x IS NOT NULL) END AS missing_columns
    FROM (
    SELECT "ProductID" AS raw_product_id,
           "ProductName" AS raw_product_name,
           "SupplierID" AS raw_supplier_id,
           "CategoryID" AS raw_category_id,
           "QuantityPerUnit" AS raw_quantity_per_unit,
           "UnitCost" AS raw_unit_cost,
           "UnitPrice" AS raw_unit_price,
           "UnitsInStock" AS raw_units_in_stock,
           "UnitsOnOrder" AS raw_units_on_order,
           CASE WHEN regexp_matches("ProductID", '^\s*[+-]?[0-9]+(\.0*)?\s*$') THEN TRY_CAST(regexp_extract("ProductID", '^\s*([+-]?[0-9]+)', 1) AS INTEGER) END AS product_id,
           "ProductName" AS product_name,
           CASE WHEN regexp_matches("SupplierID", '^\s*[+-]?[0-9]+(\.0*)?\s*$') THEN TRY_CAST(regexp_extract("SupplierID", '^\s*([+-]?[0-9]+)', 1) AS INTEGER) END AS supplier_id,
           CASE WHEN regexp_matches("CategoryID", '^\s*[+-]?[0-9]+(\.0*)?\s*$') THEN TRY_CAST(regexp_extract("CategoryID", '^\s*([+-]?[0-9]+)', 1) AS INTEGER) END AS category_id,
           CASE WHEN regexp_matches("QuantityPerUnit", '^\s*[+-]?[0-9]+(\.0*)?\s*$') THEN TRY_CAST(regexp_extract("QuantityPerUnit", '^\s*([+-]?[0-9]+)', 1) AS INTEGER) END AS quantity_per_unit,
           TRY_CAST("UnitCost" AS DECIMAL(10,4)) AS unit_cost,
           TRY_CAST("UnitPrice" AS DECIMAL(10,4)) AS unit_price,
           CASE WHEN regexp_matches("UnitsInStock", '^\s*[+-]?[0-9]+(\.0*)?\s*$') THEN TRY_CAST(regexp_extract("UnitsInStock", '^\s*([+-]?[0-9]+)', 1) AS INTEGER) END AS units_in_stock,
           CASE WHEN regexp_matches("UnitsOnOrder", '^\s*[+-]?[0-9]+(\.0*)?\s*$') THEN TRY_CAST(regexp_extract("UnitsOnOrder", '^\s*([+-]?[0-9]+)', 1) AS INTEGER) END AS units_on_order,
           _source_file, _row_no, _ingested_at, _batch_id
    FROM bronze_products)
),
-- The cleansed products: latest accepted row per key.
cleansed_products AS (
    SELECT product_id, product_name, supplier_id, category_id, quantity_per_unit, unit_cost, unit_price, units_in_stock, units_on_order, _batch_id, _ingested_at, _row_no
    FROM classified_products
    WHERE error_type IS NULL
    QUALIFY row_number() OVER (PARTITION BY product_id
                               ORDER BY _ingested_at DESC, _batch_id DESC, _row_no DESC) = 1
)
