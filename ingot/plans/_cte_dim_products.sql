-- with: cleansed_products
-- Loads of the product dimension: every Bronze batch, numbered in ingestion order.
product_loads AS (
    SELECT _batch_id, max(_ingested_at) AS load_at,
           row_number() OVER (ORDER BY max(_ingested_at), _batch_id) AS load_no
    FROM bronze_products GROUP BY _batch_id
),
product_states AS (
    SELECT c.product_id, c.product_name, c.category_id, c.quantity_per_unit, l.load_at, l.load_no
    FROM classified_products c JOIN product_loads l USING (_batch_id)
    WHERE c.error_type IS NULL
    QUALIFY row_number() OVER (PARTITION BY c.product_id, c._batch_id ORDER BY c._row_no DESC) = 1
),
product_versions AS (
    SELECT *, lead(load_at) OVER (PARTITION BY product_id ORDER BY load_at, load_no) AS valid_to
    FROM (
        SELECT *, lag(product_name) OVER w AS p1, lag(category_id) OVER w AS p2,
               lag(quantity_per_unit) OVER w AS p3, lag(load_no) OVER w AS prev_load
        FROM product_states
        WINDOW w AS (PARTITION BY product_id ORDER BY load_at, load_no))
    WHERE prev_load IS NULL OR product_name IS DISTINCT FROM p1 OR category_id IS DISTINCT FROM p2
       OR quantity_per_unit IS DISTINCT FROM p3
),
dim_products AS (
    SELECT CAST(load_no * 4294967296 + (product_id + 2147483648) AS BIGINT) AS product_sk,
           product_id, product_name, category_id, quantity_per_unit,
           load_at AS valid_from, valid_to, valid_to IS NULL AS is_current
    FROM product_versions
)
