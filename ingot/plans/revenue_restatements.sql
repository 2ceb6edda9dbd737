-- with: cleansed_orders, cleansed_order_details
loads AS (
    SELECT DISTINCT _ingested_at AS t, _batch_id AS b FROM bronze_orders
    UNION SELECT DISTINCT _ingested_at, _batch_id FROM bronze_order_details
),
-- Both cleansed tables as they stood after every load, each built anew.
orders_then AS (
    SELECT t, b, order_id, CAST(year(order_date) * 10000 + month(order_date) * 100 + 1 AS INTEGER) AS date_id
    FROM loads JOIN classified_orders ON error_type IS NULL AND (_ingested_at < t OR (_ingested_at = t AND _batch_id <= b))
    QUALIFY row_number() OVER (PARTITION BY t, b, order_id ORDER BY _ingested_at DESC, _batch_id DESC, _row_no DESC) = 1
),
lines_then AS (
    SELECT t, b, order_id, CAST(quantity * unit_price * (1 - discount) AS DECIMAL(12,2)) AS revenue
    FROM loads JOIN classified_order_details ON error_type IS NULL AND (_ingested_at < t OR (_ingested_at = t AND _batch_id <= b))
    QUALIFY row_number() OVER (PARTITION BY t, b, order_id, line_no ORDER BY _ingested_at DESC, _batch_id DESC, _row_no DESC) = 1
),
reported AS (SELECT t, b, date_id, sum(revenue) AS revenue FROM orders_then JOIN lines_then USING (t, b, order_id) GROUP BY ALL),
months AS (SELECT DISTINCT date_id FROM reported),
history AS (
    SELECT b AS batch_id, t AS ingested_at, date_id, lag(revenue) OVER (PARTITION BY date_id ORDER BY t, b) AS revenue_before, revenue AS revenue_after
    FROM loads CROSS JOIN months LEFT JOIN reported USING (t, b, date_id)
)
SELECT *, revenue_before IS NOT NULL AS restated FROM history WHERE revenue_before IS DISTINCT FROM revenue_after
