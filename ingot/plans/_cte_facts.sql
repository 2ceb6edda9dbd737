-- with: cleansed_orders, cleansed_order_details, cleansed_products, cleansed_shipments, dim_customers, dim_products, dim_shippers
-- One row per cleansed order; an undefined shipper falls back to the Unknown member.
fact_orders AS (
    SELECT o.order_id, c.customer_sk, s.shipper_sk,
           CAST(year(o.order_date) * 10000 + month(o.order_date) * 100 + day(o.order_date) AS INTEGER) AS date_id,
           o.order_date, o.freight
    FROM cleansed_orders o
    LEFT JOIN dim_customers c ON c.customer_id = o.customer_id AND c.is_current
    LEFT JOIN dim_shippers s ON s.is_current AND s.shipper_id =
        CASE WHEN o.shipper_id IN (SELECT shipper_id FROM cleansed_shippers) THEN o.shipper_id ELSE -1 END
),
fact_order_lines AS (
    SELECT d.order_id, d.line_no, p.product_sk, d.quantity, d.unit_price, cp.unit_cost, d.discount,
           CAST(d.quantity * d.unit_price * (1 - d.discount) AS DECIMAL(12,2)) AS revenue,
           CAST(d.quantity * cp.unit_cost AS DECIMAL(12,2)) AS cost,
           CAST(d.quantity * d.unit_price * (1 - d.discount) - d.quantity * cp.unit_cost AS DECIMAL(12,2)) AS margin
    FROM cleansed_order_details d
    LEFT JOIN cleansed_products cp ON cp.product_id = d.product_id
    LEFT JOIN dim_products p ON p.product_id = d.product_id AND p.is_current
),
fact_shipments AS (
    SELECT s.order_id, s.line_no, ds.shipper_sk,
           CAST(year(s.shipment_date) * 10000 + month(s.shipment_date) * 100 + day(s.shipment_date) AS INTEGER)
               AS shipment_date_id,
           s.shipment_date
    FROM cleansed_shipments s
    LEFT JOIN dim_shippers ds ON ds.shipper_id = s.shipper_id AND ds.is_current
)
