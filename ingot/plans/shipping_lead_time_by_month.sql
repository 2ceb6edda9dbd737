-- with: cleansed_orders, cleansed_order_details, cleansed_shipments
lines AS (
    SELECT CAST(strftime(o.order_date, '%Y%m01') AS INTEGER) AS date_id, o.shipper_id, s.order_id IS NOT NULL AS shipped,
           date_diff('day', o.order_date, s.shipment_date) AS days
    FROM cleansed_order_details d JOIN cleansed_orders o USING (order_id)
    LEFT JOIN cleansed_shipments s ON s.order_id = d.order_id AND s.line_no = d.line_no)
SELECT date_id, shipper_id, count(*) AS order_lines, count(*) FILTER (shipped) AS shipped_lines, count(*) FILTER (days < 0) AS dated_before_order,
       avg(days) FILTER (days >= 0) AS avg_days, max(days) FILTER (days >= 0) AS max_days
FROM lines GROUP BY date_id, shipper_id
