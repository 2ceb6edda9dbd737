-- with: facts
versions AS (SELECT *, min(valid_from) OVER (PARTITION BY customer_id) AS first_from FROM dim_customers)
SELECT o.order_id, o.customer_id, v.customer_sk, v.valid_from AS customer_valid_from, v.first_from > o.order_date AS before_history,
       v.company_name, v.contact_name, v.division_id, v.city, v.country, f.shipper_sk, f.date_id, o.order_date, o.freight
FROM cleansed_orders o JOIN fact_orders f USING (order_id)
LEFT JOIN versions v ON v.customer_id = o.customer_id AND (v.valid_from <= o.order_date OR v.valid_from = v.first_from)
    AND (v.valid_to IS NULL OR o.order_date < v.valid_to)
