-- with: facts, dim_date
SELECT CAST(year(shipment_date) * 10000 + month(shipment_date) * 100 + 1 AS INTEGER) AS shipment_month_id, count(*) AS lines
FROM fact_shipments WHERE shipment_date_id NOT IN (SELECT date_id FROM dim_date) GROUP BY 1
