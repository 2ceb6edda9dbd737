-- with: cleansed_orders, cleansed_shipments, cleansed_shippers
SELECT DISTINCT 'orders' AS source, shipper_id FROM cleansed_orders WHERE shipper_id NOT IN (SELECT shipper_id FROM cleansed_shippers)
UNION ALL
SELECT DISTINCT 'shipments', shipper_id FROM cleansed_shipments WHERE shipper_id NOT IN (SELECT shipper_id FROM cleansed_shippers)
