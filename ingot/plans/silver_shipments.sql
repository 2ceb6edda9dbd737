-- with: cleansed_shipments
SELECT order_id, line_no, shipper_id, customer_id, product_id, employee_id, shipment_date
FROM cleansed_shipments
