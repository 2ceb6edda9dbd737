-- with: cleansed_orders
SELECT order_id, order_date, customer_id, employee_id, shipper_id, freight
FROM cleansed_orders
