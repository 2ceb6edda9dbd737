-- with: cleansed_order_details
SELECT order_id, line_no, product_id, quantity, unit_price, discount
FROM cleansed_order_details
