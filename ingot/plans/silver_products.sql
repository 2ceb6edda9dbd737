-- with: cleansed_products
SELECT product_id, product_name, supplier_id, category_id, quantity_per_unit, unit_cost, unit_price, units_in_stock, units_on_order
FROM cleansed_products
