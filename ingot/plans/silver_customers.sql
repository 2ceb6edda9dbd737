-- with: cleansed_customers
SELECT customer_id, company_name, contact_name, city, country, division_id, address, fax, phone, postal_code, state_province
FROM cleansed_customers
