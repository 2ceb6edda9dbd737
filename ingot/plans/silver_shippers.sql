-- with: cleansed_shippers
SELECT shipper_id, company_name
FROM cleansed_shippers
