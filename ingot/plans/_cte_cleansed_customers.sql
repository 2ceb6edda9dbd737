-- Every customers Bronze row classified: typed cells, raw cells, and the rejection reason.
classified_customers AS (
    SELECT *,
           CASE WHEN raw_customer_id IS NULL OR raw_company_name IS NULL OR raw_country IS NULL OR raw_division_id IS NULL THEN 'MISSING_VALUE'
                WHEN customer_id IS NULL OR company_name IS NULL OR country IS NULL OR division_id IS NULL THEN 'CAST_FAILURE' END AS error_type,
           CASE WHEN raw_customer_id IS NULL OR raw_company_name IS NULL OR raw_country IS NULL OR raw_division_id IS NULL THEN list_filter([CASE WHEN raw_customer_id IS NULL THEN 'customer_id' END, CASE WHEN raw_company_name IS NULL THEN 'company_name' END, CASE WHEN raw_country IS NULL THEN 'country' END, CASE WHEN raw_division_id IS NULL THEN 'division_id' END], lambda x: x IS NOT NULL)
                WHEN customer_id IS NULL OR company_name IS NULL OR country IS NULL OR division_id IS NULL THEN list_filter([CASE WHEN customer_id IS NULL THEN 'customer_id' END, CASE WHEN company_name IS NULL THEN 'company_name' END, CASE WHEN country IS NULL THEN 'country' END, CASE WHEN division_id IS NULL THEN 'division_id' END], lambda x: x IS NOT NULL) END AS missing_columns
    FROM (
    SELECT "CustomerID" AS raw_customer_id,
           "CompanyName" AS raw_company_name,
           "ContactName" AS raw_contact_name,
           "City" AS raw_city,
           "Country" AS raw_country,
           "DivisionID" AS raw_division_id,
           "Address" AS raw_address,
           "Fax" AS raw_fax,
           "Phone" AS raw_phone,
           "PostalCode" AS raw_postal_code,
           "StateProvince" AS raw_state_province,
           CASE WHEN regexp_matches("CustomerID", '^\s*[+-]?[0-9]+(\.0*)?\s*$') THEN TRY_CAST(regexp_extract("CustomerID", '^\s*([+-]?[0-9]+)', 1) AS INTEGER) END AS customer_id,
           "CompanyName" AS company_name,
           "ContactName" AS contact_name,
           "City" AS city,
           "Country" AS country,
           CASE WHEN regexp_matches("DivisionID", '^\s*[+-]?[0-9]+(\.0*)?\s*$') THEN TRY_CAST(regexp_extract("DivisionID", '^\s*([+-]?[0-9]+)', 1) AS INTEGER) END AS division_id,
           "Address" AS address,
           "Fax" AS fax,
           "Phone" AS phone,
           "PostalCode" AS postal_code,
           "StateProvince" AS state_province,
           _source_file, _row_no, _ingested_at, _batch_id
    FROM bronze_customers)
),
-- The cleansed customers: latest accepted row per key.
cleansed_customers AS (
    SELECT customer_id, company_name, contact_name, city, country, division_id, address, fax, phone, postal_code, state_province, _batch_id, _ingested_at, _row_no
    FROM classified_customers
    WHERE error_type IS NULL
    QUALIFY row_number() OVER (PARTITION BY customer_id
                               ORDER BY _ingested_at DESC, _batch_id DESC, _row_no DESC) = 1
)
