-- Every shippers Bronze row classified: typed cells, raw cells, and the rejection reason.
classified_shippers AS (
    SELECT *,
           CASE WHEN raw_shipper_id IS NULL OR raw_company_name IS NULL THEN 'MISSING_VALUE'
                WHEN shipper_id IS NULL OR company_name IS NULL THEN 'CAST_FAILURE' END AS error_type,
           CASE WHEN raw_shipper_id IS NULL OR raw_company_name IS NULL THEN list_filter([CASE WHEN raw_shipper_id IS NULL THEN 'shipper_id' END, CASE WHEN raw_company_name IS NULL THEN 'company_name' END], lambda x: x IS NOT NULL)
                WHEN shipper_id IS NULL OR company_name IS NULL THEN list_filter([CASE WHEN shipper_id IS NULL THEN 'shipper_id' END, CASE WHEN company_name IS NULL THEN 'company_name' END], lambda x: x IS NOT NULL) END AS missing_columns
    FROM (
    SELECT "ShipperID" AS raw_shipper_id,
           "CompanyName" AS raw_company_name,
           CASE WHEN regexp_matches("ShipperID", '^\s*[+-]?[0-9]+(\.0*)?\s*$') THEN TRY_CAST(regexp_extract("ShipperID", '^\s*([+-]?[0-9]+)', 1) AS INTEGER) END AS shipper_id,
           "CompanyName" AS company_name,
           _source_file, _row_no, _ingested_at, _batch_id
    FROM bronze_shippers)
),
-- The cleansed shippers: latest accepted row per key.
cleansed_shippers AS (
    SELECT shipper_id, company_name, _batch_id, _ingested_at, _row_no
    FROM classified_shippers
    WHERE error_type IS NULL
    QUALIFY row_number() OVER (PARTITION BY shipper_id
                               ORDER BY _ingested_at DESC, _batch_id DESC, _row_no DESC) = 1
)
