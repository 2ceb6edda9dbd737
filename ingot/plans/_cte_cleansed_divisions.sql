-- Every divisions Bronze row classified: typed cells, raw cells, and the rejection reason.
classified_divisions AS (
    SELECT *,
           CASE WHEN raw_division_id IS NULL OR raw_division_name IS NULL THEN 'MISSING_VALUE'
                WHEN division_id IS NULL OR division_name IS NULL THEN 'CAST_FAILURE' END AS error_type,
           CASE WHEN raw_division_id IS NULL OR raw_division_name IS NULL THEN list_filter([CASE WHEN raw_division_id IS NULL THEN 'division_id' END, CASE WHEN raw_division_name IS NULL THEN 'division_name' END], lambda x: x IS NOT NULL)
                WHEN division_id IS NULL OR division_name IS NULL THEN list_filter([CASE WHEN division_id IS NULL THEN 'division_id' END, CASE WHEN division_name IS NULL THEN 'division_name' END], lambda x: x IS NOT NULL) END AS missing_columns
    FROM (
    SELECT "DivisionID" AS raw_division_id,
           "DivisionName" AS raw_division_name,
           CASE WHEN regexp_matches("DivisionID", '^\s*[+-]?[0-9]+(\.0*)?\s*$') THEN TRY_CAST(regexp_extract("DivisionID", '^\s*([+-]?[0-9]+)', 1) AS INTEGER) END AS division_id,
           "DivisionName" AS division_name,
           _source_file, _row_no, _ingested_at, _batch_id
    FROM bronze_divisions)
),
-- The cleansed divisions: latest accepted row per key.
cleansed_divisions AS (
    SELECT division_id, division_name, _batch_id, _ingested_at, _row_no
    FROM classified_divisions
    WHERE error_type IS NULL
    QUALIFY row_number() OVER (PARTITION BY division_id
                               ORDER BY _ingested_at DESC, _batch_id DESC, _row_no DESC) = 1
)
