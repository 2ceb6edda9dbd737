-- Every categories Bronze row classified: typed cells, raw cells, and the rejection reason.
classified_categories AS (
    SELECT *,
           CASE WHEN raw_category_id IS NULL OR raw_category_name IS NULL THEN 'MISSING_VALUE'
                WHEN category_id IS NULL OR category_name IS NULL THEN 'CAST_FAILURE' END AS error_type,
           CASE WHEN raw_category_id IS NULL OR raw_category_name IS NULL THEN list_filter([CASE WHEN raw_category_id IS NULL THEN 'category_id' END, CASE WHEN raw_category_name IS NULL THEN 'category_name' END], lambda x: x IS NOT NULL)
                WHEN category_id IS NULL OR category_name IS NULL THEN list_filter([CASE WHEN category_id IS NULL THEN 'category_id' END, CASE WHEN category_name IS NULL THEN 'category_name' END], lambda x: x IS NOT NULL) END AS missing_columns
    FROM (
    SELECT "CategoryID" AS raw_category_id,
           "CategoryName" AS raw_category_name,
           "Description" AS raw_description,
           CASE WHEN regexp_matches("CategoryID", '^\s*[+-]?[0-9]+(\.0*)?\s*$') THEN TRY_CAST(regexp_extract("CategoryID", '^\s*([+-]?[0-9]+)', 1) AS INTEGER) END AS category_id,
           "CategoryName" AS category_name,
           "Description" AS description,
           _source_file, _row_no, _ingested_at, _batch_id
    FROM bronze_categories)
),
-- The cleansed categories: latest accepted row per key.
cleansed_categories AS (
    SELECT category_id, category_name, description, _batch_id, _ingested_at, _row_no
    FROM classified_categories
    WHERE error_type IS NULL
    QUALIFY row_number() OVER (PARTITION BY category_id
                               ORDER BY _ingested_at DESC, _batch_id DESC, _row_no DESC) = 1
)
