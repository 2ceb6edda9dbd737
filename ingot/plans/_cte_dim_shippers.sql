-- with: cleansed_shippers
-- Loads of the shipper dimension: every Bronze batch, numbered in ingestion order.
shipper_loads AS (
    SELECT _batch_id, max(_ingested_at) AS load_at,
           row_number() OVER (ORDER BY max(_ingested_at), _batch_id) AS load_no
    FROM bronze_shippers GROUP BY _batch_id
),
-- Shipper states, plus the Unknown member (-1) at the first load.
shipper_states AS (
    SELECT c.shipper_id, c.company_name, l.load_at, l.load_no
    FROM classified_shippers c JOIN shipper_loads l USING (_batch_id)
    WHERE c.error_type IS NULL AND c.shipper_id <> -1
    QUALIFY row_number() OVER (PARTITION BY c.shipper_id, c._batch_id ORDER BY c._row_no DESC) = 1
    UNION ALL
    SELECT -1, 'Unknown Shipper', load_at, load_no FROM shipper_loads WHERE load_no = 1
),
shipper_versions AS (
    SELECT *, lead(load_at) OVER (PARTITION BY shipper_id ORDER BY load_at, load_no) AS valid_to
    FROM (
        SELECT *, lag(company_name) OVER w AS p1, lag(load_no) OVER w AS prev_load
        FROM shipper_states
        WINDOW w AS (PARTITION BY shipper_id ORDER BY load_at, load_no))
    WHERE prev_load IS NULL OR company_name IS DISTINCT FROM p1
),
dim_shippers AS (
    SELECT CAST(load_no * 4294967296 + (shipper_id + 2147483648) AS BIGINT) AS shipper_sk,
           shipper_id, company_name, load_at AS valid_from, valid_to, valid_to IS NULL AS is_current
    FROM shipper_versions
)
