-- with: cleansed_customers
-- Loads of the customer dimension: every Bronze batch, numbered in ingestion order.
customer_loads AS (
    SELECT _batch_id, max(_ingested_at) AS load_at,
           row_number() OVER (ORDER BY max(_ingested_at), _batch_id) AS load_no
    FROM bronze_customers GROUP BY _batch_id
),
-- A key's state after each load it appears in: its last accepted row in that batch.
customer_states AS (
    SELECT c.customer_id, c.company_name, c.contact_name, c.division_id, c.city, c.country, l.load_at, l.load_no
    FROM classified_customers c JOIN customer_loads l USING (_batch_id)
    WHERE c.error_type IS NULL
    QUALIFY row_number() OVER (PARTITION BY c.customer_id, c._batch_id ORDER BY c._row_no DESC) = 1
),
-- A version starts at a key's first state and wherever a tracked attribute changes.
customer_versions AS (
    SELECT *, lead(load_at) OVER (PARTITION BY customer_id ORDER BY load_at, load_no) AS valid_to
    FROM (
        SELECT *, lag(company_name) OVER w AS p1, lag(contact_name) OVER w AS p2, lag(division_id) OVER w AS p3,
               lag(city) OVER w AS p4, lag(country) OVER w AS p5, lag(load_no) OVER w AS prev_load
        FROM customer_states
        WINDOW w AS (PARTITION BY customer_id ORDER BY load_at, load_no))
    WHERE prev_load IS NULL OR company_name IS DISTINCT FROM p1 OR contact_name IS DISTINCT FROM p2
       OR division_id IS DISTINCT FROM p3 OR city IS DISTINCT FROM p4 OR country IS DISTINCT FROM p5
),
dim_customers AS (
    SELECT CAST(load_no * 4294967296 + (customer_id + 2147483648) AS BIGINT) AS customer_sk,
           customer_id, company_name, contact_name, division_id, city, country,
           load_at AS valid_from, valid_to, valid_to IS NULL AS is_current
    FROM customer_versions
)
