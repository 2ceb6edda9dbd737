-- with: facts
SELECT f.n AS fact_count, s.n AS silver_count, f.n - s.n AS row_diff
FROM (SELECT count(*) AS n FROM fact_orders) f, (SELECT count(*) AS n FROM cleansed_orders) s
