-- with: cleansed_customers
names AS (
    SELECT customer_id, regexp_replace(lower(company_name), '[\s\x0B\x1C-\x1F\x{85}\p{Z}]', '', 'g') AS name,
           regexp_replace(lower(country), '[\s\x0B\x1C-\x1F\x{85}\p{Z}]', '', 'g') AS country
    FROM cleansed_customers
),
-- Links between any two customers, found by comparing all of them.
links AS (
    SELECT a.customer_id AS a, b.customer_id AS b
    FROM names a JOIN names b ON a.country = b.country AND a.country <> '' AND a.name <> '' AND b.name <> ''
     AND abs(length(a.name) - length(b.name)) <= 1
    WHERE a.name = b.name OR EXISTS (
        SELECT 1 FROM range(0, greatest(length(a.name), length(b.name))) p(i)
        WHERE a.name[:i] = b.name[:i]
          AND CASE WHEN length(a.name) = length(b.name) THEN a.name[i + 2:] = b.name[i + 2:]
                   WHEN length(a.name) > length(b.name) THEN a.name[i + 2:] = b.name[i + 1:]
                   ELSE a.name[i + 1:] = b.name[i + 2:] END)
),
reached AS (
    SELECT rec.a, rec.b FROM (
        WITH RECURSIVE walk AS (SELECT a, b FROM links UNION SELECT walk.a, links.b FROM walk JOIN links ON links.a = walk.b)
        SELECT a, b FROM walk) rec
)
SELECT a AS customer_id, min(b) AS group_id, count(*) AS group_size FROM reached GROUP BY a HAVING count(*) > 1
