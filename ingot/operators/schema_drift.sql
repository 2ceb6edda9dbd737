-- with: routing
SELECT DISTINCT r.file_id, r.sheet_no, r.candidates[1] AS entity, h.header
FROM routed r JOIN entity_headers e ON e.entity = r.candidates[1]
CROSS JOIN unnest(r.headers) AS h(header)
WHERE len(r.candidates) = 1 AND NOT list_contains(e.required || e.optional, h.header)
