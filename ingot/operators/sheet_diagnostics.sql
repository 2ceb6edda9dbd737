-- with: routing
SELECT r.file_id, r.sheet_no, r.sheet_name, e.entity,
       list_sort(list_filter(e.required, lambda h: NOT list_contains(r.headers, h))) AS missing
FROM routed r, entity_headers e
WHERE len(r.candidates) = 0
  AND len(list_filter(e.required, lambda h: list_contains(r.headers, h))) > 0
