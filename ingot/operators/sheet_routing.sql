-- with: routing
SELECT file_id, sheet_no, sheet_name,
       CASE len(candidates) WHEN 1 THEN 'MATCHED' WHEN 0 THEN 'UNMATCHED' ELSE 'AMBIGUOUS' END AS status,
       CASE WHEN len(candidates) = 1 THEN candidates[1] END AS entity, candidates
FROM routed
