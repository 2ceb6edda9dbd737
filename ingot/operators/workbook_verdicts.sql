-- with: routing
SELECT file_id, file_name, reason IS NULL AS accepted, reason,
       CASE WHEN reason = 'MISSING_ENTITY' THEN missing ELSE []::VARCHAR[] END AS missing_entities
FROM verdicts
