-- with: routing
SELECT file_id, file_name, CASE WHEN reason IS NULL THEN 'processed' ELSE 'failed' END AS outcome, reason,
       CASE WHEN count(*) FILTER (WHERE reason IS NOT NULL) OVER () = 0 THEN 'SUCCESS'
            ELSE 'PARTIAL_FAILURE' END AS run_status
FROM verdicts
