-- with: routing
SELECT file_id, file_name, landed_at FROM scanned
