SELECT audit_id, source_file AS file_name, rows_loaded AS row_count,
    rows_loaded + rows_rejected AS row_parsed, status, started_at AS last_load_time
FROM audit_log
WHERE layer = 'BRONZE' AND table_name = 'LOANS_RAW'
QUALIFY started_at >= max(started_at) OVER () - INTERVAL 60 MINUTE
