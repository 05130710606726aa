SELECT audit_id, layer, table_name, started_at, rows_loaded,
    lag(rows_loaded) OVER builds AS previous_rows, rows_loaded - previous_rows AS row_change,
    failed - lag(failed, 1, 0) OVER builds AS failures_since, lead(audit_id) OVER builds IS NULL AS is_latest
FROM (
    SELECT *, count(*) FILTER (status = 'FAILED')
        OVER (PARTITION BY layer, table_name ORDER BY started_at, audit_id) AS failed
    FROM audit_log WHERE layer IN ('SILVER', 'GOLD'))
WHERE status = 'SUCCESS'
WINDOW builds AS (PARTITION BY layer, table_name ORDER BY started_at, audit_id)
