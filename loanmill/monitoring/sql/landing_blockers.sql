-- Spells out every single poll since the first arrival.
WITH polls AS (
    SELECT unnest(generate_series(
        date_trunc('minute', min(arrived_at)), TIMESTAMP '2021-06-30 06:00:00', INTERVAL 30 SECOND)) AS polled_at
    FROM landing_files
)
SELECT file_name, min(polled_at) AS first_blocked_at, count(*) AS blocked_polls,
    max(polled_at) = TIMESTAMP '2021-06-30 06:00:00' AS is_blocking
FROM polls JOIN landing_files ON arrived_at <= polled_at AND polled_at < ifnull(removed_at, 'infinity')
WHERE file_name NOT ILIKE '%.csv'
GROUP BY file_name
