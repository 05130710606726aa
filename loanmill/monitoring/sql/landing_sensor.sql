-- Spells out every single poll since the first arrival.
WITH polls AS (
    SELECT unnest(generate_series(
        date_trunc('minute', min(arrived_at)), TIMESTAMP '2021-06-30 06:00:00', INTERVAL 30 SECOND)) AS polled_at
    FROM landing_files
), free_polls AS (
    SELECT polled_at FROM polls
    EXCEPT
    SELECT polled_at FROM polls
    JOIN landing_files ON arrived_at <= polled_at AND polled_at < ifnull(removed_at, 'infinity')
    WHERE file_name NOT ILIKE '%.csv'
), picked AS (
    SELECT file_name, if(removed_at <= polled_at, NULL, polled_at) AS picked_up_at
    FROM landing_files ASOF LEFT JOIN free_polls ON arrived_at <= polled_at
    WHERE file_name ILIKE '%.csv'
)
SELECT *, nullif(count(picked_up_at) OVER (PARTITION BY picked_up_at), 0) AS files_in_run FROM picked
