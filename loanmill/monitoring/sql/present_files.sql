-- The landing folder at 2021-06-30 06:00:00.
SELECT *, file_name ILIKE '%.csv' AS is_csv FROM landing_files
WHERE arrived_at <= TIMESTAMP '2021-06-30 06:00:00' AND ifnull(removed_at > TIMESTAMP '2021-06-30 06:00:00', true)
