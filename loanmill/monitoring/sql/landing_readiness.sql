-- uses: present_files
SELECT count(*) FILTER (is_csv) AS csv_files, count(*) FILTER (NOT is_csv) AS blocking_files,
    min(arrived_at) FILTER (NOT is_csv) AS oldest_blocking_arrival, blocking_files = 0 AS is_fit_for_run
FROM present_files
