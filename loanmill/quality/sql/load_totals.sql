-- uses: rows_per_file
SELECT *, rows_loaded - expected_rows AS difference FROM (
    SELECT count(*) AS files, count(*) FILTER (verdict <> 'match') AS mismatched_files,
        ifnull(sum(rows_loaded), 0)::BIGINT AS rows_loaded, ifnull(sum(expected_rows), 0)::BIGINT AS expected_rows
    FROM rows_per_file)
