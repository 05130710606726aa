SELECT file_name, ifnull(found, 0) AS rows_loaded, expected_rows, rows_loaded - expected_rows AS difference,
    CASE WHEN found IS NULL AND expected_rows IS DISTINCT FROM 0 THEN 'not_loaded'
        ELSE ifnull(['short', 'match', 'over'][sign(difference) + 2], 'unknown') END AS verdict
FROM (SELECT _source_file AS file_name, count(*) AS found FROM loans_raw GROUP BY ALL)
FULL JOIN (
    SELECT DISTINCT ON (file_name) file_name, expected_rows FROM split_manifest
    ORDER BY file_name, written_at DESC, expected_rows DESC NULLS LAST
) USING (file_name)
