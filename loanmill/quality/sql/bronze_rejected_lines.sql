-- uses: landing_records
SELECT file_name, line_no,
    CASE WHEN len(fields) < 151 THEN 'too_few_fields' WHEN len(fields) > 151 THEN 'too_many_fields'
        ELSE 'bad_quoting' END AS problem,
    len(fields)::INTEGER AS field_count, fields IS NOT NULL AS is_loaded, line_text
FROM landing_records
WHERE len(fields) IS DISTINCT FROM 151
