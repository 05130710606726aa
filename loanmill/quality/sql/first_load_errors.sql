-- uses: landing_records
WITH first_errors AS (
    SELECT file_name, min(line_no) AS first_error_line, arg_min(line_text, line_no) AS line,
        regexp_extract(line, '^(("([^"]|"")*"|[^",][^,]*)?,)*') AS intact,
        len(regexp_extract_all(intact, '("([^"]|"")*"|[^,]*),'))::INTEGER + 1 AS first_error_field,
        replace(line[length(intact) + 2:], '""', '') AS after_opening_quote
    FROM landing_records WHERE fields IS NULL
    GROUP BY file_name
), counts AS (
    SELECT file_name, count(fields) AS row_count, count(line_no) AS row_parsed
    FROM (SELECT DISTINCT file_name FROM landing_lines WHERE file_name ILIKE '%.csv')
    LEFT JOIN landing_records USING (file_name)
    GROUP BY file_name
)
SELECT file_name, row_count, row_parsed, if(row_count = row_parsed, 'SUCCESS', 'PARTIAL') AS status,
    first_error_line, first_error_field,
    (SELECT list(column_name)[:151] FROM (DESCRIBE loans_raw))[first_error_field] AS first_error_column,
    CASE contains(after_opening_quote, '"') WHEN true THEN 'text_after_quote' WHEN false THEN 'unclosed_quote' END
        AS first_error_message
FROM counts LEFT JOIN first_errors USING (file_name)
