WITH headers AS (
    SELECT file_name, regexp_replace(arg_min(line_text, line_no), '^' || chr(65279), '') AS header,
        CASE WHEN ',' || header SIMILAR TO '(,("([^"]|"")*"|[^",][^,]*)?)+' THEN [
            translate(trim(if(field LIKE '"%', replace(field[2:-2], '""', '"'), field), ' '),
                'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
            FOR field IN regexp_extract_all(',' || header, ',("(?:[^"]|"")*"|[^,]*)', 1)
        ] END AS found
    FROM landing_lines WHERE file_name ILIKE '%.csv'
    GROUP BY file_name
), positions AS (
    SELECT *, unnest(range(1, greatest(len(found), 151) + 1)) AS place
    FROM headers, (SELECT list(replace(column_name, 'loan_desc', 'desc'))[:151] AS wanted FROM (DESCRIBE loans_raw))
    WHERE found IS NOT NULL
), figures AS (
    SELECT file_name, max(len(found))::INTEGER AS field_count,
        (count(*) FILTER (NOT list_contains(found, wanted[place])))::INTEGER AS missing_columns,
        (count(*) FILTER (list_contains(found, wanted[place]) AND found[place] IS DISTINCT FROM wanted[place]))::INTEGER
            AS moved_columns,
        (min(place) FILTER (found[place] IS DISTINCT FROM wanted[place]))::INTEGER AS first_mismatch
    FROM positions GROUP BY file_name
)
SELECT file_name,
    CASE WHEN found IS NULL THEN 'unreadable' WHEN first_mismatch IS NULL THEN 'match'
        WHEN missing_columns = 151 THEN 'no_header'
        WHEN missing_columns = 0 AND field_count = 151 THEN 'reordered' ELSE 'different' END AS verdict,
    field_count, missing_columns, moved_columns, first_mismatch
FROM headers LEFT JOIN figures USING (file_name)
