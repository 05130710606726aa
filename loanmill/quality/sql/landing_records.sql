-- The records of the CSV landing files with their fields, which are null if the quoting is broken.
SELECT file_name, line_no, line_text,
    CASE WHEN ',' || line_text SIMILAR TO '(,("([^"]|"")*"|[^",][^,]*)?)+' THEN [
        if(field LIKE '"%', replace(field[2:-2], '""', '"'), field)
        FOR field IN regexp_extract_all(',' || line_text, ',("(?:[^"]|"")*"|[^,]*)', 1)
    ] END AS fields
FROM landing_lines
WHERE file_name ILIKE '%.csv' AND line_no > 1 AND line_text <> ''
