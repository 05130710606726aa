SELECT *, (
    SELECT count(*) FROM landing_files AS csv
    WHERE csv.file_name ILIKE '%.csv' AND csv.arrived_at >= stay.arrived_at AND csv.arrived_at < blocked_until
) AS csv_arrivals
FROM (
    SELECT file_name, arrived_at, ifnull(removed_at > TIMESTAMP '2021-06-30 06:00:00', true) AS still_present,
        if(still_present, TIMESTAMP '2021-06-30 06:00:00', removed_at) AS blocked_until
    FROM landing_files
    WHERE file_name NOT ILIKE '%.csv' AND arrived_at <= TIMESTAMP '2021-06-30 06:00:00'
) AS stay
