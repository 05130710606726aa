-- uses: ranked_deliveries
SELECT id, count(*) AS deliveries, count(DISTINCT _source_file) AS files, count(DISTINCT _loaded_at) AS loads,
    min(_loaded_at) AS first_loaded_at, max(_loaded_at) AS last_loaded_at,
    count(DISTINCT contents) AS variants,
    count(DISTINCT contents) FILTER (is_newest) > 1 AS latest_is_contested
FROM (
    SELECT id, _source_file, _loaded_at, _loaded_at = max(_loaded_at) OVER (PARTITION BY id) AS is_newest,
        [*COLUMNS(* EXCLUDE (_source_file, _loaded_at, last_pymnt_d, precedence))] AS contents
    FROM ranked_deliveries WHERE id IS NOT NULL)
GROUP BY id
HAVING count(*) > 1
