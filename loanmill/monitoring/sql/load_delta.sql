SELECT _loaded_at, count(DISTINCT _source_file) AS files,
    (sum(count(*)) OVER so_far - count(*))::BIGINT AS rows_before, count(*) AS rows_added,
    (sum(count(*)) OVER so_far)::BIGINT AS rows_after,
    count(DISTINCT id) FILTER (_loaded_at = first_seen) AS new_loans,
    count(DISTINCT id) FILTER (_loaded_at > first_seen) AS redelivered_loans
FROM (SELECT id, _source_file, _loaded_at, min(_loaded_at) OVER (PARTITION BY id) AS first_seen FROM loans_raw)
GROUP BY _loaded_at
WINDOW so_far AS (ORDER BY _loaded_at)
