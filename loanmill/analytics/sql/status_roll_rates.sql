-- uses: status_moves
SELECT from_status, to_status, count(*) AS moves, count(DISTINCT id) AS loans,
    count(*) / sum(count(*)) OVER (PARTITION BY from_status) AS roll_rate
FROM status_moves
GROUP BY from_status, to_status
