-- uses: clean_loans
SELECT ifnull(letter, 'All') AS grade, ifnull(band::VARCHAR, 'All') AS fico_band, count(*) AS loans,
    sum(is_default)::BIGINT AS defaults, defaults / loans AS default_rate, sum(int_rate) / loans AS avg_rate
FROM (SELECT grade AS letter, fico_avg // 20 * 20 AS band, is_default, int_rate FROM clean_loans)
GROUP BY CUBE (letter, band)
HAVING count(*) > 0
