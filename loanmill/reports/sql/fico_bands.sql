-- uses: star_join
SELECT fico_avg // 20 * 20 AS fico_band, count(*) AS loans,
    round(sum(10000 * is_default) / count(*)) / 100 AS default_rate
FROM star_join
GROUP BY ALL
