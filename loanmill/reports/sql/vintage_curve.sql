-- uses: star_join
SELECT vintage_year, count(*) AS loans,
    round(sum(10000 * is_default) / count(*)) / 100 AS default_rate,
    round(sum(100 * int_rate) / count(*)) / 100 AS avg_rate,
    round(sum(funded_amnt) / 1e5) / 10 AS funded_m
FROM star_join
GROUP BY ALL
