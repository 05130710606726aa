-- uses: star_join
SELECT *, row_number() OVER (ORDER BY default_rate DESC, vintage_era)::INTEGER AS card_no FROM (
    SELECT vintage_era, count(*) AS loans,
        round(sum(10000 * is_default) / count(*)) / 100 AS default_rate,
        round(sum(fico_avg) / count(*))::BIGINT AS avg_fico,
        round(sum(100 * int_rate) / count(*)) / 100 AS avg_rate
    FROM star_join
    GROUP BY ALL)
QUALIFY card_no <= 5
