-- uses: star_join
SELECT *, row_number() OVER (ORDER BY default_rate DESC, state_code)::INTEGER AS row_no FROM (
    SELECT us_region, state_code, count(*) AS loans,
        round(sum(funded_amnt) / 1e5) / 10 AS funded_m,
        round(sum(10000 * is_default) / count(*)) / 100 AS default_rate,
        round(sum(fico_avg) / count(*))::BIGINT AS avg_fico,
        round(sum(100 * int_rate) / count(*)) / 100 AS avg_rate,
        round(sum(net_loss_amount) / 1e4)::BIGINT / 100 AS net_loss_m
    FROM star_join
    GROUP BY ALL)
WHERE loans >= 100
