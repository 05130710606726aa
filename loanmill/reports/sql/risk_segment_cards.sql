-- uses: star_join
SELECT *, row_number() OVER (ORDER BY default_rate, risk_segment)::INTEGER AS card_no,
    row_number() OVER (ORDER BY default_rate DESC, risk_segment)::INTEGER AS bar_no
FROM (
    SELECT risk_segment, count(*) AS loans,
        round(sum(10000 * is_default) / count(*)) / 100 AS default_rate,
        round(sum(fico_avg) / count(*))::BIGINT AS avg_fico,
        round(sum(100 * int_rate) / count(*)) / 100 AS avg_rate,
        round(sum(net_loss_amount) / 1e4)::BIGINT / 100 AS net_loss_m
    FROM star_join
    GROUP BY ALL)
