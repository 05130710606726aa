-- uses: star_join
SELECT *, row_number() OVER (ORDER BY funded_m DESC, status_name)::INTEGER AS row_no FROM (
    SELECT status_name, performance_category, count(*) AS loans,
        round(sum(funded_amnt) / 1e5) / 10 AS funded_m,
        round(sum(100 * int_rate) / count(*)) / 100 AS avg_rate,
        round(sum(fico_avg) / count(*))::BIGINT AS avg_fico,
        round(sum(outstanding_principal) / 1e5) / 10 AS outstanding_m,
        round(sum(net_loss_amount) / 1e5)::BIGINT / 10 AS net_loss_m
    FROM star_join
    GROUP BY ALL)
