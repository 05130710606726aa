-- uses: fct_loans
SELECT vintage_date_key, year(vintage_date_key)::INTEGER AS vintage_year, count(*) AS loans,
    sum(funded_amnt)::BIGINT AS funded, sum(is_default)::BIGINT AS defaults,
    defaults / loans AS default_rate, sum(fico_avg) / loans AS avg_fico,
    sum(int_rate * funded_amnt) / funded AS wavg_rate, sum(net_loss_amount)::BIGINT AS net_loss
FROM fct_loans
GROUP BY vintage_date_key
