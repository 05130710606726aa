-- uses: star_join
SELECT date_key, grade, risk_segment, us_region, purpose_name, status_name, term_months, int_rate_band,
    count(*) AS loans, sum(is_default)::BIGINT AS defaults, sum(funded_amnt)::BIGINT AS funded,
    sum(loan_amnt)::BIGINT AS requested, sum(outstanding_principal)::BIGINT AS outstanding,
    sum(total_pymnt)::BIGINT AS payments, sum(net_loss_amount)::BIGINT AS net_loss,
    sum(fico_avg)::BIGINT AS fico_sum, sum(dti)::BIGINT AS dti_sum,
    sum(int_rate * funded_amnt)::BIGINT AS rate_funded_sum
FROM star_join
GROUP BY ALL
