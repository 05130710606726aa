-- uses: fct_loans, dim_loan_terms
SELECT term_months, int_rate_band, application_complexity, count(*) AS loans,
    sum(funded_amnt)::BIGINT AS funded, avg(is_default) AS default_rate,
    fsum(expected_annual_interest) AS expected_interest, sum(net_loss_amount)::BIGINT AS net_loss,
    sum(net_loss_amount) / sum(funded_amnt) AS loss_rate
FROM fct_loans JOIN dim_loan_terms USING (loan_terms_key)
GROUP BY ALL
