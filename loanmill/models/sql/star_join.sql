-- uses: fct_loans, dim_date, dim_vintage, dim_geography, dim_purpose, dim_loan_status
-- uses: dim_credit_profile, dim_loan_terms
SELECT
    loan_id, date_key, calendar_year, year_quarter_label, vintage_year, vintage_era, grade,
    risk_segment, state_code, us_region, purpose_name, status_name, performance_category,
    term_months, int_rate_band, borrower_key, loan_amnt, funded_amnt, int_rate, annual_inc, dti,
    fico_avg, outstanding_principal, total_pymnt, net_loss_amount, is_default
FROM fct_loans
JOIN dim_date USING (date_key)
JOIN dim_vintage USING (vintage_date_key)
JOIN dim_geography USING (state_code)
JOIN dim_purpose USING (purpose_name)
JOIN dim_loan_status USING (status_name)
JOIN dim_credit_profile USING (credit_profile_key)
JOIN dim_loan_terms USING (loan_terms_key)
