-- uses: current_loans
SELECT loan_id, fico_avg, risk_segment, credit_history_years, vintage_year, vintage_quarter,
    loan_age_months, is_default, income_band, int_rate_band, revol_util_band
FROM current_loans
