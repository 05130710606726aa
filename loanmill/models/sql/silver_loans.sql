-- uses: current_loans
SELECT
    loan_id, loan_amnt, funded_amnt, term_months, int_rate, installment, grade, sub_grade,
    emp_title, emp_length, emp_length_bucket, home_ownership, annual_inc, income_band,
    verification_status, issue_date, vintage_year, vintage_quarter, loan_status, purpose,
    purpose_category, dti, delinq_2yrs, credit_history_years, fico_range_low, fico_range_high,
    fico_avg, risk_segment, inq_last_6mths, open_acc, pub_rec, revol_bal, revol_util, total_acc,
    outstanding_principal, total_pymnt, recoveries, application_type, mort_acc,
    pub_rec_bankruptcies, addr_state, us_region, is_default, int_rate_band, borrower_key,
    credit_profile_key, loan_terms_key, is_dq_passed, dq_fail_reasons, _source_file, _loaded_at
FROM current_loans
