-- uses: clean_loans
SELECT loan_id, issue_date AS date_key, borrower_key, credit_profile_key, loan_terms_key,
    addr_state AS state_code, purpose AS purpose_name, loan_status AS status_name,
    vintage_quarter AS vintage_date_key, loan_amnt, funded_amnt, installment, int_rate, annual_inc, dti,
    outstanding_principal, total_pymnt, recoveries, fico_avg, fico_range_low, fico_range_high,
    credit_history_years, open_acc, total_acc, revol_bal, revol_util, pub_rec, pub_rec_bankruptcies,
    mort_acc, delinq_2yrs, inq_last_6mths, is_default,
    loan_amnt * int_rate / 100 AS expected_annual_interest,
    if(outcome = 'default', loan_amnt - total_pymnt - recoveries, 0) AS net_loss_amount,
    round(1e4 * net_loss_amount / loan_amnt) / 1e4 AS loss_given_default,
    total_pymnt / funded_amnt AS repayment_ratio,
    _loaded_at, TIMESTAMP '2021-06-30 06:00:00' AS _gold_processed_at
FROM clean_loans
