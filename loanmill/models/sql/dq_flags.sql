-- uses: current_loans
SELECT loan_id,
    NOT list_contains(reasons, 'invalid_state') AS is_valid_state,
    NOT list_contains(reasons, 'invalid_loan_status') AS is_valid_loan_status,
    NOT list_contains(reasons, 'invalid_grade') AS is_valid_grade,
    NOT list_contains(reasons, 'invalid_fico') AS is_valid_fico,
    NOT list_contains(reasons, 'invalid_financials') AS is_valid_financials,
    NOT list_contains(reasons, 'invalid_loan_amount') AS is_valid_loan_amnt,
    NOT list_contains(reasons, 'invalid_dti') AS is_valid_dti,
    NOT list_contains(reasons, 'invalid_int_rate') AS is_valid_int_rate,
    NOT list_contains(reasons, 'invalid_revol_util') AS is_valid_revol_util,
    NOT list_contains(reasons, 'invalid_payment') AS is_valid_payment,
    NOT list_contains(reasons, 'invalid_credit_history') AS is_valid_credit_history,
    NOT list_contains(reasons, 'invalid_revolving_balance') AS is_valid_revolving,
    NOT list_contains(reasons, 'invalid_credit_accounts') AS is_valid_credit_accounts,
    NOT list_contains(reasons, 'invalid_loan_date') AS is_valid_loan_date,
    is_dq_passed
FROM current_loans
