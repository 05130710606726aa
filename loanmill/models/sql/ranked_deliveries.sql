-- Every Bronze row with a number that is greater for the row that wins.
SELECT *, row_number() OVER (ORDER BY
    _loaded_at NULLS FIRST, _source_file NULLS FIRST, member_id NULLS FIRST, loan_amnt NULLS FIRST,
    funded_amnt NULLS FIRST, funded_amnt_inv NULLS FIRST, term NULLS FIRST, int_rate NULLS FIRST,
    installment NULLS FIRST, grade NULLS FIRST, sub_grade NULLS FIRST, emp_title NULLS FIRST,
    emp_length NULLS FIRST, home_ownership NULLS FIRST, annual_inc NULLS FIRST,
    verification_status NULLS FIRST, issue_d NULLS FIRST, loan_status NULLS FIRST,
    purpose NULLS FIRST, title NULLS FIRST, zip_code NULLS FIRST, addr_state NULLS FIRST,
    dti NULLS FIRST, delinq_2yrs NULLS FIRST, earliest_cr_line NULLS FIRST,
    fico_range_low NULLS FIRST, fico_range_high NULLS FIRST, inq_last_6mths NULLS FIRST,
    open_acc NULLS FIRST, pub_rec NULLS FIRST, revol_bal NULLS FIRST, revol_util NULLS FIRST,
    total_acc NULLS FIRST, out_prncp NULLS FIRST, total_pymnt NULLS FIRST, recoveries NULLS FIRST,
    application_type NULLS FIRST, tot_coll_amt NULLS FIRST, all_util NULLS FIRST,
    inq_fi NULLS FIRST, avg_cur_bal NULLS FIRST, bc_open_to_buy NULLS FIRST,
    chargeoff_within_12_mths NULLS FIRST, delinq_amnt NULLS FIRST, mort_acc NULLS FIRST,
    pub_rec_bankruptcies NULLS FIRST, tot_hi_cred_lim NULLS FIRST, total_bc_limit NULLS FIRST,
    hardship_flag NULLS FIRST, debt_settlement_flag NULLS FIRST, last_pymnt_d NULLS FIRST
) AS precedence
FROM (SELECT
    id, member_id, loan_amnt, funded_amnt, funded_amnt_inv, term, int_rate, installment, grade,
    sub_grade, emp_title, emp_length, home_ownership, annual_inc, verification_status, issue_d,
    loan_status, purpose, title, zip_code, addr_state, dti, delinq_2yrs, earliest_cr_line,
    fico_range_low, fico_range_high, inq_last_6mths, open_acc, pub_rec, revol_bal, revol_util,
    total_acc, out_prncp, total_pymnt, recoveries, application_type, tot_coll_amt, all_util, inq_fi,
    avg_cur_bal, bc_open_to_buy, chargeoff_within_12_mths, delinq_amnt, mort_acc,
    pub_rec_bankruptcies, tot_hi_cred_lim, total_bc_limit, hardship_flag, debt_settlement_flag,
    _source_file, _loaded_at, last_pymnt_d
FROM loans_raw)
