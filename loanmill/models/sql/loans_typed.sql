-- uses: current_loans
SELECT loan_id, loan_amnt, funded_amnt, funded_amnt_inv, term_months, int_rate, installment, annual_inc,
    dti, delinq_2yrs, fico_range_low, fico_range_high, inq_last_6mths, open_acc, pub_rec, revol_bal,
    revol_util, total_acc, outstanding_principal, total_pymnt, recoveries, tot_coll_amt, all_util, inq_fi,
    avg_cur_bal, bc_open_to_buy, chargeoff_within_12_mths, delinq_amnt, mort_acc, pub_rec_bankruptcies,
    tot_hi_cred_lim, total_bc_limit, issue_date, earliest_cr_line_date
FROM current_loans
