-- uses: month_end_loans
SELECT load_month, count(*) FILTER (is_dq_passed) AS loans, count(*) FILTER (NOT is_dq_passed) AS rejected_loans,
    sum(if(is_dq_passed, funded_amnt, 0))::BIGINT AS funded,
    sum(if(is_dq_passed, outstanding_principal, 0))::BIGINT AS outstanding,
    sum(if(is_dq_passed, is_default, 0))::BIGINT AS defaults
FROM month_end_loans
GROUP BY load_month
