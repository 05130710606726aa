-- uses: fct_loans, dim_credit_profile, dim_loan_status
WITH book AS (
    FROM fct_loans JOIN dim_credit_profile USING (credit_profile_key) JOIN dim_loan_status USING (status_name)
)
SELECT *, exposure * default_probability * loss_severity AS expected_loss
FROM (
    SELECT grade, ifrs9_stage, count(*) AS loans, sum(outstanding_principal)::BIGINT AS exposure
    FROM book WHERE is_active GROUP BY ALL)
LEFT JOIN (
    SELECT grade, avg(is_default) AS default_probability,
        avg(loss_given_default) FILTER (is_defaulted) AS loss_severity
    FROM book WHERE NOT is_active GROUP BY ALL
) USING (grade)
