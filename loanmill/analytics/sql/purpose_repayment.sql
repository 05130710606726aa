-- uses: fct_loans, dim_purpose, dim_loan_status
SELECT grain, label, count(*) AS loans, avg(is_default) AS default_rate,
    avg(repayment_ratio) AS mean_repayment, median(repayment_ratio) AS median_repayment,
    avg(loss_given_default) FILTER (is_default = 1) AS mean_lgd
FROM (
    SELECT *, unnest(['purpose', 'category', 'all']) AS grain,
        unnest([purpose_name, purpose_category, 'All']) AS label
    FROM fct_loans JOIN dim_purpose USING (purpose_name) JOIN dim_loan_status USING (status_name)
    WHERE NOT is_active)
GROUP BY ALL
