-- Silver rebuilt for each month of loading from the rows loaded by its end, plus a row of nulls.
-- uses: judged_deliveries
WITH months AS (SELECT DISTINCT date_trunc('month', _loaded_at)::DATE AS load_month FROM loans_raw)
SELECT load_month, loan_id, _loaded_at, is_dq_passed, funded_amnt, outstanding_principal, is_default,
    vintage_quarter
FROM months JOIN judged_deliveries ON _loaded_at < load_month + INTERVAL 1 MONTH
WHERE loan_id IS NOT NULL
QUALIFY precedence = max(precedence) OVER (PARTITION BY load_month, loan_id)
UNION ALL BY NAME SELECT load_month FROM months
