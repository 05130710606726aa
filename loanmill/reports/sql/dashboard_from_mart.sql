-- Worked out from the loans, not from the mart.
-- uses: loans_per_filter
WITH labelled AS (
    SELECT *, unnest(['portfolio', 'year', 'quarter', 'status', 'segment', 'era']) AS breakdown,
        unnest(['All', calendar_year::VARCHAR, year_quarter_label, status_name, risk_segment, vintage_era]) AS label
    FROM loans_per_filter
)
SELECT filter_id, breakdown, label, count(loan_id) AS total_loans, sum(funded_amnt)::BIGINT AS total_funded,
    round(sum(10000 * is_default) / total_loans) / 100 AS default_rate,
    round(sum(100 * int_rate * funded_amnt) / total_funded) / 100 AS wavg_rate,
    round(sum(fico_avg) / total_loans)::BIGINT AS avg_fico,
    round(sum(100 * dti) / total_loans) / 100 AS avg_dti,
    sum(outstanding_principal)::BIGINT AS outstanding,
    round(sum(loan_amnt) / total_loans)::BIGINT AS avg_loan,
    sum(total_pymnt)::BIGINT AS total_payments, sum(net_loss_amount)::BIGINT AS total_loss
FROM labelled WHERE label IS NOT NULL
GROUP BY filter_id, breakdown, label
