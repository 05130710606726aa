-- uses: portfolio_kpis
SELECT stage_no, stage, status, amount / 1e6 AS amount_m,
    round(1e3 * amount / if(stage_no < 3, total_funded, greatest(total_funded, 1e6))) / 10 AS pct_of_funded
FROM (
    SELECT total_funded, unnest([1, 2, 3, 4]) AS stage_no,
        unnest(['Total Funded', 'Total Payments', 'Outstanding', 'Net Losses']) AS stage,
        unnest(['Originated', 'Recovered', 'At Risk', 'Lost']) AS status,
        unnest([total_funded, total_payments, outstanding, abs(total_loss)]) AS amount
    FROM portfolio_kpis)
