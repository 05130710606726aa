-- uses: month_end_loans
WITH months AS (
    SELECT load_month, lead(load_month) OVER (ORDER BY load_month) AS next_month
    FROM month_end_loans GROUP BY load_month
), compared AS (
    FROM (SELECT load_month, loan_id, _loaded_at, vintage_quarter AS later FROM month_end_loans WHERE is_dq_passed)
    FULL JOIN (
        SELECT next_month AS load_month, loan_id, vintage_quarter AS earlier
        FROM month_end_loans JOIN months USING (load_month) WHERE is_dq_passed
    ) USING (load_month, loan_id)
)
SELECT load_month, count(later) FILTER (earlier IS NULL) AS inserted,
    count(earlier) FILTER (_loaded_at >= load_month) AS updated,
    count(earlier) FILTER (later IS NULL) AS deleted,
    count(*) FILTER (earlier <> later) AS vintage_moves, count(later) AS fact_rows
FROM months LEFT JOIN compared USING (load_month)
GROUP BY load_month
