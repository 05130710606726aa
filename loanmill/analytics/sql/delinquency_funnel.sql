-- uses: clean_loans
SELECT grade, step::INTEGER AS delinquency_stage, count(*) FILTER (reached = step) AS loans,
    sum(if(reached = step, outstanding_principal, 0))::BIGINT AS outstanding,
    count(*) FILTER (reached >= step) AS loans_at_or_beyond, loans_at_or_beyond / count(*) AS share_at_or_beyond
FROM (SELECT grade, delinquency_stage AS reached, outstanding_principal, unnest(range(5)) AS step FROM clean_loans)
GROUP BY grade, step
