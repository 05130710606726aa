-- uses: clean_loans
SELECT lower(emp_title) AS job_title, count(*) AS approx_loans, (sum(count(*)) OVER ())::BIGINT AS titled_loans
FROM clean_loans WHERE emp_title IS NOT NULL
GROUP BY job_title
QUALIFY 1000 * approx_loans >= 5 * titled_loans
