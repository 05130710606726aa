-- uses: silver_loans
SELECT * FROM silver_loans WHERE dq_fail_reasons = ''
