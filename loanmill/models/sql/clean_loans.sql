-- uses: current_loans
SELECT * FROM current_loans WHERE is_dq_passed
