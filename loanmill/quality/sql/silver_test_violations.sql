-- uses: current_loans
SELECT loan_id, 'accepted_grade' AS test, grade AS bad_value FROM current_loans WHERE grade NOT SIMILAR TO '[A-G]'
UNION ALL
SELECT loan_id, 'accepted_loan_status', loan_status FROM current_loans
WHERE loan_status IS NOT NULL AND outcome IS NULL
UNION ALL
SELECT loan_id, 'not_null_loan_amnt', NULL FROM current_loans WHERE loan_amnt IS NULL
UNION ALL
SELECT loan_id, 'fico_range', concat(fico_range_low, '/', fico_range_high) FROM current_loans
WHERE fico_range_low > fico_range_high
    OR len([bound FOR bound IN [fico_range_low, fico_range_high] IF bound < 300 OR bound > 850]) > 0
