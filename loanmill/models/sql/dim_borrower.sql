-- uses: clean_loans
SELECT DISTINCT ON (borrower_key)
    borrower_key, home_ownership, verification_status, emp_length, emp_length_bucket, income_band,
    list_position(['<25K', '25K-50K', '50K-75K', '75K-100K', '100K-150K', '150K+'], income_band)
        AS income_tier_rank,
    ifnull(list_position(['<1 year', '1-3 years', '4-6 years', '7-9 years', '10+ years'], emp_length_bucket), 0)
        AS employment_stability_score,
    ifnull(MAP {'Verified': 'High Trust', 'Source Verified': 'Medium Trust'}[verification_status], 'Low Trust')
        AS borrower_trust_level,
    ifnull(MAP {'Mortgage': 'Stable Housing', 'Own': 'Stable Housing', 'Rent': 'Renting'}[home_ownership],
        'Other/Unknown') AS housing_stability
FROM clean_loans
WHERE borrower_key IS NOT NULL
ORDER BY borrower_key, annual_inc DESC NULLS FIRST, emp_length, loan_id
