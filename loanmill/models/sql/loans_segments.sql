-- uses: current_loans
SELECT loan_id, emp_length_bucket, us_region, purpose_category, borrower_key, credit_profile_key,
    loan_terms_key
FROM current_loans
