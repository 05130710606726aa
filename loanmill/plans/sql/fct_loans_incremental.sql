-- However it is reached, the fact table equals a full build.
-- uses: fct_loans
SELECT * EXCLUDE (_gold_processed_at) FROM fct_loans
