-- uses: silver_loans, stg_loans, stg_loans_rejected, fct_loans, dim_date, dim_borrower, dim_geography
-- uses: dim_purpose, dim_loan_status, dim_credit_profile, dim_loan_terms, dim_vintage
SELECT 'SILVER' AS layer, 'silver_loans' AS table_name, count(*) AS row_count,
    ifnull(sum(funded_amnt), 0)::BIGINT AS funded, ifnull(sum(is_default), 0)::BIGINT AS defaults FROM silver_loans
UNION ALL SELECT 'SILVER', 'stg_loans', count(*),
    ifnull(sum(funded_amnt), 0)::BIGINT, ifnull(sum(is_default), 0)::BIGINT FROM stg_loans
UNION ALL SELECT 'SILVER', 'stg_loans_rejected', count(*),
    ifnull(sum(funded_amnt), 0)::BIGINT, ifnull(sum(is_default), 0)::BIGINT FROM stg_loans_rejected
UNION ALL SELECT 'GOLD', 'fct_loans', count(*),
    ifnull(sum(funded_amnt), 0)::BIGINT, ifnull(sum(is_default), 0)::BIGINT FROM fct_loans
UNION ALL SELECT 'GOLD', 'dim_date', count(*), NULL, NULL FROM dim_date
UNION ALL SELECT 'GOLD', 'dim_borrower', count(*), NULL, NULL FROM dim_borrower
UNION ALL SELECT 'GOLD', 'dim_geography', count(*), NULL, NULL FROM dim_geography
UNION ALL SELECT 'GOLD', 'dim_purpose', count(*), NULL, NULL FROM dim_purpose
UNION ALL SELECT 'GOLD', 'dim_loan_status', count(*), NULL, NULL FROM dim_loan_status
UNION ALL SELECT 'GOLD', 'dim_credit_profile', count(*), NULL, NULL FROM dim_credit_profile
UNION ALL SELECT 'GOLD', 'dim_loan_terms', count(*), NULL, NULL FROM dim_loan_terms
UNION ALL SELECT 'GOLD', 'dim_vintage', count(*), NULL, NULL FROM dim_vintage
