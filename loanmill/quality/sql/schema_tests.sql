-- uses: silver_loans, stg_loans, stg_loans_rejected, fct_loans, dim_date, dim_borrower, dim_geography
-- uses: dim_purpose, dim_loan_status, dim_credit_profile, dim_loan_terms, dim_vintage
-- uses: known_statuses
WITH tested(model, column_name, tests, accepted, found) AS (VALUES
    ('dim_date', 'date_key', ['not_null', 'unique'], NULL,
        ARRAY(SELECT date_key::VARCHAR FROM dim_date)),
    ('dim_borrower', 'borrower_key', ['not_null', 'unique'], NULL,
        ARRAY(SELECT borrower_key::VARCHAR FROM dim_borrower)),
    ('dim_geography', 'state_code', ['not_null', 'unique'], NULL,
        ARRAY(SELECT state_code::VARCHAR FROM dim_geography)),
    ('dim_purpose', 'purpose_name', ['not_null', 'unique'], NULL,
        ARRAY(SELECT purpose_name::VARCHAR FROM dim_purpose)),
    ('dim_loan_status', 'status_name', ['not_null', 'unique'], NULL,
        ARRAY(SELECT status_name::VARCHAR FROM dim_loan_status)),
    ('dim_credit_profile', 'credit_profile_key', ['not_null', 'unique'], NULL,
        ARRAY(SELECT credit_profile_key::VARCHAR FROM dim_credit_profile)),
    ('dim_loan_terms', 'loan_terms_key', ['not_null', 'unique'], NULL,
        ARRAY(SELECT loan_terms_key::VARCHAR FROM dim_loan_terms)),
    ('dim_vintage', 'vintage_date_key', ['not_null', 'unique'], NULL,
        ARRAY(SELECT vintage_date_key::VARCHAR FROM dim_vintage)),
    ('stg_loans', 'loan_id', ['not_null', 'unique'], NULL,
        ARRAY(SELECT loan_id::VARCHAR FROM stg_loans)),
    ('fct_loans', 'loan_id', ['not_null', 'unique'], NULL,
        ARRAY(SELECT loan_id::VARCHAR FROM fct_loans)),
    ('silver_loans', 'loan_id', ['not_null'], NULL,
        ARRAY(SELECT loan_id::VARCHAR FROM silver_loans)),
    ('stg_loans_rejected', 'loan_id', ['not_null'], NULL,
        ARRAY(SELECT loan_id::VARCHAR FROM stg_loans_rejected)),
    ('stg_loans_rejected', 'dq_fail_reasons', ['not_null'], NULL,
        ARRAY(SELECT dq_fail_reasons::VARCHAR FROM stg_loans_rejected)),
    ('stg_loans', 'loan_amnt', ['not_null'], NULL,
        ARRAY(SELECT loan_amnt::VARCHAR FROM stg_loans)),
    ('fct_loans', 'loan_amnt', ['not_null'], NULL,
        ARRAY(SELECT loan_amnt::VARCHAR FROM fct_loans)),
    ('stg_loans', 'grade', ['accepted_values'], ['A', 'B', 'C', 'D', 'E', 'F', 'G'],
        ARRAY(SELECT grade::VARCHAR FROM stg_loans)),
    ('dim_credit_profile', 'grade', ['accepted_values'], ['A', 'B', 'C', 'D', 'E', 'F', 'G'],
        ARRAY(SELECT grade::VARCHAR FROM dim_credit_profile)),
    ('stg_loans', 'is_default', ['accepted_values'], ['0', '1'],
        ARRAY(SELECT is_default::VARCHAR FROM stg_loans)),
    ('fct_loans', 'is_default', ['accepted_values'], ['0', '1'],
        ARRAY(SELECT is_default::VARCHAR FROM fct_loans)),
    ('stg_loans', 'loan_status', ['accepted_values'], (SELECT list(loan_status) FROM known_statuses),
        ARRAY(SELECT loan_status::VARCHAR FROM stg_loans)),
    ('stg_loans', 'risk_segment', ['accepted_values'], ['Prime', 'Near-Prime', 'Subprime', 'Deep-Subprime'],
        ARRAY(SELECT risk_segment::VARCHAR FROM stg_loans))
)
SELECT model, column_name, test, len(found) AS rows_checked, len(list_distinct(found)) AS distinct_values,
    CASE test
        WHEN 'not_null' THEN len(found) - list_count(found)
        WHEN 'unique' THEN ifnull(len([n FOR n IN map_values(list_histogram(found)) IF n > 1]), 0)
        ELSE len([v FOR v IN list_distinct(found) IF NOT list_contains(accepted, v)])
    END AS failures
FROM (SELECT *, unnest(tests) AS test FROM tested)
