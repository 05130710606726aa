-- uses: fct_loans, star_join, dim_borrower
WITH matches AS (
    SELECT funded_amnt, unnest(map_entries(MAP {
        'dim_date': date_key IN (SELECT date_key FROM dim_date),
        'dim_borrower': borrower_key IN (SELECT borrower_key FROM dim_borrower),
        'dim_geography': state_code IN (SELECT state_code FROM dim_geography),
        'dim_purpose': purpose_name IN (SELECT purpose_name FROM dim_purpose),
        'dim_loan_status': status_name IN (SELECT status_name FROM dim_loan_status),
        'dim_credit_profile': credit_profile_key IN (SELECT credit_profile_key FROM dim_credit_profile),
        'dim_loan_terms': loan_terms_key IN (SELECT loan_terms_key FROM dim_loan_terms),
        'dim_vintage': vintage_date_key IN (SELECT vintage_date_key FROM dim_vintage),
        'star_join': loan_id IN (SELECT loan_id FROM star_join)
    })) AS found
    FROM fct_loans
)
SELECT dimension, count(found) AS fact_rows,
    count(found) FILTER (found.value IS NOT TRUE) AS unmatched_rows,
    ifnull(sum(funded_amnt) FILTER (found.value IS NOT TRUE), 0)::BIGINT AS unmatched_funded
FROM (SELECT unnest(['dim_date', 'dim_borrower', 'dim_geography', 'dim_purpose', 'dim_loan_status',
    'dim_credit_profile', 'dim_loan_terms', 'dim_vintage', 'star_join']) AS dimension)
LEFT JOIN matches ON found.key = dimension
GROUP BY dimension
