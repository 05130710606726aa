-- uses: dim_credit_profile, dim_geography, dim_purpose, dim_loan_status, dim_vintage, dim_loan_terms
-- uses: fct_loans
SELECT slicer, row_number() OVER (PARTITION BY slicer ORDER BY choice)::INTEGER AS choice_no, choice FROM (
    SELECT 'grade' AS slicer, grade AS choice FROM dim_credit_profile
    UNION SELECT 'risk_segment', risk_segment FROM dim_credit_profile
    UNION SELECT 'us_region', us_region FROM dim_geography
    UNION SELECT 'purpose_name', purpose_name FROM dim_purpose
    UNION SELECT 'status_name', status_name FROM dim_loan_status)
UNION ALL
SELECT slicer, row_number() OVER (PARTITION BY slicer ORDER BY choice)::INTEGER, choice::VARCHAR FROM (
    SELECT 'vintage_year' AS slicer, vintage_year AS choice FROM dim_vintage
    UNION SELECT 'term_months', term_months FROM dim_loan_terms)
UNION ALL
SELECT 'int_rate_band', * FROM (VALUES (1, 'Low (<10%)'), (2, 'Medium (10-20%)'), (3, 'High (20%+)'))
UNION ALL SELECT 'date', 1, min(date_key)::VARCHAR FROM fct_loans HAVING count(*) > 0
UNION ALL SELECT 'date', 2, max(date_key)::VARCHAR FROM fct_loans HAVING count(*) > 0
